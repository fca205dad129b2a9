"""Business reports built on the silver tables. Unlike the sales table, they count each item and payment once."""
