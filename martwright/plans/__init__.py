"""Warehouse refresh stages: bronze, validation, silver, the sales table, and the star schema build and load."""
