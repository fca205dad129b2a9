"""Incremental updates of stored tables from change feeds, avoiding full rebuilds."""
