"""Reading CSV, JSON, XML, Parquet and database sources, and loading database tables."""
