"""Writers for merged Parquet tables, CSV exports and relational databases."""
