"""Data sources: Parquet tables, message topics and relational databases."""
