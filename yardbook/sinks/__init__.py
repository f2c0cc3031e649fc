"""Data sinks: Parquet tables in a warehouse directory, and relational databases."""
