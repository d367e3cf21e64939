"""Data sources and sinks: delimited extracts, Parquet tables and relational databases."""
