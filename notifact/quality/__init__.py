"""Data quality checks and profiling for source files, extracts and the warehouse."""
