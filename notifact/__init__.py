"""A PySpark star-schema warehouse and reports for epidemic case notifications."""
