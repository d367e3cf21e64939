"""Readers for a data directory of incoming records and star schema tables, each stored as `<table name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from notifact.model import (
    LINE_SCHEMA,
    NAMED_REPORT_SCHEMA,
    RECORD_SCHEMA,
    STAR_SCHEMAS,
    UPDATE_SCHEMA,
)

RECORDS = "raw_notifications"
UPDATES = "notification_updates"
LINES = "extract_lines"
NAMED_REPORTS = "named_reports"

SCHEMAS = {
    RECORDS: RECORD_SCHEMA,
    UPDATES: UPDATE_SCHEMA,
    LINES: LINE_SCHEMA,
    NAMED_REPORTS: NAMED_REPORT_SCHEMA,
} | STAR_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current full extract, parsed into fields but not cleaned."""
    return read_table(spark, data_dir, RECORDS)


def read_records_with_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract with its stored schema, for jobs that must distinguish missing columns from null values."""
    return spark.read.parquet(f"{data_dir}/{RECORDS}.parquet")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read record updates. Some messages are delivered more than once."""
    return read_table(spark, data_dir, UPDATES)
