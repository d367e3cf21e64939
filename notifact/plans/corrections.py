"""Plans that apply a data directory's corrections to its extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from notifact.corrections.history import (
    STATE_COLUMNS,
    build_state_history,
    get_states_as_of,
)
from notifact.corrections.summary import MonthlySummary
from notifact.corrections.versions import apply_updates
from notifact.functions.dates import utc_midnight
from notifact.session import create_scratch_folder
from notifact.sources.datasets import read_records, read_updates
from notifact.sources.table import save


def notification_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections and return the latest version of each record from the merged table."""
    records_df = read_records(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    return apply_updates(
        records_df, updates_df, create_scratch_folder(spark, "current")
    ).read()


def notification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of validity periods for each record's classification and outcome."""
    history_df = build_state_history(
        read_records(spark, data_dir), read_updates(spark, data_dir)
    )
    return save(history_df, create_scratch_folder(spark, "history")).read()


def case_states_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2021, 12, 31)
) -> DataFrame:
    """Count records by classification and outcome as of the end of a UTC day, and how many changed later."""
    history_df = build_state_history(
        read_records(spark, data_dir), read_updates(spark, data_dir)
    )
    grouped = get_states_as_of(history_df, as_of).groupBy(*STATE_COLUMNS)
    return grouped.agg(
        count("*").alias("records"), count("valid_to").alias("changed_later")
    )


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, split_date: date = date(2022, 1, 1)
) -> DataFrame:
    """Refresh the monthly summary in two batches: updates received before `split_date` (UTC), then the rest."""
    summary = MonthlySummary(
        read_records(spark, data_dir), create_scratch_folder(spark, "summary")
    )
    summary.initialize()
    is_before_split = col("received_at") < utc_midnight(split_date)
    for batch_filter in (is_before_split, ~is_before_split):
        summary.apply(read_updates(spark, data_dir).filter(batch_filter))
    return summary.read()
