"""Delete the data of mistakenly loaded files from a warehouse without a full reload."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from notifact.functions.measures import TOTAL_COLUMNS, total, sum_columns
from notifact.model import CALENDAR, INSTANT, LOCATION, TEXT, columns
from notifact.operators.facts import LOOKUP_EXPANSION_FACTOR
from notifact.operators.frames import create_local_df, union_by_name
from notifact.operators.joins import broadcast_if_small
from notifact.session import scratch_table, small_tasks
from notifact.sources.table import Table
from notifact.warehouse.star import Star
from notifact.warehouse.store import Warehouse

WITHDRAWN_FILE_SCHEMA = columns(file_name=TEXT, withdrawn_at=INSTANT)


def withdrawn_files_table(spark: SparkSession, location: str) -> Table:
    """Return the audit table of withdrawn files, with the time each withdrawal was first requested."""
    return Table(spark, f"{location}/withdrawn_files")


def withdraw_files(
    spark: SparkSession, location: str, files: Iterable[str] | DataFrame
) -> Warehouse:
    """Delete the facts, staged records and quarantined records loaded from the given files.

    `files` is an iterable of names or a DataFrame with a `file_name` column. Identical facts from other files
    and all dimension members are preserved. Only the affected partitions are rewritten. Each step is
    idempotent, so an interrupted withdrawal can be completed by rerunning it.
    """
    warehouse = Warehouse(spark, location)
    if "file_name" not in warehouse.fact.read().columns:
        raise ValueError(
            f"The facts at {location} don't say which files they came from. Load them again first."
        )
    files_df = (
        files
        if isinstance(files, DataFrame)
        else create_local_df(spark, zip(files), columns(file_name=TEXT))
    )
    files_df = scratch_table(files_df.select("file_name").distinct())

    audit_table = withdrawn_files_table(spark, location)
    audit_table.create(WITHDRAWN_FILE_SCHEMA)
    new_withdrawals = files_df.join(audit_table.read(), "file_name", "left_anti")
    if not new_withdrawals.isEmpty():
        audit_table.append(
            new_withdrawals.withColumn("withdrawn_at", current_timestamp())
        )
    for table in (warehouse.fact, warehouse.staging.table):
        _delete_rows_by_file(broadcast_if_small(files_df), table)
    return warehouse


def summarize_withdrawal(before: Star, after: Star) -> DataFrame:
    """Return the `withdrawn` fact count and the remaining totals for each month and municipality that had facts."""
    loaded_df = before.measures(CALENDAR, LOCATION).select(
        "year_month", "municipality", col("facts").alias("loaded")
    )
    grouped = union_by_name([loaded_df, after.measures(CALENDAR, LOCATION)]).groupBy(
        "year_month", "municipality"
    )
    return grouped.agg(
        (total("loaded") - total("facts")).alias("withdrawn"),
        *sum_columns(*TOTAL_COLUMNS),
    )


def _delete_rows_by_file(files_df: DataFrame, table: Table) -> None:
    df = table.read()
    partition_col = col(table.partition_column)
    affected_partitions = [
        value
        for (value,) in df.join(files_df, "file_name", "left_semi")
        .select(partition_col)
        .distinct()
        .collect()
    ]
    if affected_partitions:
        remaining_df = df.filter(partition_col.isin(affected_partitions)).join(
            files_df, "file_name", "left_anti"
        )
        with small_tasks(df, LOOKUP_EXPANSION_FACTOR):
            table.replace_partitions(remaining_df, affected_partitions)
