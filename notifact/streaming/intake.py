"""Streaming ingestion of files and records into the warehouse, with exactly-once writes across restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from notifact.model import CALENDAR_RANGE, FIELDS, DateRange
from notifact.operators.cleaning import require_columns
from notifact.operators.facts import LOOKUP_EXPANSION_FACTOR, build_facts
from notifact.session import run_concurrently, small_tasks
from notifact.sources.extracts import Dialect, Extracts, list_empty_files
from notifact.sources.table import Batch
from notifact.streaming.runner import (
    UNLIMITED_FILE_AGE,
    MAX_FILES_PER_BATCH,
    for_each_batch,
    read_path_stream,
)
from notifact.warehouse.staging import Staging
from notifact.warehouse.store import Warehouse


def start_staging_files(
    spark: SparkSession,
    input_folder: str,
    location: str,
    dialect: Dialect = Dialect(),
    max_files: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
    expire: bool = False,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> StreamingQuery:
    """Append the cleaned records of each new extract to the staging table at `location`.

    Files are identified by path and must appear atomically. Files with missing columns and records with too
    many fields are quarantined. The stream only tracks paths, at most `max_files` per batch; the batch reader
    then maps each file's columns using its own header. Spark's file stream skips empty files, so those are
    quarantined on each job start.
    """
    staging = Staging(spark, location)
    paths_df = read_path_stream(spark, input_folder, max_files, max_file_age)
    tables = [staging.table, staging.quarantined_files]
    staging.create()
    if empty_files := list_empty_files(spark, input_folder):
        skipped_df = Extracts(
            spark, input_folder, FIELDS, dialect, empty_files
        ).skipped_files()
        staging.quarantined_files.append(
            skipped_df.subtract(staging.quarantined_files.read())
        )

    def stage_files(batch_df: DataFrame, batch: Batch) -> None:
        paths = [row.path for row in batch_df.collect()]
        if paths:
            extracts = Extracts(spark, input_folder, FIELDS, dialect, paths)
            extracts.report_skipped_files()
            writes = [
                partial(staging.append, extracts.records(), batch),
                partial(
                    staging.quarantined_files.append, extracts.skipped_files(), batch
                ),
            ]
            run_concurrently(spark, writes)
            run_concurrently(spark, (table.merge_recent_writes for table in tables))

    return for_each_batch(
        paths_df,
        "staging_files",
        location,
        stage_files,
        every,
        tables if expire else [],
    )


def start_warehouse_load(
    records_df: DataFrame,
    location: str,
    calendar: DateRange = CALENDAR_RANGE,
    every: str | None = None,
    expire: bool = False,
) -> StreamingQuery:
    """Append one fact per streamed record to the warehouse at `location`, creating the warehouse if needed.

    Each batch commits new dimension members before its facts, so readers never see an orphaned foreign key.
    """
    require_columns(records_df)
    warehouse = Warehouse(records_df.sparkSession, location)
    warehouse.create_missing_tables()
    warehouse.extend_calendar(calendar)
    max_fact_keys = warehouse.highest_fact_keys()

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        def append_facts(staged_df: DataFrame) -> None:
            warehouse.add_members(staged_df, above=max_fact_keys)
            with small_tasks(staged_df, LOOKUP_EXPANSION_FACTOR):
                warehouse.fact.append(
                    build_facts(staged_df, warehouse.members(), keep=["file_name"]),
                    batch,
                )

        warehouse.staging.append(batch_df, batch, on_staged=append_facts)
        run_concurrently(
            warehouse.spark, (table.merge_recent_writes for table in warehouse.tables())
        )

    return for_each_batch(
        records_df,
        "warehouse_load",
        location,
        load_batch,
        every,
        warehouse.tables() if expire else [],
    )
