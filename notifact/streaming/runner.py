"""Shared helpers for reading streaming input and writing micro-batches to tables.

Every job accepts a trigger interval, `every`. If omitted, the job processes all available data and stops, which
suits a scheduler. With an interval such as "1 minute", it keeps running. Both modes resume from the checkpoint.

Jobs compact their recent writes as they run. With `expire`, a job also deletes folders that it wrote during the
current run, one batch after they are superseded.
"""

import json
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from notifact.session import changed_setting
from notifact.sources.files import Folder
from notifact.sources.table import Batch, Table

MAX_FILES_PER_BATCH = 10_000

# Each state partition writes its own files in every batch. A session sized for batch loads would spread a
# few thousand aggregate rows across thousands of partitions.
STATE_PARTITIONS = 8

# Spark tracks seen paths for this long, and ignores files that are this much older than the newest one. If files
# never arrive with old timestamps, a few days is enough and bounds the size of the seen-files cache.
UNLIMITED_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files: int = MAX_FILES_PER_BATCH,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    return (
        _create_stream_reader(spark, max_files, max_file_age)
        .schema(schema)
        .parquet(folder)
    )


def read_path_stream(
    spark: SparkSession,
    folder: str,
    max_files: int = MAX_FILES_PER_BATCH,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream the `path` of each file arriving in a folder, without opening the files."""
    schema = "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
    return (
        _create_stream_reader(spark, max_files, max_file_age)
        .format("binaryFile")
        .schema(schema)
        .load(folder)
        .select("path")
    )


def for_each_batch(
    stream_df: DataFrame,
    name: str,
    location: str,
    handler: Callable[[DataFrame, Batch], None],
    every: str | None,
    cleanup_tables: Sequence[Table] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` for each micro-batch. The last batch may be replayed after a crash.

    The checkpoint is stored under `location`, alongside the tables whose batch numbers must match it.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{location}/_streams/{name}"

    @cache
    def get_stream_id() -> str:
        return json.loads(
            Folder(stream_df.sparkSession, checkpoint_path).read_text("metadata")
        )["id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in cleanup_tables:
            table.expire_own_writes()
        handler(batch_df, Batch(name, batch_id, get_stream_id()))

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def start_publishing_aggregate(
    agg_df: DataFrame,
    name: str,
    path: str,
    every: str | None,
    expire: bool,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply `transform` to a small streaming aggregate and overwrite the table at `path` after every batch."""
    table = Table(agg_df.sparkSession, path)
    table.create(transform(agg_df).schema)

    def publish(batch_df: DataFrame, _: Batch) -> None:
        table.replace(transform(batch_df))

    with changed_setting(
        agg_df.sparkSession, "spark.sql.shuffle.partitions", STATE_PARTITIONS
    ):
        return for_each_batch(
            agg_df,
            name,
            path,
            publish,
            every,
            [table] if expire else [],
            output_mode="complete",
        )


def _create_stream_reader(
    spark: SparkSession, max_files: int, max_file_age: str
) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=max_files, maxFileAge=max_file_age
    )
