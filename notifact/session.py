"""Spark session configuration, shared scratch storage and concurrent job execution."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from notifact.sources.files import Folder, input_bytes

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One municipality can account for a third of all rows, so shuffle joins must be able to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables have few partitions, so a task can keep a file open for each instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Notifications compress to about 12 bytes per row, so even a few megabytes benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # One load generates more classes than the default codegen cache holds, so a stream would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows take about 20x more space in a sort or hash table than on disk.
TASK_BYTES = 8 << 20

_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Parquet v2 delta-encodes increasing values such as IDs and timestamps.
_DENSE_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Maps (session UUID, config key) to the original value followed by the active overrides.
_setting_overrides: dict[tuple[str, str], list] = {}
_setting_overrides_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    return (
        SparkSession.builder.appName("notifact")
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark setting. A streaming query started in the context retains the override.

    Contexts in different threads may overlap. The original value is restored when the last one exits.
    """
    override_key = (spark._jsparkSession.sessionUUID(), key)
    with _setting_overrides_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        value_stack = _setting_overrides.setdefault(override_key, [previous_value])
        value_stack.append(value)
    try:
        yield
    finally:
        with _setting_overrides_lock:
            del value_stack[
                max(index for index, entry in enumerate(value_stack) if entry == value)
            ]
            if len(value_stack) == 1:
                del _setting_overrides[override_key]
            if value_stack[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value_stack[-1])


@contextmanager
def small_tasks(source: DataFrame, growth: int) -> Iterator[None]:
    """Temporarily cap partition size so task count scales with `source`, and clean up shuffle files after each job.

    `growth` is the estimated ratio of the largest shuffle's size to the size of the source files.
    """
    spark = source.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    # Spark reports a very large default size when a source's size is unknown.
    source_bytes = (
        estimated_bytes
        if (estimated_bytes := input_bytes(source)) < sql_conf.defaultSizeInBytes()
        else 0
    )
    num_partitions = max(
        sql_conf.numShufflePartitions(), growth * source_bytes // TASK_BYTES
    )
    with (
        changed_setting(
            spark,
            "spark.sql.files.maxPartitionBytes",
            min(sql_conf.filesMaxPartitionBytes(), TASK_BYTES),
        ),
        # With Spark's default open cost, a partition this small would fit only two files, even tiny ones.
        changed_setting(
            spark,
            "spark.sql.files.openCostInBytes",
            min(sql_conf.filesOpenCostInBytes(), TASK_BYTES // 16),
        ),
        changed_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES
        ),
        changed_setting(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            num_partitions,
        ),
        changed_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        yield


def _create_writer(rows: DataFrame, dense: bool) -> DataFrameWriter:
    """Create a writer with small row groups, since each open file buffers one and readers cannot split them."""
    writer = rows.write.option("parquet.block.size", TASK_BYTES)
    return writer.options(**_DENSE_PARQUET_OPTIONS) if dense else writer


def write_partitioned(
    rows: DataFrame, path: str, partition_column: str | None, dense: bool = False
) -> None:
    """Write Parquet, partitioned by `partition_column` if given, enabling concurrent writers in any session.

    Each task keeps one file open per partition value, avoiding Spark's default in-memory sort of the task's rows.
    Spark falls back to sorting if a task sees too many values, so use `small_tasks` for columns such as year.
    """
    spark = rows.sparkSession
    max_writers = (
        int(spark.conf.get(_CONCURRENT_WRITERS_SETTING))
        or DEFAULT_SETTINGS[_CONCURRENT_WRITERS_SETTING]
    )
    with changed_setting(spark, _CONCURRENT_WRITERS_SETTING, max_writers):
        _create_writer(rows, dense).parquet(path, partitionBy=partition_column)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/notifact-{uuid4().hex}"
        Folder(spark, checkpoint_dir).create_for_this_run()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    folder = Folder(spark, f"{shared_folder(spark)}/{label}-{uuid4().hex}")
    folder.create_for_this_run()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so it is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet, which allows column pruning and gives accurate size statistics.

    Use this instead of `materialize` in loops. A checkpoint inherits its plan's size estimate, which every join
    multiplies, until computing the estimate takes longer than the job.

    `dense` roughly halves the file size. Avoid it for tables whose file size decides whether they are broadcast.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    _create_writer(rows, dense).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so one job's straggler tasks don't leave the cluster idle."""
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_properties(job)) for job in jobs]
    return [future.result() for future in futures]
