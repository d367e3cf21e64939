"""Parquet tables with atomic, manifest-based commits.

Overwriting a folder deletes the live data before the new data exists, and cannot read from the data it replaces.
Instead, Spark writes each change to a new subfolder, which is then committed by a small versioned manifest
listing the subfolders that make up the table::

    fact_notification/write=v2-5f1c/fact_year=2021/part-*.parquet
    fact_notification/_listings/00000002.json

As a result, readers never see a partial load, a failed job leaves the table unchanged, and data written by
earlier runs is never deleted. A table supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from notifact.operators.frames import create_empty_df
from notifact.session import write_partitioned
from notifact.sources.files import Folder, escape_glob

# Pre-commit callback that receives the written rows. Raising an exception aborts the commit.
OnWritten = Callable[[DataFrame], None]

WRITES_PER_MERGE = 8

_WRITE_PREFIX = "write="
# Appended to a write's folder name once per compaction, so the suffix count is its compaction level.
_MERGED_SUFFIX = "-m"


class Batch(NamedTuple):
    """Identifies a batch from one source. A table commits each batch at most once, so retries are idempotent.

    Batch numbers are only meaningful within one checkpoint, which `stream_id` identifies.
    """

    source: str
    number: int
    stream_id: str | None = None


@dataclass
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    stream_ids: dict[str, str | None] = field(default_factory=dict)


class Table:
    """A Parquet table at `path`, optionally partitioned by the integer column `partition_column`.

    With `dense`, files are written as Parquet v2 with Zstandard compression. Reads support both formats.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str | None = None,
        dense: bool = False,
    ):
        self.spark = spark
        self.partition_column = partition_column
        self._dense = dense
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._own_writes: set[str] = set()

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current table version, which equals the number of commits."""
        return self._listing().version

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self._existing_listing()
        return self._read(manifest.folders, StructType.fromJson(manifest.schema))

    def folders(self) -> list[str]:
        """Return the plain Parquet folders in the current snapshot, for external tools to read."""
        return [f"{self.path}/{name}" for name in self._listing().folders]

    def superseded_folders(self) -> list[str]:
        """Return write folders outside the current snapshot. Expire them only with no active readers or writers."""
        active_writes = _list_writes(self._listing().folders)
        all_writes = [
            name for name in self._folder.names() if name.startswith(_WRITE_PREFIX)
        ]
        return [
            f"{self.path}/{name}" for name in all_writes if name not in active_writes
        ]

    def last_batch(self, source: str) -> int:
        """Return the last committed batch number for a source, or -1 if there is none."""
        return self._listing().batches.get(source, -1)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_Manifest(), schema, [])

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        on_written: OnWritten | None = None,
    ) -> None:
        """Overwrite the entire table with `df`."""
        manifest = self._listing()
        if not _is_batch_committed(manifest, batch):
            self._publish(
                manifest, df.schema, self._write(manifest, df, on_written), batch
            )

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        on_written: OnWritten | None = None,
    ) -> None:
        """Append `df` to an existing table."""
        manifest = self._existing_listing()
        if not _is_batch_committed(manifest, batch):
            schema = StructType.fromJson(manifest.schema)
            new_folders = self._write(manifest, df.to(schema), on_written)
            self._publish(manifest, schema, manifest.folders + new_folders, batch)

    def replace_partitions(
        self,
        df: DataFrame,
        values: Collection[int],
        on_written: OnWritten | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, leaving the files of other partitions untouched."""
        manifest = self._existing_listing()
        schema = StructType.fromJson(manifest.schema)
        partition_suffixes = tuple(
            f"/{self.partition_column}={value}" for value in values
        )
        new_folders = self._write(manifest, df.to(schema), on_written)
        if not all(name.endswith(partition_suffixes) for name in new_folders):
            raise ValueError(
                f"Some rows lie outside {self.partition_column} {sorted(values)}."
            )
        retained_folders = [
            name for name in manifest.folders if not name.endswith(partition_suffixes)
        ]
        self._publish(manifest, schema, retained_folders + new_folders)

    def compact(self) -> None:
        """Compact the small files left by repeated appends into fewer, evenly sized files."""
        self.replace(self._rebalanced(self.read()))

    def merge_recent_writes(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the latest `WRITES_PER_MERGE` writes into one whenever they share a compaction level.

        When run after every append, this tiered compaction keeps both the folder count and the rewrites per row
        logarithmic in the number of appends. The first write, which may be a full load, is excluded.
        """
        while True:
            manifest = self._existing_listing()
            recent_writes = _list_writes(manifest.folders)[1:][-WRITES_PER_MERGE:]
            if (
                len(recent_writes) < WRITES_PER_MERGE
                or len({name.count(_MERGED_SUFFIX) for name in recent_writes}) > 1
            ):
                return
            schema = StructType.fromJson(manifest.schema)
            retained_folders = [
                name
                for name in manifest.folders
                if _list_writes([name])[0] not in recent_writes
            ]
            df = (transform or self._rebalanced)(
                self._read(manifest.folders[len(retained_folders) :], schema)
            )
            level_suffix = _MERGED_SUFFIX * (recent_writes[0].count(_MERGED_SUFFIX) + 1)
            self._publish(
                manifest,
                schema,
                retained_folders
                + self._write(manifest, df.to(schema), marks=level_suffix),
            )

    def expire_own_writes(self) -> None:
        """Delete superseded folders written by this instance. Readers of older snapshots may hit missing files."""
        for name in self._own_writes - set(_list_writes(self._listing().folders)):
            self._folder.remove_own(name)
            self._own_writes.remove(name)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *filter(None, [self.partition_column]))

    def _write(
        self,
        manifest: _Manifest,
        df: DataFrame,
        on_written: OnWritten | None = None,
        marks: str = "",
    ) -> list[str]:
        name = f"{_WRITE_PREFIX}v{manifest.version + 1}-{uuid4().hex[:12]}{marks}"
        write_partitioned(df, f"{self.path}/{name}", self.partition_column, self._dense)
        self._own_writes.add(name)
        folders = [name]
        if self.partition_column:
            prefix = f"{self.partition_column}="
            folders = [
                f"{name}/{entry}"
                for entry in self._folder.names(name)
                if entry.startswith(prefix)
            ]
        if on_written:
            on_written(self._read(folders, df.schema))
        return folders

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(escape_glob(f"{self.path}/{name}") for name in folders)
        ).select(schema.names)

    def _publish(
        self,
        previous: _Manifest,
        schema: StructType,
        folders: list[str],
        batch: Batch | None = None,
    ) -> None:
        batches = previous.batches | ({batch.source: batch.number} if batch else {})
        stream_ids = previous.stream_ids | (
            {batch.source: batch.stream_id} if batch else {}
        )
        manifest = _Manifest(
            previous.version + 1,
            schema.toNullable().jsonValue(),
            folders,
            batches,
            stream_ids,
        )
        self._folder.create_text(
            _manifest_path(manifest.version), json.dumps(asdict(manifest))
        )

    def _listing(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so exponential search needs few existence checks."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_manifest_path(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            _Manifest(**json.loads(self._folder.read_text(_manifest_path(latest))))
            if latest
            else _Manifest()
        )

    def _existing_listing(self) -> _Manifest:
        manifest = self._listing()
        if not manifest.version:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return manifest


def _manifest_path(version: int) -> str:
    return f"_listings/{version:08d}.json"


def _list_writes(folders: Sequence[str]) -> list[str]:
    """Return the distinct writes that the given folders belong to, oldest first."""
    return list(dict.fromkeys(name.partition("/")[0] for name in folders))


def _is_batch_committed(manifest: _Manifest, batch: Batch | None) -> bool:
    if batch is None:
        return False
    if manifest.stream_ids.get(batch.source, batch.stream_id) != batch.stream_id:
        raise RuntimeError(
            f"The table was fed by another '{batch.source}' stream. Restore its progress, or start a new table."
        )
    return batch.number <= manifest.batches.get(batch.source, -1)


def save(df: DataFrame, path: str, partition_column: str | None = None) -> Table:
    """Create or overwrite the table at `path` with `df`."""
    table = Table(df.sparkSession, path, partition_column)
    table.replace(df)
    return table
