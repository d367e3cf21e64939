"""Tables partitioned by ID range, so that a batch of changes touches only some partitions."""

from collections.abc import Callable
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, shiftright
from pyspark.sql.types import StructType

from notifact.model import INT, columns
from notifact.operators.joins import broadcast_if_few
from notifact.sources.table import Batch, Table

# IDs increase over time and most changes affect recent IDs, so each bucket holds a range of 16.8 million
# consecutive IDs. Bucket numbers wrap around, which bounds the partition count for any ID values.
_RUN_BITS = 24
_BUCKETS = 4096
_BUCKET = "id_bucket"
_SPAN_BITS = 20
_MAX_RANGES = 32


class KeyedTable:
    """A table partitioned by ranges of `key`, a non-null integer column."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        self.table = Table(spark, path, _BUCKET)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.table.create(columns(*schema, **{_BUCKET: INT}))

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given buckets."""
        df = self.table.read()
        return (df if buckets is None else df.filter(col(_BUCKET).isin(buckets))).drop(
            _BUCKET
        )

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in `df` map to."""
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `df`.

        Files are sorted by key, so pushing down key-range predicates lets the scan skip unrelated data.
        """
        keys_df = df.select(self.key)
        sub_bucket = shiftright(self.key, _SPAN_BITS).bitwiseAND(
            (1 << _RUN_BITS - _SPAN_BITS) - 1
        )
        stats_df = keys_df.groupBy(self._bucket(), sub_bucket).agg(
            F.min(self.key), F.max(self.key), count("*")
        )
        spans = stats_df.toDF("bucket", "part", "low", "high", "size").collect()
        key_ranges = _coalesce_ranges([(span.low, span.high) for span in spans])
        in_key_range = reduce(
            or_, (col(self.key).between(*bounds) for bounds in key_ranges), lit(False)
        )
        candidates_df = self.read(list({span.bucket for span in spans})).filter(
            in_key_range
        )
        return candidates_df.join(
            broadcast_if_few(keys_df, sum(span.size for span in spans)),
            self.key,
            "left_semi",
        )

    def replace(self, df: DataFrame) -> None:
        self.table.replace(df.withColumn(_BUCKET, self._bucket()))

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.table.append(self._in_order(df), batch)

    def merge_recent_writes(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact recent writes like `Table.merge_recent_writes`, applying `transform` and sorting by key."""
        self.table.merge_recent_writes(
            lambda df: self._in_order(
                transform(df.drop(_BUCKET)).repartitionByRange(self.key)
            )
        )

    def upsert(
        self, changes_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the buckets affected by `changes_df` with `merge(existing_df, changes_df)`."""
        buckets = self.buckets_of(changes_df)
        if buckets:
            merged_df = merge(self.read(buckets), changes_df)
            self.table.replace_partitions(
                merged_df.withColumn(_BUCKET, self._bucket()), buckets
            )

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(
            _BUCKET, self.key
        )

    def _bucket(self) -> Column:
        return pmod(shiftright(self.key, _RUN_BITS), lit(_BUCKETS)).cast(INT)


def _coalesce_ranges(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge spans into at most `_MAX_RANGES` covering ranges, splitting at the widest gaps."""
    if not spans:
        return []
    lows, highs = zip(*sorted(spans))
    running_max = list(accumulate(highs, max))
    splits = sorted(
        range(1, len(lows)), key=lambda index: running_max[index - 1] - lows[index]
    )[: _MAX_RANGES - 1]
    starts = [0, *sorted(splits)]
    return [
        (lows[start], running_max[end - 1])
        for start, end in zip(starts, [*starts[1:], len(lows)])
    ]
