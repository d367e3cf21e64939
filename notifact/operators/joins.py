"""Size-aware broadcast join hints.

Every misspelling in the source adds a dimension member, so no dimension is assumed to be small. A DataFrame
above the threshold gets no hint: the join shuffles, and adaptive query execution splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from notifact.session import scratch_table
from notifact.sources.files import input_bytes

MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 500_000


def is_small(stored: DataFrame) -> bool:
    """Return whether the DataFrame is backed by files that are small enough to broadcast."""
    return input_bytes(stored) <= MAX_BROADCAST_BYTES and bool(stored.inputFiles())


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, or a subset or aggregate of one, if its input files are small."""
    return broadcast(stored) if is_small(stored) else stored


def broadcast_if_few(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the caller-supplied `row_count` is within the limit. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Prepare an aggregate of a stored table for a skewed join on its grouping key.

    A large aggregate is materialized first. Otherwise Spark would reuse the aggregation's shuffle for the
    join, which prevents it from splitting skewed partitions.
    """
    return (
        broadcast(lookup)
        if is_small(lookup)
        else broadcast_if_small(scratch_table(lookup))
    )
