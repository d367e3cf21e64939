"""Sequential row numbering that avoids the single-partition shuffle of a global window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from notifact.session import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, beginning at `start`, in ascending `order_by` order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset to form one sequence.
    Spark picks range boundaries by sampling, so the partitions are materialized before computing the offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = start - min_id
        start += row_count
    return partitioned_df.withColumn(
        output_col, col(output_col) + get(lit(offsets), col("_range"))
    ).drop("_range")
