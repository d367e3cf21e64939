"""Rankings and exact percentiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when


def top_k_per_group(
    df: DataFrame, group_col: str, measure_col: str, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows per group by descending `measure_col`, with a 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    rank_window = Window.partitionBy(group_col).orderBy(desc(measure_col), *tiebreakers)
    return df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )


def histogram_percentiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute total `records` and the named percentiles per group from a (group, value, records) histogram.

    Uses the nearest-rank method: the smallest value whose cumulative share of records reaches the percentile.
    For low-cardinality values such as ages or days, the histogram stays small regardless of group size.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "_so_far": F.sum("records").over(group_window.orderBy(value_col)),
            "_all": F.sum("records").over(group_window),
        }
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("records").alias("records"),
        *(
            F.min(
                when(col("_so_far") * 100 >= col("_all") * percent, col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
