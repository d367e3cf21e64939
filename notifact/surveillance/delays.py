"""Reporting delay statistics and nowcasts for days with incomplete data."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    sequence,
    struct,
    try_divide,
)

from notifact.functions.dates import utc_date, utc_midnight
from notifact.functions.text import clean_text
from notifact.operators.cleaning import with_calendar_date
from notifact.operators.ranking import histogram_percentiles

_DELAY_PERCENTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99, "max_days": 100}


def delay_percentiles(records_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay in days from notification to receipt, per municipality.

    Undated records and records received before their notification date have no valid delay and are excluded.
    """
    histogram_df = (
        _with_delay(records_df)
        .groupBy(clean_text("municipio").alias("municipality"), "delay")
        .agg(count_if(col("delay") >= 0).alias("records"))
        .filter(col("records") > 0)
    )
    return histogram_percentiles(
        histogram_df, ["municipality"], "delay", _DELAY_PERCENTILES
    )


def nowcast(records_df: DataFrame, as_of: date, horizon_days: int = 28) -> DataFrame:
    """Estimate the final count for each recent day from the records received by the end of `as_of`.

    Days at least `horizon_days` old are treated as complete. The fraction of their records received within n
    days is the `completeness` of a day that is n days old. Its `estimate` is `reported` divided by `completeness`.
    """
    delay = col("delay")
    age_days = least(datediff(lit(as_of), "cal_date"), lit(horizon_days))
    # The reporting triangle has at most (horizon_days + 1) squared cells, regardless of the record count.
    triangle_df = (
        _with_delay(
            records_df.filter(
                col("received_at") < utc_midnight(as_of + timedelta(days=1))
            )
        )
        .groupBy(age_days.alias("age"), delay)
        .agg(count_if(delay.between(0, horizon_days)).alias("records"))
        .filter(col("records") > 0)
        .agg(collect_list(struct("age", "delay", "records")).alias("cells"))
    )

    def count_records(predicate: Callable[[Column], Column]) -> Column:
        cells = F.filter("cells", predicate)
        return aggregate(
            cells, lit(0).cast("long"), lambda acc, cell: acc + cell["records"]
        )

    lag = col("lag_days")
    historical_total = count_records(lambda cell: cell["age"] == horizon_days)
    historical_within_lag = count_records(
        lambda cell: (cell["age"] == horizon_days) & (cell["delay"] <= lag)
    )
    daily_df = triangle_df.withColumn(
        "lag_days", explode(sequence(lit(0), lit(horizon_days - 1)))
    ).select(
        date_sub(lit(as_of), lag).alias("cal_date"),
        lag,
        count_records(lambda cell: cell["age"] == lag).alias("reported"),
        try_divide(historical_within_lag, historical_total).alias("completeness"),
    )
    return daily_df.withColumn("estimate", try_divide("reported", "completeness"))


def _with_delay(records_df: DataFrame) -> DataFrame:
    return with_calendar_date(records_df).withColumn(
        "delay", datediff(utc_date(col("received_at")), "cal_date")
    )
