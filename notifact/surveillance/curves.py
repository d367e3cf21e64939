"""Daily, weekly and monthly epidemic curves and outbreak detection per municipality.

Facts are pre-aggregated by period, so window partition size is bounded by the number of calendar days or
location dimension members, regardless of how many facts a municipality has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    rank,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    year,
)

from notifact.functions.dates import month_label, week_start
from notifact.functions.measures import sum_columns
from notifact.model import CALENDAR, LOCATION
from notifact.warehouse.star import Star, is_dated

DAYS_PER_WEEK = 7
BASELINE_WEEKS = 4


def period_totals(star: Star, period: Column | str, *measure_columns: str) -> DataFrame:
    """Sum the measures of dated facts by municipality and period. `period` must derive from calendar columns."""
    measures_df = star.measures(CALENDAR, LOCATION, where=is_dated())
    return measures_df.groupBy("municipality", period).agg(
        *sum_columns(*measure_columns)
    )


def weekly_notifications(star: Star) -> DataFrame:
    """Sum notifications by municipality and week, Monday (`week_start`) to Sunday. Omits weeks without facts."""
    return period_totals(
        star, week_start(col("cal_date")).alias("week_start"), "notifications"
    )


def daily_curves(star: Star) -> DataFrame:
    """Return daily notifications with running totals and a seven-day moving average that counts missing days as 0."""
    day_window = Window.partitionBy("municipality").orderBy("day_number")
    rolling_window = day_window.rangeBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    daily_df = period_totals(star, "cal_date", "notifications", "deaths")
    return daily_df.withColumn("day_number", unix_date("cal_date")).select(
        "municipality",
        "cal_date",
        "notifications",
        (F.sum("notifications").over(rolling_window) / DAYS_PER_WEEK).alias("mean_7d"),
        F.sum("notifications").over(day_window).alias("running_notifications"),
        F.sum("deaths").over(day_window).alias("running_deaths"),
    )


def monthly_growth(star: Star) -> DataFrame:
    """Compare monthly notifications with one month and one year earlier, and rank them within each month (`place`)."""
    month = col("month")
    month_window = Window.partitionBy("municipality").orderBy("month_number")

    def lag_notifications(months: int) -> Column:
        return coalesce(
            F.sum("notifications").over(month_window.rangeBetween(-months, -months)),
            lit(0),
        )

    monthly_df = (
        period_totals(star, trunc("cal_date", "month").alias("month"), "notifications")
        .withColumn("month_number", year(month) * 12 + F.month(month))
        .withColumns(
            {
                "previous_month": lag_notifications(1),
                "previous_year": lag_notifications(12),
            }
        )
    )
    return monthly_df.select(
        month_label(month).alias("year_month"),
        "municipality",
        "notifications",
        "previous_month",
        "previous_year",
        try_divide(
            col("notifications") - col("previous_month"), "previous_month"
        ).alias("growth"),
        rank()
        .over(Window.partitionBy(month).orderBy(desc("notifications")))
        .alias("place"),
    )


def outbreak_episodes(
    star: Star, min_notifications: int = 5, factor: float = 1.5
) -> DataFrame:
    """Find runs of consecutive outbreak weeks per municipality, with each run's peak week (earliest on ties).

    An outbreak week has at least `min_notifications` and exceeds `factor` times the mean of the previous
    four weeks, where weeks without facts count as 0.
    """
    epoch_day = col("day_number")
    notifications = col("notifications")
    week_window = Window.partitionBy("municipality").orderBy(epoch_day)
    baseline_total = F.sum(notifications).over(
        week_window.rangeBetween(-BASELINE_WEEKS * DAYS_PER_WEEK, -1)
    )
    outbreak_weeks_df = (
        weekly_notifications(star)
        .withColumn("day_number", unix_date("week_start"))
        .withColumn("baseline", coalesce(baseline_total, lit(0)) / BASELINE_WEEKS)
        .filter(
            (notifications >= min_notifications)
            & (notifications > factor * col("baseline"))
        )
    )
    # Gaps and islands: the week and the row number advance together within a run, so their difference identifies it.
    runs_df = outbreak_weeks_df.withColumn(
        "run", epoch_day - DAYS_PER_WEEK * row_number().over(week_window)
    )
    return (
        runs_df.groupBy("municipality", "run")
        .agg(
            F.min("week_start").alias("start_week"),
            count("*").cast("int").alias("weeks"),
            F.sum(notifications).alias("notifications"),
            F.min(struct(-notifications, "week_start"))["week_start"].alias(
                "peak_week"
            ),
        )
        .drop("run")
    )
