"""Streaming metrics, each stored in a table that is overwritten after every micro-batch.

State is one row per month, day, or municipality and year. That is small enough to retain indefinitely, so there
is no watermark and late records are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    isnull,
    lit,
    max_by,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from notifact.functions.dates import utc_date
from notifact.functions.measures import sum_columns
from notifact.model import CALENDAR, LOCATION
from notifact.operators.cleaning import with_calendar_date
from notifact.operators.ranking import top_k_per_group
from notifact.reports.flat import build_flat_table
from notifact.session import changed_setting, materialize
from notifact.sources.table import Batch, Table
from notifact.streaming.runner import (
    STATE_PARTITIONS,
    for_each_batch,
    start_publishing_aggregate,
)
from notifact.warehouse.star import Star, is_dated


def start_monthly_kpis(
    records_df: DataFrame, path: str, every: str | None = None, expire: bool = False
) -> StreamingQuery:
    """Maintain the flat dashboard's monthly totals and each month's latest receipt timestamp."""
    monthly_df = (
        build_flat_table(records_df)
        .groupBy("year_month")
        .agg(
            count("*").alias("notifications"),
            F.sum("is_confirmed").alias("confirmed"),
            F.sum("is_death").alias("deaths"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return start_publishing_aggregate(monthly_df, "monthly_kpis", path, every, expire)


def start_top_municipalities(
    facts_df: DataFrame,
    star: Star,
    path: str,
    k: int = 10,
    every: str | None = None,
    expire: bool = False,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain each year's top `k` municipalities by notifications, using the star schema's dimensions.

    Totals are kept for all municipalities, so one that drops off the leaderboard and returns has its full count.
    Each batch ranks only its updated totals together with the current leaderboard. It also writes them to a
    changelog, because a negative fact can decrease a leader's total; only then are all totals re-ranked.

    On the first run, set `state_partitions` to one per million expected (municipality spelling, year) pairs.
    """
    spark = facts_df.sparkSession
    group_keys = ["cal_year", "municipality"]
    totals_df = (
        star.described(facts_df.filter(is_dated()), CALENDAR, LOCATION)
        .groupBy(group_keys)
        .agg(*sum_columns("notifications"))
    )

    def rank_top_k(df: DataFrame) -> DataFrame:
        top_df = top_k_per_group(df, "cal_year", "notifications", ["municipality"], k)
        return top_df.select("cal_year", "place", "municipality", "notifications")

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(totals_df.columns).withColumn(
            "batch", lit(batch_id).cast("long")
        )

    def get_latest_totals(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(group_keys)
            .agg(max_by("notifications", "batch"), F.max("batch"))
            .toDF(*df.columns)
        )

    leaderboard = Table(spark, path)
    changelog = Table(spark, f"{path}/sums")
    leaderboard.create(rank_top_k(totals_df).schema)
    changelog.create(with_batch_id(totals_df, -1).schema)

    def update_leaderboard(batch_df: DataFrame, batch: Batch) -> None:
        changes_df = with_batch_id(materialize(batch_df), batch.number)
        leaders_df = with_batch_id(leaderboard.read(), -1)
        changelog.append(changes_df, batch)
        changelog.merge_recent_writes(get_latest_totals)
        leader_changes_df = changes_df.join(
            leaders_df.withColumnRenamed("notifications", "before"), group_keys
        )
        no_decreases = leader_changes_df.filter(
            col("notifications") < col("before")
        ).isEmpty()
        leaderboard.replace(
            rank_top_k(
                get_latest_totals(
                    leaders_df.union(changes_df) if no_decreases else changelog.read()
                )
            ),
            batch,
        )

    cleanup_tables = [leaderboard, changelog] if expire else []
    with changed_setting(spark, "spark.sql.shuffle.partitions", state_partitions):
        return for_each_batch(
            totals_df,
            "top_municipalities",
            path,
            update_leaderboard,
            every,
            cleanup_tables,
            output_mode="update",
        )


def start_intake_monitor(
    records_df: DataFrame,
    path: str,
    period_days: int = 7,
    late_after_days: int = 14,
    every: str | None = None,
    expire: bool = False,
) -> StreamingQuery:
    """Maintain total, late and undated record counts over sliding windows that start at each UTC midnight.

    The stream aggregates by receipt date first, so only daily counts, not records, are exploded into windows.
    """
    day = col("day")
    daily_df = (
        with_calendar_date(records_df)
        .withColumn("day", utc_date(col("received_at")))
        .groupBy(day)
        .agg(
            count("*").alias("records"),
            count_if(datediff(day, "cal_date") > late_after_days).alias("late_records"),
            count_if(isnull("cal_date")).alias("undated_records"),
        )
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn(
            "start_date", explode(sequence(date_sub(day, period_days - 1), day))
        )
        return exploded_df.groupBy("start_date").agg(
            *sum_columns("records", "late_records", "undated_records")
        )

    return start_publishing_aggregate(
        daily_df, "intake_monitor", path, every, expire, aggregate_windows
    )
