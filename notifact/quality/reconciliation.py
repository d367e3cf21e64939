"""Reconciliation checks: flat table versus star schema, and stored versus incoming data."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from notifact.functions.dates import month_label
from notifact.functions.measures import TOTAL_COLUMNS, sum_columns
from notifact.functions.text import clean_text
from notifact.model import (
    CALENDAR,
    CALENDAR_RANGE,
    FACT_MEASURES,
    LOCATION,
    UNDATED_FLAT_MONTH,
    UNKNOWN_MONTH,
    DateRange,
)
from notifact.operators.cleaning import clean_fields, with_calendar_date
from notifact.operators.constraints import value_counts
from notifact.operators.dimensions import build_calendar
from notifact.operators.facts import build_facts
from notifact.operators.frames import union_by_name
from notifact.reports.flat import aggregate_measures_by_date
from notifact.warehouse.star import Star

_UNDATED = "undated"


def reconcile_paths(
    records_df: DataFrame, date_range: DateRange = CALENDAR_RANGE
) -> DataFrame:
    """Compare monthly totals from the flat table with those from facts built from the same records.

    The pipelines differ on padded text, year-first dates and dates outside the calendar. Only three fields affect
    the totals, so facts are built for their distinct combinations and weighted by occurrence count.
    """
    fields = ["datanotificacao", "classificacao", "evolucao"]
    calendar_df = build_calendar(records_df.sparkSession, date_range)
    combinations_df = clean_fields(value_counts(records_df, fields), fields)
    facts_df = build_facts(
        combinations_df, {CALENDAR: calendar_df}, keep=["occurrences"]
    )
    weighted_measures = {
        name: col(measure) * col("occurrences")
        for name, measure in zip(TOTAL_COLUMNS, FACT_MEASURES)
    }
    sources = {
        "flat": aggregate_measures_by_date(records_df).replace(
            UNDATED_FLAT_MONTH, _UNDATED, "year_month"
        ),
        "star": facts_df.withColumns(weighted_measures)
        .join(calendar_df, CALENDAR.key, "left")
        .fillna(_UNDATED, "year_month"),
    }
    measures_df = union_by_name(
        df.select(
            "year_month",
            *(col(name).alias(f"{source}_{name}") for name in TOTAL_COLUMNS),
        )
        for source, df in sources.items()
    )
    monthly_df = measures_df.groupBy("year_month").agg(
        *sum_columns(
            *(f"{source}_{name}" for name in TOTAL_COLUMNS for source in sources)
        )
    )
    return monthly_df.withColumn(
        "agree",
        reduce(and_, (col(f"flat_{n}") == col(f"star_{n}") for n in TOTAL_COLUMNS)),
    )


def preview_reload(
    star: Star, records_df: DataFrame, date_range: DateRange = CALENDAR_RANGE
) -> DataFrame:
    """Compare row counts per month and municipality before and after a full refresh; `verdict` is the change type."""
    stored_df = star.measures(CALENDAR, LOCATION).select(
        "year_month", "municipality", col("facts").alias("stored_rows")
    )
    incoming_df = with_calendar_date(records_df, date_range).select(
        month_label(col("cal_date"), UNKNOWN_MONTH).alias("year_month"),
        clean_text("municipio").alias("municipality"),
        lit(1).alias("incoming_rows"),
    )
    before = col("stored_rows")
    after = col("incoming_rows")
    change_type = (
        when(before == 0, "added")
        .when(after == 0, "removed")
        .when(before == after, "same")
        .otherwise("changed")
    )
    grouped = union_by_name([stored_df, incoming_df]).groupBy(
        "year_month", "municipality"
    )
    return grouped.agg(*sum_columns("stored_rows", "incoming_rows")).withColumn(
        "verdict", change_type
    )
