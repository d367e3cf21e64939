"""Find new dimension members and assign surrogate keys. Existing members always take precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, greatest, lit, month, year

from notifact.functions.ages import AgeRule, strict_band
from notifact.functions.dates import (
    date_key,
    day_first_date,
    to_epoch_days,
    month_label,
)
from notifact.functions.text import exceeds_width
from notifact.model import FIELD_WIDTHS, UNKNOWN, UNKNOWN_KEY, DateRange, Dimension
from notifact.operators.cleaning import clean_fields
from notifact.operators.frames import create_literal_df
from notifact.operators.numbering import add_row_numbers


def build_calendar(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build one date dimension row for each day in `date_range`."""
    day = date_from_unix_date(col("id").cast("int"))
    return spark.range(
        to_epoch_days(date_range.first),
        to_epoch_days(date_range.last) + 1,
        numPartitions=1,
    ).select(
        date_key(day).alias("date_key"),
        day.alias("cal_date"),
        year(day).alias("cal_year"),
        month(day).alias("cal_month"),
        month_label(day).alias("year_month"),
    )


def unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Return the dimension's unknown member, the default row for failed lookups."""
    return create_literal_df(
        spark, [(UNKNOWN_KEY, *dimension.unknown_member)], dimension.schema
    )


def natural_key_columns(
    dimension: Dimension, age_rule: AgeRule = strict_band
) -> list[Column]:
    """Return the expressions that derive a dimension's natural key from a cleaned record."""
    parsers = {"cal_date": day_first_date, "age_band": age_rule}
    return [
        (parsers[name](col(field)) if name in parsers else col(field)).alias(name)
        for name, field in zip(dimension.natural_key, dimension.source_fields)
    ]


def extract_natural_keys(
    cleaned_records: DataFrame, dimension: Dimension, age_rule: AgeRule = strict_band
) -> DataFrame:
    """Extract natural keys from cleaned records, deduplicating source values first to avoid reparsing them."""
    return (
        cleaned_records.select(*dimension.source_fields)
        .distinct()
        .select(natural_key_columns(dimension, age_rule))
    )


def extract_raw_natural_keys(
    records: DataFrame, dimension: Dimension, age_rule: AgeRule = strict_band
) -> DataFrame:
    """Extract natural keys from raw records, dropping those with oversized values.

    Ages are exempt from the length check because their raw text is not stored.
    """
    source_values = records.select(*dimension.source_fields)
    for name, field in zip(dimension.natural_key, dimension.source_fields):
        if name != "age_band":
            source_values = source_values.filter(
                ~exceeds_width(field, FIELD_WIDTHS[field])
            )
    return extract_natural_keys(
        clean_fields(source_values.distinct(), source_values.columns),
        dimension,
        age_rule,
    )


def filter_known_values(df: DataFrame, column_name: str) -> DataFrame:
    """Keep rows where the column is neither null nor the unknown label."""
    return df.filter(col(column_name) != UNKNOWN)


def drop_key_conflicts(
    candidates: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Drop candidates whose preassigned surrogate key or natural key already exists in `members`."""
    natural_key = list(dimension.natural_key)
    new_key_candidates = candidates.join(
        members.select(dimension.key), dimension.key, "left_anti"
    )
    return new_key_candidates.join(
        members.select(natural_key), natural_key, "left_anti"
    )


def get_max_keys(df: DataFrame, *keys: str) -> dict[str, int]:
    """Return the maximum of each key column (at least 0) as the high-water mark for key allocation."""
    return (
        df.agg(*(greatest(F.max(key), lit(0)).alias(key) for key in keys))
        .first()
        .asDict()
    )


def build_new_members(
    candidates: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    high_water_mark: int = 0,
) -> DataFrame:
    """Assign consecutive surrogate keys, in natural key order, to distinct candidates not yet in `members`.

    Keys start after the largest existing key or `high_water_mark`, whichever is greater.
    """
    natural_key = list(dimension.natural_key)
    new_members = candidates.distinct().join(
        members.select(natural_key), natural_key, "left_anti"
    )
    max_key = max(high_water_mark, get_max_keys(members, dimension.key)[dimension.key])
    return add_row_numbers(new_members, natural_key, dimension.key, start=max_key + 1)
