"""Build fact rows from cleaned records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, min_by, when

from notifact.functions.measures import confirmed_flag, death_flag
from notifact.model import (
    CALENDAR,
    FACT_MEASURES,
    FACT_SCHEMA,
    FACT_YEAR,
    UNKNOWN_KEY,
    UNKNOWN_YEAR,
    Dimension,
)
from notifact.operators.dimensions import natural_key_columns
from notifact.operators.joins import broadcast_if_small, prepare_lookup

# Approximate ratio of shuffled to on-disk fact size when a dimension is too large to broadcast.
LOOKUP_EXPANSION_FACTOR = 8


def lookup_surrogate_key(
    df: DataFrame, members: DataFrame, dimension: Dimension, also: Sequence[str] = ()
) -> DataFrame:
    """Join on the natural key to add the surrogate key and the `also` attributes, or null if unmatched.

    If a corrupt dimension has duplicate natural keys, the lowest surrogate key is used to prevent fan-out.
    """
    natural_key = list(dimension.natural_key)
    key_lookup = members.groupBy(natural_key).agg(
        F.min(dimension.key).alias(dimension.key),
        *(min_by(name, dimension.key).alias(name) for name in also),
    )
    return df.join(prepare_lookup(key_lookup), natural_key, "left")


def build_facts(
    cleaned_records: DataFrame,
    dimension_tables: Mapping[Dimension, DataFrame],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per record, with the `keep` columns first. Failed lookups get the unknown member's key.

    Adds a foreign key for each dimension in `dimension_tables`, which must include the calendar.
    """
    df = cleaned_records.select(
        *keep,
        *(
            column
            for dimension in dimension_tables
            for column in natural_key_columns(dimension)
        ),
        lit(1).alias("notifications"),
        confirmed_flag(col("classificacao")).alias("is_confirmed"),
        death_flag(col("evolucao")).alias("is_death"),
    )
    for dimension, members in dimension_tables.items():
        df = lookup_surrogate_key(
            df, members, dimension, also=["cal_year"] if dimension is CALENDAR else []
        )
    foreign_keys = [dimension.key for dimension in dimension_tables]
    facts = df.select(
        *keep, *foreign_keys, *FACT_MEASURES, col("cal_year").alias(FACT_YEAR)
    )
    return facts.fillna(
        dict.fromkeys(foreign_keys, UNKNOWN_KEY) | {FACT_YEAR: UNKNOWN_YEAR}
    )


def with_fact_year(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the year partition column to facts that already have their dimension keys.

    A date key missing from the calendar falls back to the year encoded in the key (yyyyMMdd), so the row is
    already in the correct partition if that date is added later.
    """
    date_key = col(CALENDAR.key)
    year_from_key = when(
        date_key.between(1_01_01, 9999_12_31), floor(date_key / 10_000).cast("int")
    )
    year_lookup = broadcast_if_small(calendar.select(CALENDAR.key, "cal_year"))
    return facts.join(year_lookup, CALENDAR.key, "left").select(
        *FACT_SCHEMA.names,
        coalesce("cal_year", year_from_key, lit(UNKNOWN_YEAR)).alias(FACT_YEAR),
    )
