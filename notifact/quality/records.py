"""Data quality profiling for raw extracts: field statistics, duplicates and age rule comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from notifact.functions.ages import (
    plausible_age_band,
    parse_age_or_zero,
    lenient_band,
    strict_band,
)
from notifact.functions.measures import death_flag, total, sum_columns
from notifact.functions.text import clean_text, strip_whitespace
from notifact.model import FIELDS, TEXT, UNKNOWN, columns
from notifact.operators.cleaning import clean_fields
from notifact.operators.constraints import value_counts
from notifact.operators.frames import create_literal_df, union_by_name
from notifact.session import scratch_table, small_tasks

_AGE_COLUMN = "idadenadatanotificacao"


def profile_fields(records_df: DataFrame) -> DataFrame:
    """Compute each field's null, blank, padded and distinct counts, maximum length and most frequent value.

    Values are aggregated first, so each distinct value is evaluated only once.
    """
    unpivoted_df = records_df.unpivot([], list(FIELDS), "field_name", "value")
    all_fields_df = create_literal_df(
        records_df.sparkSession, zip(FIELDS), columns(field_name=TEXT)
    )
    counts_df = union_by_name(
        [value_counts(unpivoted_df, unpivoted_df.columns), all_fields_df]
    ).withColumn("bare", strip_whitespace("value"))
    value = col("value")
    trimmed = col("bare")
    occurrences = col("occurrences")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-occurrences).alias("rarity"), value))
    )
    return counts_df.groupBy("field_name").agg(
        total(when(value.isNull(), occurrences)).alias("null_rows"),
        total(when(trimmed == "", occurrences)).alias("blank_rows"),
        total(when((trimmed != "") & (trimmed != value), occurrences)).alias(
            "padded_rows"
        ),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rarity"], lit(0)).alias("top_rows"),
    )


def find_exact_duplicates(records_df: DataFrame) -> DataFrame:
    """Find groups of records that match on all twelve cleaned fields, and count their duplicated deaths.

    Most records are unique, so a task keeps nearly all of its input in memory and partitions must be small.
    """
    duplicates_df = (
        clean_fields(records_df)
        .groupBy(*FIELDS)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .withColumn("surplus_deaths", (col("copies") - 1) * death_flag(col("evolucao")))
        .drop(*FIELDS)
    )
    with small_tasks(records_df, growth=2):
        return scratch_table(duplicates_df)


def compare_age_rules(records_df: DataFrame) -> DataFrame:
    """Count records and deaths for each combination of flat, lenient and strict age bands."""
    age_counts_df = records_df.groupBy(_AGE_COLUMN).agg(
        count("*").alias("notifications"),
        F.sum(death_flag(strip_whitespace("evolucao"))).alias("deaths"),
    )
    return age_counts_df.groupBy(
        coalesce(
            plausible_age_band(parse_age_or_zero(col(_AGE_COLUMN))), lit("dropped")
        ).alias("flat_band"),
        lenient_band(strip_whitespace(_AGE_COLUMN)).alias("lenient_band"),
        strict_band(strip_whitespace(_AGE_COLUMN)).alias("strict_band"),
    ).agg(*sum_columns("notifications", "deaths"))


def lenient_profile_loss(records_df: DataFrame) -> DataFrame:
    """Count the lookups that would fail if profiles used the lenient age rule while facts use the strict one.

    A record whose strict (age band, sex) key is not in the dimension maps to the unknown profile, losing its sex value.
    """
    age_sex_counts_df = value_counts(records_df, [_AGE_COLUMN, "sexo"])
    band_structs = array(
        struct(
            lenient_band(strip_whitespace(_AGE_COLUMN)), lit(True), lit(0).cast("long")
        ),
        struct(
            strict_band(strip_whitespace(_AGE_COLUMN)),
            lit(False),
            col("occurrences").alias("col3"),
        ),
    )
    is_unknown_member = (col("age_band") == UNKNOWN) & (col("sex") == UNKNOWN)
    return (
        age_sex_counts_df.select(
            clean_text("sexo").alias("sex"),
            inline(band_structs).alias("age_band", "creates", "lookups"),
        )
        .groupBy("age_band", "sex")
        .agg(
            (bool_or("creates") | is_unknown_member).alias("is_member"),
            *sum_columns("lookups")
        )
        .withColumn("lost", when(col("is_member"), 0).otherwise(col("lookups")))
    )
