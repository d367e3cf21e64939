"""Clustering of the spelling variants that split one municipality across location dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, when

from notifact.functions.measures import TOTAL_COLUMNS, sum_columns
from notifact.functions.text import normalize_text, strip_whitespace
from notifact.model import CALENDAR, FIELD_WIDTHS, LOCATION, UNKNOWN_KEY
from notifact.operators.components import connected_components
from notifact.operators.frames import union_by_name
from notifact.operators.joins import broadcast_if_small, prepare_lookup
from notifact.operators.near_strings import find_single_edit_links
from notifact.session import scratch_table
from notifact.warehouse.star import Star

# One edit turns almost any shorter name into a different one.
MIN_SPELLING_LENGTH = 5


def cluster_spellings(records: DataFrame, *locations: DataFrame) -> DataFrame:
    """Return each spelling with its `records` count and its cluster's totals and most frequent (`canonical`) name.

    Spellings are linked if they are at most one edit apart, ignoring accents and letter case. Each connected
    component is a cluster. Names from `locations` are also clustered, but don't add to the record counts.
    """
    has_valid_length = length("spelling").between(
        MIN_SPELLING_LENGTH, FIELD_WIDTHS["municipio"]
    )
    record_spellings = records.select(
        strip_whitespace("municipio").alias("spelling"), lit(True).alias("is_record")
    )
    spellings = scratch_table(
        union_by_name(
            [
                record_spellings,
                *(
                    members.select(strip_whitespace("municipality").alias("spelling"))
                    for members in locations
                ),
            ]
        )
        .groupBy("spelling")
        .agg(count("is_record").alias("records"))
        .filter(has_valid_length)
        .withColumn("node", normalize_text(col("spelling")))
    )
    components = connected_components(
        find_single_edit_links(spellings.select("node").distinct())
    )
    clustered = spellings.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    cluster_stats = clustered.groupBy("component").agg(
        F.min(struct(-col("records"), "spelling"))["spelling"].alias("canonical"),
        count("*").alias("group_spellings"),
        F.sum("records").alias("group_records"),
    )
    return clustered.join(prepare_lookup(cluster_stats), "component").drop(
        "node", "component"
    )


def build_reporting_names(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Return (location_key, municipality), mapping each member to its spelling cluster's canonical name.

    The unknown member, and those whose names are too short or too long to compare, keep their stored name.
    """
    spelling = when(col(LOCATION.key) != UNKNOWN_KEY, strip_whitespace("municipality"))
    with_canonical = locations.withColumn("spelling", spelling).join(
        cluster_spellings(records, locations), "spelling", "left"
    )
    return with_canonical.select(
        LOCATION.key, coalesce("canonical", "municipality").alias("municipality")
    )


def aggregate_by_reporting_name(star: Star, reporting_names: DataFrame) -> DataFrame:
    """Return the totals and the number of `members` with facts, per reporting name and year.

    `reporting_names` is the materialized output of `build_reporting_names`.
    """
    member_totals = (
        star.measures(CALENDAR, LOCATION)
        .groupBy(LOCATION.key, "cal_year")
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )
    grouped = member_totals.join(
        broadcast_if_small(reporting_names), LOCATION.key
    ).groupBy("municipality", "cal_year")
    return grouped.agg(count("*").alias("members"), *sum_columns(*TOTAL_COLUMNS))
