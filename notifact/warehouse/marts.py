"""Data marts for downstream tools: denormalized exports and pre-aggregated totals."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, grouping_id, lit, when

from notifact.functions.measures import TOTAL_COLUMNS, total, sum_columns
from notifact.model import (
    ALL,
    ANSWERS,
    CALENDAR,
    DIMENSIONS,
    FACT_KEYS,
    FACT_MEASURES,
    LOCATION,
    PROFILE,
    YES,
)
from notifact.operators.facts import LOOKUP_EXPANSION_FACTOR
from notifact.session import small_tasks, write_partitioned
from notifact.sources.files import Folder, escape_glob
from notifact.warehouse.star import Star

CUBE_ATTRIBUTES = ("year_text", "municipality", "age_band", "sex")

_EXPORT_MARKER = "_NOTIFACT_EXPORT"


def join_fact_dimensions(star: Star) -> DataFrame:
    """Inner join the facts to all four dimensions, returning foreign keys, record attributes and measures."""
    return star.described(star.facts, *DIMENSIONS).select(
        *FACT_KEYS, "municipality", "age_band", "sex", *ANSWERS, *FACT_MEASURES
    )


def denormalize_facts(star: Star) -> DataFrame:
    """Replace each fact's foreign keys with dimension attributes, which are null for unmatched keys."""
    return star.described(star.facts, *DIMENSIONS, how="left").select(
        "cal_date",
        "cal_year",
        "year_month",
        "municipality",
        "age_band",
        "sex",
        *ANSWERS,
        *FACT_MEASURES,
    )


def export_wide(star: Star, output_path: str) -> DataFrame:
    """Export the denormalized facts as plain Parquet, replacing any previous export, and read them back.

    The output is partitioned by `cal_year`, with a separate partition for null years. Partitions are swapped
    in once fully written. The previous export's partitions are moved under `_previous`, which Parquet readers
    ignore. Raises `FileExistsError` if the folder is neither empty nor a previous export.
    """
    wide_df = denormalize_facts(star)
    folder = Folder(wide_df.sparkSession, output_path)
    run_id = uuid4().hex
    if not folder.exists(_EXPORT_MARKER):
        if folder.names():
            raise FileExistsError(
                f"{folder.path} is neither empty nor an earlier export."
            )
        folder.create_text(_EXPORT_MARKER, "")

    with small_tasks(star.facts, LOOKUP_EXPANSION_FACTOR):
        write_partitioned(wide_df, f"{folder.path}/_next/{run_id}", "cal_year")
    for source, destination in ((".", f"_previous/{run_id}"), (f"_next/{run_id}", ".")):
        for name in folder.names(source):
            if name.startswith("cal_year="):
                folder.move(f"{source}/{name}", f"{destination}/{name}")
    return (
        wide_df.sparkSession.read.schema(wide_df.schema)
        .parquet(escape_glob(folder.path))
        .select(wide_df.columns)
    )


def monthly_profile_totals(star: Star) -> DataFrame:
    """Aggregate totals and notifications with any comorbidity by month, municipality, age band and sex."""
    has_comorbidity = lit(YES).isin(*map(col, ANSWERS))
    grouped = star.measures(*DIMENSIONS).groupBy(
        "year_month", "municipality", "age_band", "sex"
    )
    return grouped.agg(
        *sum_columns(*TOTAL_COLUMNS),
        total(when(has_comorbidity, col("notifications"))).alias("with_comorbidity"),
    )


def cube(star: Star) -> DataFrame:
    """Compute totals for all 16 grouping sets of year, municipality, age band and sex.

    `rolled_up` is the grouping ID: one bit per rolled-up attribute, with year as the most significant bit.
    Facts are pre-aggregated at the finest grain, so only the aggregated rows are expanded 16 times.
    """
    base_totals = (
        star.measures(CALENDAR, LOCATION, PROFILE)
        .groupBy("cal_year", "municipality", "age_band", "sex")
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .withColumn("year_text", col("cal_year").cast("string"))
    )
    cube_df = base_totals.cube(*CUBE_ATTRIBUTES).agg(
        grouping_id().cast("int").alias("rolled_up"), *sum_columns(*TOTAL_COLUMNS)
    )
    return cube_df.select("rolled_up", *CUBE_ATTRIBUTES, *TOTAL_COLUMNS).fillna(
        ALL, list(CUBE_ATTRIBUTES)
    )
