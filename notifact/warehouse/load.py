"""Batch loads: full refreshes and single-year backfills from files or records.

A load publishes staging, then new dimension members, then the fact table. Each step is idempotent, so an
interrupted load leaves the previous fact table readable and can be recovered by rerunning it.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from notifact.functions.ages import AgeRule, strict_band
from notifact.functions.dates import day_first_date
from notifact.functions.text import strip_whitespace
from notifact.model import CALENDAR, CALENDAR_RANGE, FIELDS, DateRange
from notifact.operators.cleaning import has_oversized_field, require_columns
from notifact.operators.facts import LOOKUP_EXPANSION_FACTOR, build_facts
from notifact.operators.frames import union_by_name
from notifact.operators.joins import broadcast_if_small
from notifact.session import run_concurrently, small_tasks
from notifact.sources.extracts import Dialect, Extracts
from notifact.warehouse.integrity import require_integrity
from notifact.warehouse.store import PARTITIONED_FACT_SCHEMA, Warehouse

log = logging.getLogger(__name__)


class DeliveryRejectedError(Exception):
    """Raised when a delivery has no valid records to replace the existing facts."""


def _log_step(step: str) -> None:
    log.info("Published %s", step)


@dataclass(frozen=True)
class LoadOptions:
    """Options for a full refresh.

    `calendar` is the range of the date dimension; records outside it map to the unknown date.
    `member_age_rule` assigns age bands to new profiles. Fact lookups always use the strict rule, so with the
    lenient rule a record aged "45.7" may match no profile and lose its sex attribute.
    `after_step` is called with the name of each published step.
    """

    calendar: DateRange = CALENDAR_RANGE
    member_age_rule: AgeRule = strict_band
    after_step: Callable[[str], None] = _log_step


def load_extracts(
    spark: SparkSession,
    input_folder: str,
    location: str,
    dialect: Dialect = Dialect(),
    max_records: int | None = None,
    options: LoadOptions = LoadOptions(),
) -> Warehouse:
    """Refresh the warehouse at `location` from delimited files, quarantining files with missing columns.

    A delivery with no valid records never overwrites existing facts: it raises before any table is modified.
    """
    extracts = Extracts(spark, input_folder, FIELDS, dialect, None, max_records)
    warehouse = Warehouse(spark, location)
    records = _read_validated_records(extracts, warehouse)
    warehouse.staging.quarantined_files.replace(extracts.skipped_files())
    return load_records(records, location, options)


def load_records(
    records: DataFrame, location: str, options: LoadOptions = LoadOptions()
) -> Warehouse:
    """Refresh the warehouse at `location` from a full extract, creating it if needed.

    New members are appended to the dimensions. The staging, quarantine and fact tables are overwritten.
    """
    warehouse = _stage_records(records, location, options.calendar)
    options.after_step("staging")
    staged_df = warehouse.staging.read()
    existing_members = warehouse.members()
    warehouse.add_members(staged_df, options.member_age_rule)
    options.after_step("dimensions")
    star = warehouse.star()
    with small_tasks(staged_df, LOOKUP_EXPANSION_FACTOR):
        facts = build_facts(staged_df, star.all_members(), keep=["file_name"]).select(
            PARTITIONED_FACT_SCHEMA.names
        )
        warehouse.fact.replace(
            facts,
            on_written=lambda df: require_integrity(
                star.with_facts(df), existing_members
            ),
        )
    options.after_step("fact")
    return warehouse


def backfill_extracts(
    spark: SparkSession,
    input_folder: str,
    location: str,
    year: int,
    dialect: Dialect = Dialect(),
) -> Warehouse:
    """Backfill one year from delimited files, upserting files with missing columns into the quarantine table.

    If facts already exist and the delivery has no valid records for that year, raises before any table is modified.
    """
    extracts = Extracts(spark, input_folder, FIELDS, dialect)
    warehouse = Warehouse(spark, location)
    records = _read_validated_records(extracts, warehouse, year)
    warehouse.staging.create()
    quarantine = warehouse.staging.quarantined_files
    skipped_files = extracts.skipped_files()
    quarantine.replace(
        quarantine.read()
        .join(skipped_files, "file_name", "left_anti")
        .union(skipped_files)
    )
    return backfill_year(records, location, year)


def backfill_year(records: DataFrame, location: str, year: int) -> Warehouse:
    """Overwrite one year's facts and quarantined records from the extract, preserving those of other years."""
    warehouse = _stage_records(
        records.filter(_is_in_year(year)),
        location,
        DateRange.of_year(year),
        ~_is_in_year(year),
    )
    staged_df = warehouse.staging.read()
    existing_members = warehouse.members()
    warehouse.add_members(staged_df, above=warehouse.highest_fact_keys())

    star = warehouse.star()
    year_dates = broadcast_if_small(
        star.members(CALENDAR).filter(col("cal_year") == year)
    )
    unmatched_facts = star.pruned_to([year]).facts.join(
        year_dates, CALENDAR.key, "left_anti"
    )

    def audit(written_df: DataFrame) -> None:
        require_integrity(
            star.with_facts(written_df.join(year_dates, CALENDAR.key, "left_semi")),
            existing_members,
        )

    facts = union_by_name(
        [
            build_facts(staged_df, star.all_members(), keep=["file_name"]),
            unmatched_facts,
        ]
    )
    warehouse.fact.replace_partitions(facts, [year], on_written=audit)
    return warehouse


def _is_in_year(year: int) -> Column:
    contains_year = col("datanotificacao").contains(f"/{year:04d}")
    return contains_year & F.year(
        day_first_date(strip_whitespace("datanotificacao"))
    ).eqNullSafe(year)


def _read_validated_records(
    extracts: Extracts, warehouse: Warehouse, year: int | None = None
) -> DataFrame:
    """Read a delivery's records, raising if the load would overwrite existing facts with an empty result."""
    extracts.report_skipped_files()
    records = extracts.records()
    if warehouse.has_facts():
        records_to_load = records if year is None else records.filter(_is_in_year(year))
        if records_to_load.filter(~has_oversized_field()).isEmpty():
            raise DeliveryRejectedError(
                f"The delivery has no acceptable record, so {warehouse.location} is unchanged."
            )
    return records


def _stage_records(
    records: DataFrame,
    location: str,
    date_range: DateRange,
    retain_quarantined: Column | None = None,
) -> Warehouse:
    require_columns(records)
    warehouse = Warehouse(records.sparkSession, location)
    warehouse.staging.create()

    def prepare_star() -> None:
        warehouse.create_missing_tables()
        warehouse.extend_calendar(date_range)

    run_concurrently(
        warehouse.spark,
        [partial(warehouse.staging.replace, records, retain_quarantined), prepare_star],
    )
    return warehouse
