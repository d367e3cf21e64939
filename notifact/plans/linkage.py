"""Plans for spelling clustering and record linkage over a data directory's extract."""

from pyspark.sql import DataFrame, SparkSession

from notifact.linkage.cases import link_cases, compute_monthly_overcount
from notifact.linkage.patients import link_named_reports
from notifact.linkage.spellings import (
    build_reporting_names,
    cluster_spellings,
    aggregate_by_reporting_name,
)
from notifact.model import LOCATION
from notifact.session import create_scratch_folder
from notifact.sources.datasets import NAMED_REPORTS, read_records, read_table
from notifact.sources.table import save
from notifact.warehouse.star import Star


def municipality_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each municipality spelling to a proposed canonical name."""
    return cluster_spellings(read_records(spark, data_dir))


def location_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the warehouse's yearly totals by spelling cluster, using a lookup table of reporting names."""
    star = Star.in_data_folder(spark, data_dir)
    names_df = build_reporting_names(
        read_records(spark, data_dir), star.members(LOCATION)
    )
    return aggregate_by_reporting_name(
        star, save(names_df, create_scratch_folder(spark, "reporting-names")).read()
    )


def probable_duplicate_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that probably describe the same case as another record, flagging the duplicates."""
    return link_cases(read_records(spark, data_dir))


def duplicate_overcount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly overcount of notifications and deaths caused by probable duplicates."""
    return compute_monthly_overcount(read_records(spark, data_dir))


def named_case_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each report with a patient name to a case, flagging duplicates of earlier reports."""
    return link_named_reports(read_table(spark, data_dir, NAMED_REPORTS))
