"""Data quality checks and profiling for a data directory's source files, extract and star schema."""

from pyspark.sql import DataFrame, SparkSession

from notifact.model import FIELD_WIDTHS
from notifact.operators.constraints import oversized_values
from notifact.quality import reconciliation, records, star_checks
from notifact.quality.deliveries import check_files
from notifact.quality.star_checks import UniqueKey
from notifact.session import create_scratch_folder
from notifact.sources.datasets import (
    LINES,
    RECORDS,
    UPDATES,
    read_records,
    read_table,
    read_updates,
)
from notifact.sources.table import save
from notifact.warehouse.star import Star


def extract_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source file for missing columns, field count mismatches and duplicate delivery."""
    return check_files(read_table(spark, data_dir, LINES))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each primary, natural and merge key for uniqueness by saving and summarizing its duplicate values."""
    keys = _get_unique_keys(spark, data_dir)
    duplicates_table = save(
        star_checks.repeated_key_values(keys),
        create_scratch_folder(spark, "repeated-keys"),
    )
    return star_checks.unique_key_summary(keys, duplicates_table.read())


def repeated_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values of each primary, natural and merge key, with their counts."""
    return star_checks.repeated_key_values(_get_unique_keys(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table that have no matching dimension member."""
    return star_checks.foreign_key_violations(Star.in_data_folder(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and check result for each warehouse column."""
    return star_checks.null_summary(Star.in_data_folder(spark, data_dir))


def check_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the extract that exceed the staging column widths."""
    return oversized_values(read_records(spark, data_dir), "record_id", FIELD_WIDTHS)


def dimension_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that reference each dimension member."""
    return star_checks.member_usage(Star.in_data_folder(spark, data_dir))


def field_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of each raw field."""
    return records.profile_fields(read_records(spark, data_dir))


def duplicate_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of records that are exact duplicates after cleaning."""
    return records.find_exact_duplicates(read_records(spark, data_dir))


def age_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the age bands that the three age rules assign to the same records."""
    return records.compare_age_rules(read_records(spark, data_dir))


def profile_lookup_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records whose sex value would be lost if profiles were built with the lenient age rule."""
    return records.lenient_profile_loss(read_records(spark, data_dir))


def flat_star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly totals of the flat and warehouse dashboards for the same extract."""
    return reconciliation.reconcile_paths(read_records(spark, data_dir))


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how a full refresh would change the row counts per month and municipality."""
    return reconciliation.preview_reload(
        Star.in_data_folder(spark, data_dir), read_records(spark, data_dir)
    )


def _get_unique_keys(spark: SparkSession, data_dir: str) -> list[UniqueKey]:
    updates_df = read_updates(spark, data_dir)
    return [
        *star_checks.dimension_keys(Star.in_data_folder(spark, data_dir)),
        UniqueKey(RECORDS, "record_id", read_records(spark, data_dir), ["record_id"]),
        UniqueKey(UPDATES, "update_id", updates_df, ["update_id"]),
        UniqueKey(UPDATES, "record_id", updates_df, ["record_id"]),
    ]
