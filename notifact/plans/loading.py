"""Dry runs of the warehouse loads. Each plan runs on scratch copies and returns the resulting state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from notifact.functions.measures import sum_columns
from notifact.model import (
    CALENDAR,
    FACT_SCHEMA,
    FIELDS,
    LOCATION,
    OBSERVED_DIMENSIONS,
    UNKNOWN,
    UNKNOWN_YEAR,
)
from notifact.operators.cleaning import clean_fields
from notifact.operators.facts import build_facts
from notifact.operators.frames import union_by_name
from notifact.operators.joins import broadcast_if_small
from notifact.session import run_concurrently, create_scratch_folder
from notifact.sources.datasets import read_records, read_records_with_source_schema
from notifact.warehouse.load import backfill_year, load_records
from notifact.warehouse.marts import join_fact_dimensions
from notifact.warehouse.recovery import simulate_restart
from notifact.warehouse.repair import repair_keys
from notifact.warehouse.staging import quarantine_forecast
from notifact.warehouse.star import Star
from notifact.warehouse.store import Warehouse


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an 'empty' warehouse and a copy of the 'stored' one, and return the status of each table."""
    warehouses = {
        "empty": _create_empty_warehouse(spark),
        "stored": _copy_stored_warehouse(spark, data_dir),
    }
    run_concurrently(spark, (warehouse.initialize for warehouse in warehouses.values()))
    return union_by_name(
        warehouse.status().select(lit(name).alias("warehouse"), "*")
        for name, warehouse in warehouses.items()
    )


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract into staging and return the cleaned records that fit the declared column widths."""
    warehouse = _create_empty_warehouse(spark)
    warehouse.staging.replace(read_records_with_source_schema(spark, data_dir))
    return warehouse.staging.read().select("record_id", *FIELDS)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, confirmed cases and deaths that loading the extract would quarantine, by reason."""
    return quarantine_forecast(read_records_with_source_schema(spark, data_dir))


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact row for each record by looking up keys in the stored dimensions, without adding members."""
    members = Star.in_data_folder(spark, data_dir).all_members()
    return build_facts(
        clean_fields(read_records(spark, data_dir)), members, keep=["record_id"]
    )


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the stored warehouse and return the facts with the pre-refresh dimension keys."""
    location = _copy_stored_warehouse(spark, data_dir).location
    facts_df = join_fact_dimensions(
        load_records(read_records_with_source_schema(spark, data_dir), location).star()
    )
    stored_star = Star.in_data_folder(spark, data_dir)
    for dimension in OBSERVED_DIMENSIONS:
        key = col(dimension.key)
        stored_keys_df = stored_star.members(dimension).select(
            key, key.alias(f"stored_{dimension.key}")
        )
        facts_df = facts_df.join(
            broadcast_if_small(stored_keys_df), dimension.key, "left"
        ).drop(dimension.key)
    return facts_df


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and changed keys after recovering an interrupted load, and after rerunning it."""
    return simulate_restart(
        read_records_with_source_schema(spark, data_dir),
        create_scratch_folder(spark, "warehouse"),
    )


def fact_year_backfill(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Backfill one year of the stored warehouse, then aggregate all facts by year and municipality."""
    location = _copy_stored_warehouse(spark, data_dir).location
    star = backfill_year(
        read_records_with_source_schema(spark, data_dir), location, year
    ).star()
    measures_df = star.measures(CALENDAR, LOCATION, how="left").fillna(
        {"cal_year": UNKNOWN_YEAR, "municipality": UNKNOWN}
    )
    return measures_df.groupBy("cal_year", "municipality").agg(
        *sum_columns("facts", "confirmed", "deaths")
    )


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap null and orphaned foreign keys to the unknown members and return the facts with repairs marked."""
    repaired_warehouse = repair_keys(
        spark, _copy_stored_warehouse(spark, data_dir).location
    )
    return repaired_warehouse.fact.read().select(*FACT_SCHEMA.names, "repaired_keys")


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def _copy_stored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_empty_warehouse(spark)
    warehouse.copy_from(Star.in_data_folder(spark, data_dir))
    return warehouse
