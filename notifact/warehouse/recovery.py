"""Failure simulation that verifies, on real data, that rerunning an interrupted load recovers it."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from notifact.functions.measures import sum_columns
from notifact.model import DIMENSIONS, FACT, TEXT, columns
from notifact.operators.frames import create_literal_df, union_by_name
from notifact.warehouse.load import LoadOptions, load_records
from notifact.warehouse.store import STAGING, Warehouse


class LoadInterrupted(Exception):
    """Raised to simulate a failure during a load."""


def stop_load_after(step: str, records: DataFrame, location: str) -> None:
    """Start a load and abort it once `step` is published."""

    def interrupt_load(completed_step: str) -> None:
        if completed_step == step:
            raise LoadInterrupted(step)

    with suppress(LoadInterrupted):
        load_records(records, location, LoadOptions(after_step=interrupt_load))


def simulate_restart(records: DataFrame, location: str) -> DataFrame:
    """Abort a load before the fact step, rerun it to completion ('recovered'), then run it again ('repeated').

    Returns `row_count` and `changed_keys` per run and table. `changed_keys` counts existing members that did
    not keep their surrogate key through the run; any nonzero value indicates a bug.
    """
    stop_load_after("dimensions", records, location)
    return union_by_name(
        [
            _load_and_compare(run_name, records, location)
            for run_name in ("recovered", "repeated")
        ]
    )


def _load_and_compare(run_name: str, records: DataFrame, location: str) -> DataFrame:
    spark = records.sparkSession
    members_before = Warehouse(spark, location).members()
    warehouse = load_records(records, location)
    members_after = warehouse.members()

    tables = {STAGING: warehouse.staging.read(), FACT: warehouse.fact.read()}
    tables |= {dimension.name: members_after[dimension] for dimension in DIMENSIONS}
    changed_members = {
        dimension.name: members_before[dimension].join(
            members_after[dimension], dimension.schema.names, "left_anti"
        )
        for dimension in DIMENSIONS
    }
    indicator_dfs = [
        df.select(lit(name).alias("table_name"), lit(1).alias(measure))
        for measure, dfs_by_table in {
            "row_count": tables,
            "changed_keys": changed_members,
        }.items()
        for name, df in dfs_by_table.items()
    ]
    table_names_df = create_literal_df(spark, zip(tables), columns(table_name=TEXT))
    counts = (
        union_by_name([table_names_df, *indicator_dfs])
        .groupBy("table_name")
        .agg(*sum_columns("row_count", "changed_keys"))
    )
    return counts.select(lit(run_name).alias("run_name"), "*")
