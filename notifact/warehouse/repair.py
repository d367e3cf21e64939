"""Repair null and orphaned foreign keys in the fact table so that inner joins no longer drop those rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, when

from notifact.model import (
    CALENDAR,
    FACT_KEYS,
    FACT_MEASURES,
    FACT_YEAR,
    UNKNOWN_KEY,
    UNKNOWN_YEAR,
)
from notifact.operators.dimensions import unknown_member
from notifact.operators.facts import LOOKUP_EXPANSION_FACTOR
from notifact.operators.joins import prepare_lookup
from notifact.quality.star_checks import foreign_key_violations
from notifact.session import small_tasks
from notifact.sources.table import Batch, Table
from notifact.warehouse.integrity import require_no_violations
from notifact.warehouse.star import Star
from notifact.warehouse.store import Warehouse


def repair_audit_table(spark: SparkSession, location: str) -> Table:
    """Return the audit table of repaired facts, with their original keys and the invalid key column names."""
    return Table(spark, f"{location}/repaired_facts")


def repair_keys(spark: SparkSession, location: str) -> Warehouse:
    """Remap null and orphaned foreign keys to the unknown member, inserting that member where it is missing.

    All facts and measures are preserved. Adds `repaired_keys`, which lists the columns changed by each fact's
    latest repair. Note that the unknown comorbidity member has "no" for all six answers. The repair is idempotent.
    """
    warehouse = Warehouse(spark, location)
    for dimension, dim_table in warehouse.dimensions.items():
        if dim_table.read().filter(col(dimension.key) == UNKNOWN_KEY).isEmpty():
            dim_table.table.append(unknown_member(spark, dimension))

    # Use the fact table version as the batch ID so that a retried repair logs its changes only once.
    batch = Batch("repair", warehouse.fact.version())
    star = warehouse.star()
    checked_facts = _with_repaired_keys(star)
    invalid_facts = checked_facts.filter(col("bad_keys") != "").select(
        *FACT_KEYS, *FACT_MEASURES, "bad_keys"
    )
    audit_table = repair_audit_table(spark, location)
    audit_table.create(invalid_facts.schema)

    def audit(written_df: DataFrame) -> None:
        require_no_violations(
            {
                "key without a member": foreign_key_violations(
                    star.with_facts(written_df)
                )
            }
        )
        audit_table.append(invalid_facts, batch)

    previous_repaired_keys = (
        col("repaired_keys") if "repaired_keys" in star.facts.columns else lit(None)
    )
    repaired_columns = {key: col(f"sound_{key}") for key in FACT_KEYS} | {
        FACT_YEAR: when(
            col(f"sound_{CALENDAR.key}") == UNKNOWN_KEY, UNKNOWN_YEAR
        ).otherwise(col(FACT_YEAR)),
        "repaired_keys": coalesce(
            nullif("bad_keys", lit("")), previous_repaired_keys, lit("")
        ),
    }
    facts = checked_facts.withColumns(repaired_columns).select(
        *dict.fromkeys([*star.facts.columns, "repaired_keys"])
    )
    with small_tasks(star.facts, LOOKUP_EXPANSION_FACTOR):
        warehouse.fact.replace(facts, on_written=audit)
    return warehouse


def _with_repaired_keys(star: Star) -> DataFrame:
    """Return the facts with each corrected key in `sound_<key>` and the invalid key column names in `bad_keys`."""
    facts = star.facts
    for dimension, members in star.all_members().items():
        keys = members.select(
            dimension.key, col(dimension.key).alias(f"sound_{dimension.key}")
        )
        facts = facts.join(prepare_lookup(keys.distinct()), dimension.key, "left")
    facts = facts.fillna(UNKNOWN_KEY, [f"sound_{key}" for key in FACT_KEYS])
    invalid_key_names = (
        when(~col(key).eqNullSafe(col(f"sound_{key}")), key) for key in FACT_KEYS
    )
    return facts.withColumn("bad_keys", concat_ws(",", *invalid_key_names))
