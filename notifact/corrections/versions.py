"""Upserts that maintain the latest version of each record.

An update replaces the whole record and always supersedes the original. Among updates, the latest
`received_at` takes precedence, with ties broken by the largest `update_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from notifact.model import FIELD_TYPES, INSTANT, LONG, TEXT, columns
from notifact.operators.joins import broadcast_if_few
from notifact.operators.sieve import split_by_bloom_filter
from notifact.session import scratch_table, small_tasks
from notifact.sources.keyed_table import KeyedTable

CURRENT_SCHEMA = columns(
    record_id=LONG,
    received_at=INSTANT,
    update_id=LONG,
    **FIELD_TYPES,
    merge_action=TEXT,
)


def version_sort_key() -> Column:
    """Return a sort key that orders a record's versions with the latest last. Originals have no `update_id`."""
    return struct(
        col("update_id").isNotNull().alias("is_update"), "received_at", "update_id"
    )


def get_latest_versions(versions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest version of each record, plus `extra_aggs` computed over all its versions.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    """
    payload = struct(*versions.drop("record_id").columns)
    latest = versions.groupBy("record_id").agg(
        max_by(payload, version_sort_key()).alias("winner"), *extra_aggs
    )
    extra_columns = latest.columns[2:]
    payload_columns = [
        name for name in versions.columns if name not in ("record_id", *extra_columns)
    ]
    return latest.select(
        "record_id", *(f"winner.{name}" for name in payload_columns), *extra_columns
    )


def to_current_schema(originals: DataFrame) -> DataFrame:
    """Convert original records to `CURRENT_SCHEMA`, with `merge_action` set to 'kept'."""
    return originals.withColumn("merge_action", lit("kept")).to(CURRENT_SCHEMA)


def merge_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of updates into the current versions. The merge is idempotent.

    `merge_action` is 'kept' for an original, 'inserted' for a record with no original, and 'updated' otherwise.
    A Bloom filter keeps nearly all unaffected records out of the shuffle, even for a large batch.
    """
    candidates, unaffected = split_by_bloom_filter(
        current,
        col("record_id").cast(LONG),
        updates.select(col("record_id").cast(LONG)),
    )
    existing = candidates.select(
        "record_id",
        version_sort_key().alias("standing"),
        col("merge_action").alias("was"),
    )
    upserts = (
        get_latest_versions(updates)
        .join(existing, "record_id", "left")
        .filter(col("standing").isNull() | (version_sort_key() > col("standing")))
        .withColumn(
            "merge_action",
            when(col("was").isin("kept", "updated"), "updated").otherwise("inserted"),
        )
        .to(CURRENT_SCHEMA)
    )
    with small_tasks(updates, growth=8):
        upserts = scratch_table(upserts)
    upsert_ids = broadcast_if_few(upserts.select("record_id"), upserts.count())
    return (
        candidates.join(upsert_ids, "record_id", "left_anti")
        .unionByName(unaffected)
        .unionByName(upserts)
    )


def apply_updates(originals: DataFrame, updates: DataFrame, path: str) -> KeyedTable:
    """Upsert a batch into the table of current versions at `path`, creating it on the first batch.

    Later batches don't read the originals and rewrite only the affected id ranges.
    """
    current = KeyedTable(updates.sparkSession, path, "record_id")
    if current.table.exists():
        current.upsert(updates, merge_updates)
    else:
        current.replace(merge_updates(to_current_schema(originals), updates))
    return current
