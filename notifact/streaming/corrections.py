"""Streaming jobs that process corrections.

Duplicates, older versions and matching initial reports can arrive months late, and must not be dropped by a
watermark. A state store would therefore have to retain every message indefinitely, so these jobs keep their
state in Parquet tables instead. Each micro-batch only appends to them, and reads only the ID ranges it touches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from notifact.corrections.versions import get_latest_versions
from notifact.functions.text import strip_whitespace
from notifact.model import DEATH, INSTANT, LONG, TEXT, columns
from notifact.operators.frames import union_by_name
from notifact.session import materialize
from notifact.sources.keyed_table import KeyedTable
from notifact.sources.table import Batch
from notifact.streaming.runner import for_each_batch

MATCH_SCHEMA = columns(
    update_id=LONG,
    record_id=LONG,
    municipio=TEXT,
    reported_at=INSTANT,
    updated_at=INSTANT,
)


def message_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of `start_deduplication`."""
    return KeyedTable(spark, path, "update_id")


def read_current_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest outcome per record from the `start_outcome_tracking` table, which may hold several versions."""
    return _get_latest_outcomes(KeyedTable(spark, path, "record_id").read())


def match_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of `start_death_matching`."""
    return KeyedTable(spark, f"{location}/matches", "record_id")


def start_deduplication(
    updates_df: DataFrame, path: str, every: str | None = None, expire: bool = False
) -> StreamingQuery:
    """Append messages to the table at `path`, deduplicating by `update_id` no matter how late duplicates arrive."""
    messages = message_table(updates_df.sparkSession, path)
    messages.create(updates_df.schema)

    def append_new_messages(batch_df: DataFrame, batch: Batch) -> None:
        existing_ids_df = messages.matching(batch_df).select("update_id")
        messages.append(
            batch_df.dropDuplicates(["update_id"]).join(
                existing_ids_df, "update_id", "left_anti"
            ),
            batch,
        )
        messages.merge_recent_writes()

    return for_each_batch(
        updates_df,
        "deduplication",
        path,
        append_new_messages,
        every,
        [messages.table] if expire else [],
    )


def start_outcome_tracking(
    updates_df: DataFrame, path: str, every: str | None = None, expire: bool = False
) -> StreamingQuery:
    """Track each corrected record's latest classification and outcome, and when a death was first reported.

    Both are min/max aggregates over a record's updates, so ordering and duplicates have no effect. Each batch
    appends its own aggregates without reading the table; compaction and `read_current_outcomes` combine batches.
    """
    first_death_at = when(col("evolucao") == DEATH, col("received_at")).alias(
        "first_death_at"
    )
    versions_df = updates_df.select(
        "record_id",
        "update_id",
        "received_at",
        "classificacao",
        "evolucao",
        first_death_at,
    )
    outcomes = KeyedTable(updates_df.sparkSession, path, "record_id")
    outcomes.create(versions_df.schema)

    def append_outcomes(batch_df: DataFrame, batch: Batch) -> None:
        outcomes.append(_get_latest_outcomes(batch_df), batch)
        outcomes.merge_recent_writes(_get_latest_outcomes)

    return for_each_batch(
        versions_df,
        "outcome_tracking",
        path,
        append_outcomes,
        every,
        [outcomes.table] if expire else [],
    )


def start_death_matching(
    records_df: DataFrame,
    updates_df: DataFrame,
    location: str,
    within_hours: int = 720,
    every: str | None = None,
    expire: bool = False,
) -> StreamingQuery:
    """Append each update that reports a death within `within_hours` after an initial report without one.

    Either side of the join may arrive first. New deaths are joined to stored reports, and new reports to pending
    deaths. A death stays pending only until its record's report arrives, whether or not the pair qualifies.
    """
    spark = records_df.sparkSession
    is_death = strip_whitespace("evolucao").eqNullSafe(DEATH)
    received_at = col("received_at")
    # Reports that already record a death get a null timestamp and never match. Keep them so no update stays pending.
    reports_df = records_df.select(
        "record_id", "municipio", when(~is_death, received_at).alias("reported_at")
    )
    deaths_df = updates_df.filter(is_death).select(
        "record_id", "update_id", received_at.alias("updated_at")
    )
    reports, pending = (
        KeyedTable(spark, f"{location}/{name}", "record_id")
        for name in ("reports", "waiting")
    )
    matches = match_table(spark, location)
    for table, schema in (
        (reports, reports_df.schema),
        (pending, deaths_df.schema),
        (matches, MATCH_SCHEMA),
    ):
        table.create(schema)
    elapsed_micros = unix_micros("updated_at") - unix_micros("reported_at")
    within_window = elapsed_micros.between(
        0, timedelta(hours=within_hours) // timedelta(microseconds=1)
    )

    def match_deaths(batch_df: DataFrame, batch: Batch) -> None:
        new_reports_df = batch_df.filter(isnull("update_id")).select(reports_df.columns)
        new_deaths_df = batch_df.filter(isnotnull("update_id")).select(
            deaths_df.columns
        )
        reports.append(new_reports_df, batch)
        candidates_df = materialize(
            new_deaths_df.unionByName(pending.matching(new_reports_df)).distinct()
        )
        stored_reports_df = materialize(reports.matching(candidates_df))
        unmatched_df = candidates_df.join(
            matches.matching(candidates_df), "update_id", "left_anti"
        )
        matches.append(
            unmatched_df.join(stored_reports_df, "record_id").filter(within_window),
            batch,
        )
        pending.append(
            new_deaths_df.distinct().join(stored_reports_df, "record_id", "left_anti"),
            batch,
        )

        reports.merge_recent_writes()
        matches.merge_recent_writes()
        pending.merge_recent_writes(
            lambda df: df.join(reports.matching(df), "record_id", "left_anti")
        )

    cleanup_tables = (
        [table.table for table in (reports, pending, matches)] if expire else []
    )
    return for_each_batch(
        union_by_name([reports_df, deaths_df]),
        "death_matching",
        location,
        match_deaths,
        every,
        cleanup_tables,
    )


def _get_latest_outcomes(versions: DataFrame) -> DataFrame:
    return get_latest_versions(
        versions, F.min("first_death_at").alias("first_death_at")
    )
