"""Streaming job tests covering restarts between input files and recovery from partially committed batches."""

import os
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from notifact.model import DEATH, FACT_SCHEMA, RECORD_SCHEMA, UPDATE_SCHEMA
from notifact.sources import table as tables
from notifact.sources.table import Table
from notifact.streaming import corrections, monitors
from notifact.streaming.runner import read_parquet_stream
from tests.builders import (
    record,
    collect_rows,
    make_star,
    update,
    utc,
    collect_values,
    write_parquet,
)


class ParquetStreamSource:
    """A Parquet input directory and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def deliver(self, *rows) -> None:
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.schema,
        )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Run a query, inject a failure after it commits a batch to the named table, then restart it."""

    def run(start_query, table_name: str = "out") -> None:
        original_publish = Table._publish

        def publish_then_fail(table, previous, schema, folders, *args):
            original_publish(table, previous, schema, folders, *args)
            if folders and table.path.endswith(table_name):
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Table, "_publish", publish_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_monthly_kpis_include_late_records(spark, tmp_path, out, crash_and_resume):
    def start_query():
        return monitors.start_monthly_kpis(source.stream, out)

    source = ParquetStreamSource(spark, tmp_path / "in", RECORD_SCHEMA)
    start_query().awaitTermination()
    assert collect_rows(Table(spark, out).read()) == []
    source.deliver(
        record(1, "2026-01-01"), record(2, "2021-04-01", datanotificacao=None)
    )
    start_query().awaitTermination()
    source.deliver(record(3, "2020-01-01", evolucao=DEATH, classificacao=None))
    crash_and_resume(start_query)
    assert collect_rows(Table(spark, out).read()) == [
        ("2021-03", 2, 1, 1, utc("2026-01-01")),
        ("NaT", 1, 1, 0, utc("2021-04-01")),
    ]


def test_municipality_reenters_top_k_with_cumulative_total(spark, tmp_path, out):
    star = make_star(spark, dict(municipality="A"), dict(municipality="B"))
    source = ParquetStreamSource(spark, tmp_path / "in", FACT_SCHEMA)
    query = monitors.start_top_municipalities(
        source.stream, star, out, k=1, every="100 milliseconds"
    )
    top_rows = []
    try:
        for location_key, notifications in [(1, 3), (2, 4), (1, 2)]:
            source.deliver(
                (1, location_key, 1, 1, notifications, 0, 0), (1, None, 1, 1, 99, 0, 0)
            )
            query.processAllAvailable()
            top_rows += collect_rows(
                Table(spark, out).read(), "municipality", "notifications"
            )
    finally:
        query.stop()
    assert top_rows == [("A", 3), ("B", 4), ("A", 5)]


def test_top_k_writes_only_changed_totals_and_reranks_on_decrease(
    spark, tmp_path, out, crash_and_resume
):
    def start_query():
        return monitors.start_top_municipalities(source.stream, star, out, k=1)

    def write_facts(*facts):
        source.deliver(
            *(
                (1, location_key, 1, 1, notifications, 0, 0)
                for location_key, notifications in facts
            )
        )

    star = make_star(spark, *(dict(municipality=name) for name in "ABC"))
    source = ParquetStreamSource(spark, tmp_path / "in", FACT_SCHEMA)
    write_facts((1, 9), (2, 5), (3, 4))
    start_query().awaitTermination()
    write_facts((1, -6))
    crash_and_resume(start_query, "sums")
    assert collect_rows(Table(spark, out).read(), "municipality", "notifications") == [
        ("B", 5)
    ]
    write_facts((1, 2))
    crash_and_resume(start_query)
    assert collect_rows(Table(spark, out).read(), "municipality", "notifications") == [
        ("A", 5)
    ]
    assert collect_values(Table(spark, f"{out}/sums").read(), "batch") == [
        0,
        0,
        0,
        1,
        2,
    ]


def test_intake_windows_start_at_utc_midnight(spark, tmp_path, out, crash_and_resume):
    def start_query():
        return monitors.start_intake_monitor(source.stream, out, period_days=2)

    source = ParquetStreamSource(spark, tmp_path / "in", RECORD_SCHEMA)
    source.deliver(record(1, "2021-03-25 00:00"))
    start_query().awaitTermination()
    source.deliver(
        record(2, "2021-03-24 23:59:59"),
        record(3, "2021-03-24", datanotificacao="2021-01-01"),
    )
    crash_and_resume(start_query)
    assert collect_rows(Table(spark, out).read()) == [
        (date(2021, 3, 23), 2, 0, 1),
        (date(2021, 3, 24), 3, 1, 1),
        (date(2021, 3, 25), 1, 1, 0),
    ]


def test_deduplication_drops_duplicates_and_keeps_late_updates(
    spark, tmp_path, out, crash_and_resume
):
    def start_query():
        return corrections.start_deduplication(source.stream, out)

    source = ParquetStreamSource(spark, tmp_path / "in", UPDATE_SCHEMA)
    source.deliver(update(1, 7), update(1, 7), update(2**40, 7, "2026-01-01"))
    start_query().awaitTermination()
    source.deliver(update(1, 7), update(2, 7, "2020-01-01", sexo=None))
    crash_and_resume(start_query)
    messages_df = corrections.message_table(spark, out).read()
    assert collect_rows(messages_df, "update_id", "sexo") == [
        (1, "F"),
        (2, None),
        (2**40, "F"),
    ]


def test_out_of_order_update_only_changes_first_death_timestamp(
    spark, tmp_path, out, crash_and_resume
):
    def start_query():
        return corrections.start_outcome_tracking(source.stream, out)

    source = ParquetStreamSource(spark, tmp_path / "in", UPDATE_SCHEMA)
    source.deliver(update(5, 1, "2021-05-01", evolucao=None), update(6, 2**30))
    start_query().awaitTermination()
    source.deliver(
        update(9, 1, "2021-04-01", evolucao=DEATH),
        update(4, 1, "2021-05-01", evolucao=DEATH),
    )
    crash_and_resume(start_query)
    outcomes_df = corrections.read_current_outcomes(spark, out)
    assert collect_rows(outcomes_df, "update_id", "evolucao", "first_death_at") == [
        (5, None, utc("2021-04-01")),
        (6, "Cura", None),
    ]


def test_deaths_match_reports_regardless_of_arrival_order(
    spark, tmp_path, out, crash_and_resume
):
    def start_query():
        return corrections.start_death_matching(reports.stream, updates.stream, out)

    def make_death(update_id, record_id, received_at):
        return update(update_id, record_id, received_at, evolucao=f" {DEATH}")

    reports = ParquetStreamSource(spark, tmp_path / "reports", RECORD_SCHEMA)
    updates = ParquetStreamSource(spark, tmp_path / "updates", UPDATE_SCHEMA)
    reports.deliver(
        record(1, "2021-03-01", evolucao=None), record(3, "2021-03-01", evolucao=DEATH)
    )
    updates.deliver(
        make_death(10, 1, "2021-03-01"),
        make_death(20, 2, "2021-03-31"),
        make_death(30, 3, "2021-03-02"),
    )
    crash_and_resume(start_query, "reports")
    reports.deliver(record(2, "2021-03-01", municipio=None))
    updates.deliver(
        make_death(10, 1, "2021-03-01"),
        make_death(11, 1, "2021-02-28"),
        make_death(12, 1, "2021-03-31 00:00:00.000001"),
    )
    crash_and_resume(start_query, "matches")
    assert collect_rows(
        corrections.match_table(spark, out).read(), "update_id", "municipio"
    ) == [(10, "SERRA"), (20, None)]


def test_pending_death_is_evicted_once_report_arrives(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 2)
    reports = ParquetStreamSource(spark, tmp_path / "reports", RECORD_SCHEMA)
    updates = ParquetStreamSource(spark, tmp_path / "updates", UPDATE_SCHEMA)
    for record_id in (1, 2, 3):
        reports.deliver(*[record(2, "2020-01-01")] * (record_id == 3))
        updates.deliver(update(record_id, record_id, evolucao=DEATH))
        corrections.start_death_matching(
            reports.stream, updates.stream, out
        ).awaitTermination()
    assert corrections.match_table(spark, out).read().isEmpty()
    assert collect_values(Table(spark, f"{out}/waiting").read(), "record_id") == [1, 3]


def test_write_amplification_and_folder_count_stay_bounded(
    spark, tmp_path, out, monkeypatch
):
    original_write, write_stats = Table._write, []

    def spy_write(table, *args, marks=""):
        folders = original_write(table, *args, marks=marks)
        write_stats.append(
            (
                bool(marks),
                sum(pq.read_table(Path(out, name)).num_rows for name in folders),
            )
        )
        return folders

    monkeypatch.setattr(Table, "_write", spy_write)
    for batch_id in range(30):
        rows = [update(100 * batch_id + n, 10 * batch_id + n) for n in range(10)] + [
            update(100 * batch_id + 10, -1)
        ]
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", rows, UPDATE_SCHEMA)
    update_stream = read_parquet_stream(
        spark, str(tmp_path / "in"), UPDATE_SCHEMA, max_files=1
    )
    corrections.start_outcome_tracking(
        update_stream, out, expire=True
    ).awaitTermination()

    assert Counter(write_stats) == {(False, 11): 30, (True, 81): 3}
    assert len(list(Path(out).glob("write=*"))) == 1 + 3 + 5
    latest_update_ids = dict(
        collect_rows(
            corrections.read_current_outcomes(spark, out), "record_id", "update_id"
        )
    )
    assert (len(latest_update_ids), latest_update_ids[-1]) == (301, 2910)


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, tmp_path, out
):
    source = ParquetStreamSource(spark, tmp_path / "in", UPDATE_SCHEMA)
    source.deliver(update(1, 7))
    corrections.start_deduplication(source.stream, out).awaitTermination()
    restored_path = shutil.copytree(
        out, tmp_path / "restored", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(StreamingQueryException, match="fed by another"):
        corrections.start_deduplication(
            source.stream, str(restored_path)
        ).awaitTermination()
