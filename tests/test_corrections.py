import random
from datetime import date

import pytest

from notifact.corrections.history import build_state_history, get_states_as_of
from notifact.corrections.summary import MonthlySummary
from notifact.corrections.versions import (
    apply_updates,
    to_current_schema,
    merge_updates,
)
from notifact.model import DEATH, UNKNOWN
from notifact.operators import joins
from tests.builders import (
    record,
    records,
    collect_rows,
    has_same_rows,
    update,
    make_updates_df,
    utc,
    collect_values,
)


def test_out_of_order_batches_merge_to_latest_version(spark, tmp_path):
    originals_df = records(spark, record(1), record(2), record(3))
    newer_df = make_updates_df(
        spark, update(5, 1, "2021-04-01", evolucao=None), update(6, 9, "2021-04-01")
    )
    older_df = make_updates_df(
        spark,
        update(4, 1, "2021-04-01", evolucao="lost the tie"),
        update(7, 2, "2020-01-01", evolucao="before its original"),
        update(8, 9, "2021-05-01", evolucao="later still"),
    )
    for batch_df in (newer_df, older_df, newer_df):
        current_table = apply_updates(originals_df, batch_df, tmp_path)
    assert collect_rows(
        current_table.read(), "record_id", "update_id", "evolucao", "merge_action"
    ) == [
        (1, 5, None, "updated"),
        (2, 7, "before its original", "updated"),
        (3, None, "Cura", "kept"),
        (9, 8, "later still", "inserted"),
    ]


def test_history_periods_track_changes_in_cleaned_state(spark):
    updates = [
        update(1, 1, "2021-03-01", evolucao=None),
        update(2, 1, "2021-03-15", evolucao=f" {UNKNOWN}"),
        *[update(3, 1, "2021-03-20", evolucao="Cura")] * 2,
    ]
    history_df = build_state_history(
        records(spark, record(1, "2021-03-11")), make_updates_df(spark, *updates)
    )
    reported_at = utc("2021-03-11")
    cured_at = utc("2021-03-20")
    assert collect_rows(
        history_df, "period_number", "evolucao", "valid_from", "valid_to"
    ) == [
        (1, "Cura", reported_at, reported_at),
        (2, UNKNOWN, reported_at, cured_at),
        (3, "Cura", cured_at, None),
    ]
    periods = [
        collect_values(
            get_states_as_of(history_df, date(2021, 3, day)), "period_number"
        )
        for day in (10, 19, 20)
    ]
    assert periods == [[], [2], [3]]


@pytest.mark.usefixtures("many_partitions")
def test_history_is_unchanged_when_skewed_keys_are_split_across_tasks(spark):
    rng = random.Random(2)
    updates = [
        update(
            n,
            rng.choice([1, 1, 2, 3, n]),
            f"2021-03-{rng.randint(5, 20):02d}",
            evolucao=rng.choice("ab"),
        )
        for n in range(600)
    ]
    inputs = records(spark, record(1), record(3), record(4)), make_updates_df(
        spark, *updates, *updates[::7]
    )
    assert has_same_rows(
        build_state_history(*inputs, max_versions_per_task=10),
        build_state_history(*inputs),
    )


def test_summary_applies_corrections_idempotently_across_restarts(spark, tmp_path):
    originals_df = records(spark, record(1), record(2), record(3, municipio="TYPO"))
    first_df = make_updates_df(
        spark, update(1, 3, "2021-04-01"), update(2, 1, "2021-04-01", evolucao=DEATH)
    )
    second_df = make_updates_df(
        spark,
        update(3, 1, "2021-03-15", municipio="STALE"),
        update(4, 9, datanotificacao=None),
    )

    summary = MonthlySummary(originals_df, tmp_path)
    summary.initialize()
    assert collect_rows(summary.read()) == [
        ("2021-03", "SERRA", 2, 2, 0),
        ("2021-03", "TYPO", 1, 1, 0),
    ]
    summary.book(first_df)

    restarted = MonthlySummary(originals_df, tmp_path)
    restarted.initialize()
    for batch_df in (first_df, second_df, second_df):
        restarted.apply(batch_df)
    assert collect_rows(restarted.read()) == [
        ("2021-03", "SERRA", 3, 3, 1),
        ("N/A", "SERRA", 1, 1, 0),
    ]
    assert restarted.ledger.read().count() == 5


def test_non_broadcast_merge_shuffles_few_unchanged_records(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )

    def count_shuffled_records(node) -> int:
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            count_shuffled_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    batch_df = make_updates_df(
        spark, *(update(n, n, "2021-04-01") for n in range(0, 1000, 20))
    )
    merged_df = merge_updates(
        to_current_schema(records(spark, *map(record, range(1000)))), batch_df
    )
    actions = sorted((row.record_id, row.merge_action) for row in merged_df.collect())
    assert actions == [(n, "kept" if n % 20 else "updated") for n in range(1000)]
    assert count_shuffled_records(merged_df._jdf.queryExecution().executedPlan()) < 200
