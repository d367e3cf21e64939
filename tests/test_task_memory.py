"""Per-task memory must not grow with input size, even with Spark's default session configuration."""

import pytest

from notifact import session
from notifact.plans import loading, quality, star_reports

CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def sorted_writes(spark, awkward_data, configure, writes):
    """Run a plan and return whether each partitioned write required tasks to sort their rows first."""
    configure({CONCURRENT_WRITERS_SETTING: 0})

    def run(plan) -> list[bool]:
        plan(spark, awkward_data)
        assert spark.conf.get(CONCURRENT_WRITERS_SETTING) == "0"
        return [
            write.settings[CONCURRENT_WRITERS_SETTING] == "0"
            for write in writes
            if write.partition_column
        ]

    return run


def test_config_is_restored_after_last_overlapping_override_exits(spark, configure):
    configure({CONCURRENT_WRITERS_SETTING: 0})
    first_override, second_override = (
        session.changed_setting(spark, CONCURRENT_WRITERS_SETTING, 16) for _ in range(2)
    )
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(CONCURRENT_WRITERS_SETTING) == "16"
    assert spark.conf.get(CONCURRENT_WRITERS_SETTING) == "0"


def test_staging_load_writes_without_sorting(sorted_writes):
    assert sorted_writes(loading.staging_load) == [False]


def test_restarted_load_writes_without_sorting(sorted_writes):
    assert sorted_writes(loading.warehouse_load_restart) == [False] * 5


def test_reload_writes_staging_and_facts_without_sorting(sorted_writes):
    assert sorted_writes(loading.warehouse_reload) == [False] * 3


def test_duplicate_detection_scales_shuffle_partitions_with_input_size(
    spark, awkward_data, monkeypatch, writes
):
    monkeypatch.setattr(session, "TASK_BYTES", 512, raising=False)
    quality.duplicate_notifications(spark, awkward_data)
    (write,) = writes
    num_partitions = int(
        write.settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
    )
    assert write.settings["spark.sql.files.maxPartitionBytes"] == "512"
    assert (
        num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        and f", {num_partitions})" in write.plan
    )


def test_repair_writes_facts_without_sorting(sorted_writes):
    assert sorted_writes(loading.warehouse_repair) == [False] * 2


def test_wide_export_writes_without_sorting(sorted_writes):
    assert sorted_writes(star_reports.star_wide_export) == [False]
