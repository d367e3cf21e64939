from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from notifact import session
from notifact.sources import table as tables
from notifact.sources.keyed_table import KeyedTable
from notifact.sources.table import Batch, Table
from tests.builders import make_df, collect_rows


@pytest.fixture
def yearly(spark):
    return lambda *rows: make_df(spark, rows, "year INT, name STRING")


@pytest.fixture
def table(spark, tmp_path, yearly) -> Table:
    table = Table(spark, f"{tmp_path}/a table [1]", "year")
    table.replace(yearly((2020, "a"), (2021, ""), (None, None)))
    return table


def test_read_raises_for_missing_table_but_not_empty_table(spark, tmp_path, yearly):
    table = Table(spark, tmp_path, "year")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(yearly().schema)
    assert Table(spark, tmp_path).read().schema == yearly().schema
    table.replace(yearly())
    assert collect_rows(table.read()) == []


def test_replace_drops_old_partitions_and_preserves_reader_snapshot(table, yearly):
    snapshot_df = table.read()
    table.replace(table.read().filter("year = 2020").union(yearly((2022, "c"))))
    assert collect_rows(table.read()) == [(2020, "a"), (2022, "c")]
    assert collect_rows(snapshot_df) == [(None, None), (2020, "a"), (2021, "")]


def test_failed_write_or_validation_commits_nothing(table, yearly):
    def fail_validation(written_df):
        raise ValueError(collect_rows(written_df))

    rows_before = collect_rows(table.read())
    with pytest.raises(ValueError, match="2022"):
        table.replace(yearly((2022, "c")), on_written=fail_validation)
    with pytest.raises(PySparkException):
        table.append(
            table.read().withColumn("name", raise_error("lost").cast("string"))
        )
    assert collect_rows(table.read()) == rows_before


def test_append_is_idempotent_per_source_and_batch(table, yearly):
    for batch in [
        Batch("x", 0),
        Batch("x", 0),
        Batch("y", 0),
        Batch("x", 1),
        Batch("x", 0),
    ]:
        table.append(yearly((2030, f"{batch.source}{batch.number}")), batch)
    table.compact()
    table.append(yearly((2030, "x1")), Batch("x", 1))
    assert collect_rows(table.read().filter("year = 2030"), "name") == [
        ("x0",),
        ("x1",),
        ("y0",),
    ]


def test_replace_partitions_does_not_rewrite_other_partitions(table, yearly):
    untouched_folders = {
        folder for folder in table.folders() if not folder.endswith("=2021")
    }
    table.replace_partitions(yearly((202, "new")), [202, 2021])
    assert collect_rows(table.read()) == [(None, None), (202, "new"), (2020, "a")]
    assert untouched_folders < set(table.folders())
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(yearly((2020, "stray")), [2021])


def test_only_writes_without_current_rows_are_superseded(table, yearly):
    first_write_folder = str(Path(table.folders()[0]).parent)
    table.replace_partitions(yearly((2021, "b")), [2021])
    assert table.superseded_folders() == []
    table.compact()
    assert first_write_folder in table.superseded_folders()


def test_compaction_preserves_rows_and_expires_only_own_writes(
    spark, table, yearly, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 2)
    table.append(yearly((2030, "0")))
    previous_run_folder = str(Path(table.folders()[-1]).parent)
    reopened_table = Table(spark, table.path, "year")
    for i in range(1, 8):
        reopened_table.append(yearly((2030, str(i))))
        reopened_table.merge_recent_writes()
    reopened_table.expire_own_writes()
    assert collect_rows(table.read().filter("year = 2030"), "name") == list(
        zip("01234567")
    )
    assert sum(folder.endswith("2030") for folder in table.folders()) == 1
    assert table.superseded_folders() == [previous_run_folder]


def test_lookup_pushes_down_key_range_filters(spark, tmp_path, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    keyed_table = KeyedTable(spark, tmp_path, "id")
    keyed_table.replace(spark.range(-(2**26), 2**26, 2**18, 1))
    sparse_keys_df = spark.range(-(2**26), 2**27, 3 * 2**20, 1)
    assert collect_rows(keyed_table.matching(sparse_keys_df)) == collect_rows(
        sparse_keys_df.filter(col("id") < 2**26)
    )
    assert collect_rows(keyed_table.matching(sparse_keys_df.limit(0))) == []
    keyed_table.matching(spark.range(5, 9)).explain()
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,8)" in capsys.readouterr().out


def test_conflicting_concurrent_write_is_rejected(table, yearly):
    with pytest.raises(FileExistsError):
        table.append(
            yearly((1, "slow")),
            on_written=lambda _: table.replace(yearly((2, "quick"))),
        )
    assert collect_rows(table.read()) == [(2, "quick")]


def test_upsert_rewrites_only_affected_key_ranges(spark, tmp_path):
    def make_counts_df(*rows):
        return make_df(spark, rows, "id LONG, n LONG")

    keyed_table = KeyedTable(spark, tmp_path, "id")
    keyed_table.replace(make_counts_df((-5, 1), (1, 1), (2, 1), (10**9, 1)))
    folders_before = set(keyed_table.table.folders())
    keyed_table.upsert(
        make_counts_df((2, 5), (3, 5)),
        lambda old, new: old.union(new).groupBy("id").agg(F.sum("n").alias("n")),
    )
    assert collect_rows(keyed_table.read()) == [
        (-5, 1),
        (1, 1),
        (2, 6),
        (3, 5),
        (10**9, 1),
    ]
    assert len(folders_before - set(keyed_table.table.folders())) == 1


def test_scratch_folder_is_created_under_shared_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    assert session.create_scratch_folder(spark, "trial").startswith(
        f"file:{tmp_path}/trial-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_SETTING):
        session.shared_folder(spark)
