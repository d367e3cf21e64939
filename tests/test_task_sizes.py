"""Task count scales with row count so task size stays bounded, even for a single file spanning many years."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from notifact import session
from notifact.model import RECORD_SCHEMA, DateRange
from notifact.sources.table import Table
from notifact.warehouse.load import LoadOptions, load_records
from tests.builders import record, write_parquet

NUM_ROWS = 2000
YEARS = range(2000, 2020)
DAYS = DateRange(date(YEARS[0], 1, 1), date(YEARS[-1], 12, 31))
RECORDS = [
    record(n, datanotificacao=f"01/01/{YEARS[n % len(YEARS)]}") for n in range(NUM_ROWS)
]


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch, configure) -> None:
    """Lower the target task size to split an input that Spark would otherwise process in a single task."""
    monkeypatch.setattr(session, "TASK_BYTES", 4096)
    configure({"spark.sql.files.minPartitionNum": 1})


def is_written_by_small_tasks(table: Table) -> bool:
    rows_per_task = Counter()
    for file_uri in table.read().inputFiles():
        path = Path(file_uri.removeprefix("file:"))
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return (
        rows_per_task.total() == NUM_ROWS
        and max(rows_per_task.values()) <= NUM_ROWS // 2
    )


def test_fact_load_splits_single_extract_into_small_tasks(spark, tmp_path):
    write_parquet(tmp_path / "records.parquet", RECORDS, RECORD_SCHEMA)
    extract_df = spark.read.parquet(str(tmp_path / "records.parquet"))
    assert is_written_by_small_tasks(
        load_records(extract_df, str(tmp_path / "warehouse"), LoadOptions(DAYS)).fact
    )
