import pytest
from pyspark import TaskContext

from notifact.functions.ages import lenient_band
from notifact.sources.datasets import read_records
from notifact.warehouse.load import (
    backfill_extracts,
    load_extracts,
    load_records,
)
from notifact.warehouse.marts import export_wide
from tests.builders import (
    EDGE_CASES,
    HEADER,
    record,
    records,
    collect_values,
    write_extract,
    write_unusable_files,
)

OVERSIZED_VALUE = "x" * 51


def test_invalid_input_fails_before_any_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_extracts(spark, tmp_path / "absent", tmp_path / "warehouse")
    with pytest.raises(ValueError, match="comorbidaderenal"):
        load_records(
            records(spark, record(1)).drop("comorbidaderenal"), tmp_path / "warehouse"
        )
    assert not list(tmp_path.iterdir())


def test_backfill_preserves_quarantine_from_other_years_and_loads(spark, tmp_path):
    def make_invalid_line(date_text: str) -> str:
        return f"{date_text};x;{OVERSIZED_VALUE}"

    initial_bad_files = write_unusable_files(tmp_path / "full")
    invalid_lines = map(make_invalid_line, ["1/1/2020", "1/1/2021", "?"])
    full_load_dir = write_extract(
        tmp_path / "full" / "a.csv", HEADER, EDGE_CASES[0], *invalid_lines
    )
    warehouse = load_extracts(spark, full_load_dir, tmp_path / "warehouse")
    backfill_bad_files = [
        f"late/{name}" for name in write_unusable_files(tmp_path / "year" / "late")
    ]
    backfill_dir = write_extract(
        tmp_path / "year" / "b.csv",
        HEADER,
        EDGE_CASES[3],
        make_invalid_line("2/2/2021"),
    )
    backfill_extracts(spark, backfill_dir, warehouse.location, 2021)

    assert collect_values(
        warehouse.staging.quarantined_records(), "datanotificacao"
    ) == ["1/1/2020", "2/2/2021", "?"]
    assert len(set(collect_values(warehouse.staging.table.read(), "row_id"))) == 4
    assert (
        collect_values(warehouse.staging.quarantined_files.read(), "file_name")
        == initial_bad_files + backfill_bad_files
    )


def test_task_retries_do_not_lose_or_duplicate_records(
    spark, small_data, tmp_path, configure
):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made to fail by the test")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 200})
    records_df = read_records(spark, small_data)
    warehouse = load_records(
        records_df.repartition(4).mapInArrow(fail_first_attempt, records_df.schema),
        tmp_path,
    )
    assert collect_values(
        warehouse.staging.table.read(), "record_id"
    ) == collect_values(records_df, "record_id")
    assert (
        warehouse.fact.read().count()
        == warehouse.staging.read().select("row_id").distinct().count()
    )
