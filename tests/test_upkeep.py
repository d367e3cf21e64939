"""Tests for warehouse maintenance: withdrawing loaded files and repairing keys."""

from notifact.model import LOCATION
from notifact.warehouse.load import load_extracts
from notifact.warehouse.withdrawal import (
    withdraw_files,
    summarize_withdrawal,
    withdrawn_files_table,
)
from tests.builders import (
    EDGE_CASES,
    HEADER,
    collect_rows,
    collect_values,
    write_extract,
)


def test_withdrawal_deletes_only_target_file_rows_and_is_idempotent(spark, tmp_path):
    vitoria_2020_row = EDGE_CASES[0]
    serra_2021_row = EDGE_CASES[3]
    fundao_2021_row = EDGE_CASES[8]
    write_extract(
        tmp_path / "in" / "good.csv", HEADER, vitoria_2020_row, serra_2021_row
    )
    input_folder = write_extract(
        tmp_path / "in" / "mistake.csv",
        HEADER,
        serra_2021_row,
        fundao_2021_row,
        "x" * 51,
    )
    warehouse = load_extracts(spark, input_folder, tmp_path / "warehouse")
    star_before = warehouse.star()
    locations_before = collect_rows(star_before.members(LOCATION))
    untouched_partition = warehouse.fact.folders()[0]

    for _ in range(2):
        withdraw_files(
            spark,
            warehouse.location,
            ["mistake.csv", "never loaded.csv", "mistake.csv"],
        )
        assert collect_rows(summarize_withdrawal(star_before, warehouse.star())) == [
            ("2020-03", "VITORIA", 0, 1, 1, 0),
            ("2021-01", "SERRA", 1, 1, 1, 1),
            ("2021-06", "FUNDÃO", 1, 0, 0, 0),
        ]
    assert (
        collect_values(warehouse.staging.table.read(), "file_name") == ["good.csv"] * 2
    )
    withdrawn_files_df = withdrawn_files_table(spark, warehouse.location).read()
    assert collect_values(withdrawn_files_df, "file_name") == [
        "mistake.csv",
        "never loaded.csv",
    ]
    assert collect_rows(warehouse.members()[LOCATION]) == locations_before
    assert untouched_partition in warehouse.fact.folders()
