"""Compare Spark results with equivalent DuckDB queries."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the DuckDB query in column names, column order, types and rows.

    Row order is ignored, and floats are compared with a relative tolerance of 1e-9.
    """
    actual, expected = result.toArrow(), run_duckdb(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            assert_allclose(
                actual[name].drop_null(),
                expected[name].drop_null(),
                rtol=1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name].cast(actual[name].type)):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            pytest.fail(
                "Spark has {}, DuckDB {}".format(
                    *next(pair for pair in row_pairs if pair[0] != pair[1])
                )
            )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
