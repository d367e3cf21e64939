"""Builders for small test inputs. All notifications are synthetic, and some are intentionally malformed."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from notifact.model import (
    ANSWER_FIELDS,
    ANSWERS,
    CONFIRMED,
    DIMENSIONS,
    FACT,
    NO,
    RECORD_SCHEMA,
    STAR_SCHEMAS,
    UPDATE_SCHEMA,
)
from notifact.warehouse.star import Star

HEADER = (
    "DataNotificacao;Municipio;IdadeNaDataNotificacao;Sexo;Classificacao;Evolucao;ComorbidadeCardio;"
    "ComorbidadeDiabetes;ComorbidadeObesidade;ComorbidadePulmao;ComorbidadeTabagismo;ComorbidadeRenal"
)

# Covers age band boundaries, a leap day, padding, unusual age and sex values, dates outside the calendar,
# a duplicate and missing values.
EDGE_CASES = [
    "05/03/2020;VITORIA;9;M;Confirmados;Cura;Não;Não;Não;Não;Não;Não",
    "31/03/2020;VITORIA;10;F;Confirmados;Óbito pelo COVID-19;Sim;Sim;Não;Não;Não;Não",
    "29/02/2020;SERRA;79;M;Confirmados;Óbito pelo COVID-19;Sim;Não;Sim;Não;Não;Não",
    "01/01/2021;SERRA;80;F;Confirmados;Óbito pelo COVID-19;Sim;Sim;Não;Sim;Não;Não",
    '15/01/2021;" SERRA ";35;F;" Confirmados ";Cura;Não;Não;Não;Não;Não;Não',
    "15/01/2021;;120;M;Descartados;Óbito pelo COVID-19;Não;Não;Não;Não;Sim;Não",
    "20/06/2021;VITORIA;45.7;M;Confirmados;Óbito pelo COVID-19;Sim;Não;Não;Não;Não;Não",
    "20/06/2021;VITORIA;;F;Confirmados;Óbito pelo COVID-19;;;;;;",
    "20/06/2021;FUNDÃO;50;I;Confirmados;Óbito pelo COVID-19;Não;Sim;Sim;Não;Não;Não",
    "31/12/2019;SERRA;60;M;Confirmados;Óbito pelo COVID-19;Não;Não;Não;Não;Não;Não",
    "05/03/2020;VITORIA;9;M;Confirmados;Cura;Não;Não;Não;Não;Não;Não",
    '10/10/2022;"  ";-3;F;Suspeito;Óbito por outras causas;Sim;Não;Não;Não;Não;Não',
    ";VITORIA;30;M;Confirmados;Cura;Não;Não;Não;Não;Não;Não",
    "31/02/2021;NA;41 anos;;Suspeito;;Não;Não;Não;Não;Não;Não",
]

DEFAULT_FIELDS = {
    "datanotificacao": "10/03/2021",
    "municipio": "SERRA",
    "idadenadatanotificacao": "40",
    "sexo": "F",
    "classificacao": CONFIRMED,
    "evolucao": "Cura",
} | dict.fromkeys(ANSWER_FIELDS, NO)
DEFAULT_FACT = {
    "cal_date": date(2021, 3, 10),
    "municipality": "SERRA",
    "age_band": "40-49",
    "sex": "F",
    "notifications": 1,
    "is_confirmed": 1,
    "is_death": 0,
} | dict.fromkeys(ANSWERS, NO)


def utc(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def record(record_id: int, received_at: str = "2021-03-11 12:00", **fields) -> dict:
    """Build a record with default values, overridden by `fields`."""
    return (
        {"record_id": record_id, "received_at": utc(received_at)}
        | DEFAULT_FIELDS
        | fields
    )


def update(
    update_id: int, record_id: int, received_at: str = "2021-03-20 12:00", **fields
) -> dict:
    return {"update_id": update_id} | record(record_id, received_at, **fields)


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def records(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, RECORD_SCHEMA)


def make_updates_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, rows, UPDATE_SCHEMA)


def make_star(spark: SparkSession, *facts: Mapping) -> Star:
    """Build a star schema with one fact per mapping, each overriding the default attributes and measures."""
    rows = [DEFAULT_FACT | dict(fact) for fact in facts]
    for row in rows:
        day = row["cal_date"]
        row.update(cal_year=day.year, cal_month=day.month, year_month=f"{day:%Y-%m}")
    tables = {FACT: rows}
    for dimension in DIMENSIONS:
        keys = {}
        for row in rows:
            row[dimension.key] = keys.setdefault(
                tuple(row[name] for name in dimension.attributes), len(keys) + 1
            )
        tables[dimension.name] = [
            (key, *attributes) for attributes, key in keys.items()
        ]
    return Star(lambda name: make_df(spark, tables[name], STAR_SCHEMAS[name]))


def write_parquet(
    path: Path, rows: Iterable[Mapping | tuple], schema: StructType
) -> None:
    """Write a Parquet file atomically so that a streaming query never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def write_extract(
    path: Path, *lines: str, encoding: str = "ISO-8859-1", line_end: str = "\n"
) -> str:
    """Write a delimited file and return its parent folder."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode(encoding))
    return str(path.parent)


def write_unusable_files(folder: Path) -> list[str]:
    """Write 30 files with the wrong delimiter, an empty file and a whitespace-only file, and return their names."""
    contents = {
        f"commas {number}.csv": [HEADER.replace(";", ","), "1,2"]
        for number in range(30)
    }
    contents |= {"empty é [1].csv": [], "blank.csv": ["", "  "]}
    for name, lines in contents.items():
        write_extract(folder / name, *lines)
    return sorted(contents)


def collect_rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect all or the given columns as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column_name: str) -> list:
    return [value for (value,) in collect_rows(df, column_name)]


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    return Counter(collect_rows(left)) == Counter(collect_rows(right, *left.columns))
