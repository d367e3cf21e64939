"""Generate a synthetic data folder of edge cases: padded, missing, duplicate and boundary values."""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

from notifact.model import (
    AGE_BANDS,
    ANSWER_FIELDS,
    CONFIRMED,
    CORE_FIELDS,
    DEATH,
    FIELDS,
    NO,
    UNKNOWN,
    YES,
)
from notifact.sources.datasets import SCHEMAS
from tests.builders import utc, write_parquet

DATES = [
    *(
        "10/03/2021",
        "1/3/2021",
        "29/02/2020",
        "31/12/2026",
        "01/01/2020",
        "15/06/2023",
        "7/7/2018",
    ),
    *(
        "20/12/2021",
        "25/01/2022",
        "03/01/2022",
        "04/01/2022",
        "2021-03-05",
        "2018-01-31",
        "01/01/0001",
    ),
    *(
        "10/10/1582",
        "31/12/9999",
        "29/02/2021",
        "00/00/0000",
        "01/01/0000",
        "0000-01-01",
        "2021-3-5",
    ),
    *(
        "001/03/2021",
        "10/03/21",
        "10/03/2021 08:00",
        " 10/03/2021",
        "15/06/2023\n",
        "١/٣/٢٠٢١",
        "",
        None,
    ),
]
NAMES = [
    *(
        "SERRA",
        "SERRA",
        "Serra",
        "SERRÁ",
        "SERRA\u0301",
        "SERA",
        "TERRA",
        "TERRAS",
        "\u2003SERRA\x1f",
    ),
    *(
        "ÁGUA DOCE",
        "AGUA DOCE",
        "AGUA  DOCE",
        "STRAßE",
        "STRASSE",
        "😀😀😀😀😀",
        "😀😀x😀😀",
        "\uffeeABCD",
    ),
    *(
        'A;"B"',
        UNKNOWN,
        "Todos",
        "\u200bSERRA",
        "é" * 150,
        "é" * 151,
        " " * 200 + "X",
        " ",
        "",
        None,
    ),
]
AGES = [
    *(
        "0",
        "9",
        "10",
        "45",
        "79",
        "80",
        "119",
        "120",
        "007",
        "45.7",
        "-0.5",
        "-3",
        "+34",
        "1e1",
        ".5",
        "5.",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483649",
        "1e999",
        "0" * 30 + "7",
        "45d",
        "0x10",
        "inf",
        "NaN",
        "1_0",
    ),
    *("٤٥", "\t45 ", "45\xa0", "45\x1c", "45\n", ".", "", "9" * 51, None),
]
VALUES_BY_FIELD = {
    "datanotificacao": DATES,
    "municipio": NAMES,
    "idadenadatanotificacao": AGES,
    "sexo": ["M", "M", "M", "F", "F", "F", "f", "F ", "I", "", "s" * 51, None],
    "classificacao": [
        CONFIRMED,
        CONFIRMED,
        f"\x85{CONFIRMED}",
        "CONFIRMADOS",
        "Suspeito",
        None,
    ],
    "evolucao": [DEATH, DEATH, f"{DEATH}\u3000", "Obito pelo COVID-19", "Cura", None],
} | dict.fromkeys(ANSWER_FIELDS, [NO] * 14 + [YES] * 6 + [f"{YES} ", "SIM", "", None])
TIMESTAMPS = [
    *(
        "2021-03-10 00:00",
        "2021-03-24 23:59:59",
        "2021-03-25 00:00",
        "2021-04-09 00:00",
    ),
    *(
        "2021-04-09 00:00:00.000001",
        "2021-12-31 23:59:59.999999",
        "2022-01-01 00:00",
        "2022-01-10 11:00",
    ),
    *(
        "2022-01-31 23:59:59",
        "2022-02-01 00:00",
        "2023-06-20 12:00",
        "1969-12-31 23:59:59.5",
    ),
]


def write_edge_case_data(folder: Path) -> str:
    rng = random.Random(7)
    dimensions = _generate_dimensions(rng)
    messages = [
        _generate_message(rng, update_id=n, record_id=rng.choice([3, 3 * n, 2 * n]))
        for n in range(400)
    ]
    tables = dimensions | {
        "raw_notifications": [
            _generate_message(rng, record_id=3 * n - 30) for n in range(1200)
        ],
        "notification_updates": messages + rng.sample(messages, 60),
        "extract_lines": _generate_lines(rng),
        "fact_notification": _generate_facts(rng, dimensions),
    }
    tables["raw_notifications"] += [
        row | {"record_id": 2**40 + n} for n, row in enumerate(messages[:20] * 2)
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


def write_empty_data(folder: Path) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", [], schema)
    return str(folder)


def _generate_fields(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in VALUES_BY_FIELD.items()}


def _generate_message(rng: random.Random, **ids: int) -> dict:
    return ids | {"received_at": utc(rng.choice(TIMESTAMPS))} | _generate_fields(rng)


def _generate_dimensions(rng: random.Random) -> dict[str, list]:
    days = [date(2020, 11, 1) + timedelta(days=n) for n in range(480)] + [
        date(2023, 6, 15),
        date(2025, 1, 1),
    ]
    municipalities = [
        "SERRA",
        "SERRA ",
        "Serra",
        "",
        "Todos",
        "😀😀😀😀😀",
        "\uffeeABCD",
        "UNUSED",
    ]
    profiles = [
        (band, sex)
        for band in (*AGE_BANDS[::2], UNKNOWN)
        for sex in ("M", "F", "F ", "")
    ]
    answers = sorted(
        {
            tuple(rng.choices([YES, NO, f"{YES} ", ""], [4, 4, 1, 1], k=6))
            for _ in range(30)
        }
    )

    def assign_keys(members: list[tuple], unknown_member: tuple) -> list[tuple]:
        return [
            (-1, *unknown_member),
            *(
                (5 * n, *member)
                for n, member in enumerate(members)
                if member != unknown_member
            ),
        ]

    return {
        "dim_date": [(-1, date(1900, 1, 1), 0, 0, "N/A")]
        + [
            (int(f"{day:%Y%m%d}"), day, day.year, day.month, f"{day:%Y-%m}")
            for day in days
        ],
        "dim_location": assign_keys(list(zip(municipalities)), (UNKNOWN,)),
        "dim_profile": assign_keys(profiles, (UNKNOWN, UNKNOWN)),
        "dim_comorbidity": assign_keys(answers, (NO,) * 6),
    }


def _generate_facts(rng: random.Random, dimensions: dict[str, list]) -> list[tuple]:
    def sample_foreign_key(members: list[tuple]) -> int | None:
        orphan_key = members[-1][0] + 1
        return rng.choices(
            [rng.choice(members[:-1])[0], -1, orphan_key, None], [20, 1, 1, 1]
        )[0]

    return [
        (
            *map(sample_foreign_key, dimensions.values()),
            rng.choice([1, 1, 5, None]),
            rng.randrange(2),
            rng.randrange(2),
        )
        for _ in range(3000)
    ]


def _generate_lines(rng: random.Random) -> list[tuple]:
    def generate_csv(
        columns: list[str],
        num_rows: int,
        quoting: int = csv.QUOTE_MINIMAL,
        separator: str = ";",
    ) -> list[str]:
        def format_line(values: list) -> str:
            buffer = io.StringIO()
            csv.writer(
                buffer, delimiter=separator, quoting=quoting, lineterminator=""
            ).writerow(values)
            return buffer.getvalue().replace("\n", " ")

        def generate_row() -> list:
            fields = _generate_fields(rng) | {
                rng.choice(FIELDS): rng.choice(["#N/A", "NA", " NA", "x\\", '"'])
            }
            return [*map(fields.get, columns), "surplus"][
                : len(columns) + rng.choice([0, 0, 0, 1, -4])
            ]

        return [
            format_line(list(map(str.title, columns))),
            *(format_line(generate_row()) for _ in range(num_rows)),
        ]

    base_lines = generate_csv(list(FIELDS), 60)
    files = {
        "plain.csv": base_lines,
        "sent again [1] 100%+.csv": base_lines,
        "reordered lines.csv": [base_lines[0], *reversed(base_lines[1:])],
        "blank and repeated lines.csv": [
            "",
            "  ",
            *base_lines[:5],
            "",
            "\t",
            "   ",
            base_lines[0],
            "\t",
            ";",
        ],
        "quoted.csv": generate_csv(["bairro", *reversed(FIELDS)], 60, csv.QUOTE_ALL),
        "no answers.csv": generate_csv(list(CORE_FIELDS), 20),
        "commas.csv": generate_csv(list(FIELDS), 0, separator=",") + ["a,b"],
        "header only.csv": base_lines[:1],
        "only blanks.csv": ["", " "],
    }
    return [
        (
            line_index * len(files) + file_index,
            name,
            line.encode("ISO-8859-1", "replace"),
        )
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ]
