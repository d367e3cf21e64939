from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from notifact.functions import ages, dates
from notifact.functions.text import (
    WHITESPACE,
    clean_text,
    normalize_text,
    exceeds_width,
    strip_whitespace,
)
from notifact.model import UNKNOWN
from tests.builders import make_df, utc


@pytest.fixture(scope="module")
def text(spark):
    return col("text")


def evaluate(spark, values, *expressions, kind="STRING"):
    """Map each input value to the expression's result, or to a tuple of results for multiple expressions."""
    rows = (
        make_df(spark, enumerate(values), f"id INT, text {kind}")
        .select("id", *expressions)
        .collect()
    )
    return {
        values[row[0]]: row[1] if len(expressions) == 1 else tuple(row[1:])
        for row in rows
    }


def test_plausible_lenient_and_strict_age_bands(spark, text):
    expected = {
        "9": ("0-9", "0-9", "0-9"),
        "007": ("0-9", "0-9", "0-9"),
        "119": ("80+", "80+", "80+"),
        "120": (None, "80+", "80+"),
        "45.7": ("40-49", "40-49", UNKNOWN),
        "1e1": ("10-19", "10-19", UNKNOWN),
        "-0.5": ("0-9", "0-9", UNKNOWN),
        "-3": (None, "0-9", UNKNOWN),
        "2147483647": (None, "80+", "80+"),
    } | dict.fromkeys(
        [None, "", "41 anos", "45d", "45,5", "1_0", "inf", "2147483648"],
        ("0-9", UNKNOWN, UNKNOWN),
    )
    expressions = (
        ages.plausible_age_band(ages.parse_age_or_zero(text)),
        ages.lenient_band(text),
        ages.strict_band(text),
    )
    assert evaluate(spark, list(expected), *expressions) == expected


def test_ages_map_to_ten_year_bands(spark, text):
    expected = {
        str(age): f"{age // 10 * 10}-{age // 10 * 10 + 9}" if age < 80 else "80+"
        for age in range(130)
    }
    assert evaluate(spark, list(expected), ages.strict_band(text)) == expected


def test_lenient_and_day_first_date_parsing(spark, text):
    march_5 = date(2021, 3, 5)
    unparseable = [
        "29/02/2021",
        "01/01/0000",
        "005/3/2021",
        "5/3/21",
        " 5/3/2021",
        "5/3/2021\n",
        "2021-3-5",
        None,
    ]
    expected = {
        "05/03/2021": (march_5, march_5),
        "5/3/2021": (march_5, march_5),
        "2021-03-05": (march_5, None),
        "01/01/0001": (date.min, date.min),
        # The session's time zone skipped this day.
        "31/12/1994": (date(1994, 12, 31), date(1994, 12, 31)),
    } | dict.fromkeys(unparseable, (None, None))
    assert (
        evaluate(
            spark,
            list(expected),
            dates.parse_date_lenient(text),
            dates.day_first_date(text),
        )
        == expected
    )


def test_other_date_formats_are_opt_in(spark, text):
    expressions = dates.parse_date_lenient(text), dates.parse_date_lenient(
        text, ["d.M.yyyy"]
    )
    assert evaluate(spark, ["5.3.2021"], *expressions) == {
        "5.3.2021": (None, date(2021, 3, 5))
    }


def test_month_label_date_key_and_week_start(spark, text):
    expected = {
        date(2021, 1, 3): ("2021-01", 20210103, date(2020, 12, 28)),
        date(202, 2, 1): ("0202-02", 2020201, date(202, 2, 1)),
        None: ("none", None, None),
    }
    expressions = (
        dates.month_label(text, "none"),
        dates.date_key(text),
        dates.week_start(text),
    )
    assert evaluate(spark, list(expected), *expressions, kind="DATE") == expected


def test_timestamps_convert_to_dates_in_utc(spark, text):
    expected = {
        utc("2021-12-31 23:59:59.999999"): (date(2021, 12, 31), True),
        utc("2022-01-01 00:00"): (date(2022, 1, 1), False),
        utc("1969-12-31 23:59:59.5"): (date(1969, 12, 31), True),
    }
    expressions = dates.utc_date(text), text < dates.utc_midnight(date(2022, 1, 1))
    assert evaluate(spark, list(expected), *expressions, kind="TIMESTAMP") == expected


def test_null_is_cleaned_to_unknown_and_blank_to_empty_string(spark):
    expressions = clean_text("text"), strip_whitespace("text"), exceeds_width("text", 0)
    assert evaluate(spark, [None, " \t"], *expressions) == {
        None: (UNKNOWN, None, False),
        " \t": ("", "", False),
    }


def test_normalize_text_strips_diacritics_and_uppercases_only_ascii(spark, text):
    expected = {
        "São Gonçalo": "SAO GONCALO",
        "A\u0301gua": "AGUA",
        "straße": "STRAßE",
        "ø": "ø",
        None: None,
    }
    assert evaluate(spark, list(expected), normalize_text(text)) == expected


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(WHITESPACE + "a!~é😀\u200b\x00\x7f", max_size=6),
        min_size=60,
        max_size=120,
    )
)
def test_whitespace_stripping_matches_python(spark, values):
    expected = {value: (value.strip(), len(value.strip()) > 2) for value in values}
    assert (
        evaluate(spark, values, clean_text("text"), exceeds_width("text", 2))
        == expected
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(r"[0-3]?[0-9]/[01]?[0-9]/[0-9]{4}", fullmatch=True),
        min_size=30,
        max_size=60,
    )
)
def test_day_first_date_parsing_matches_python(spark, text, values):
    def parse_date(value: str) -> date | None:
        try:
            return date(*map(int, reversed(value.split("/"))))
        except ValueError:
            return None

    assert evaluate(spark, values, dates.day_first_date(text)) == {
        value: parse_date(value) for value in values
    }
