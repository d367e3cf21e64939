"""Three rules for parsing age strings into ten-year bands.

| Text            | Flat dashboard | Lenient | Strict  |
| --------------- | -------------- | ------- | ------- |
| `9`, `007`      | 0-9            | 0-9     | 0-9     |
| `120`           | no band        | 80+     | 80+     |
| `45.7`, `4.5e1` | 40-49          | 40-49   | unknown |
| `-3`            | no band        | 0-9     | unknown |
| null, `41 anos` | 0-9            | unknown | unknown |
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when, width_bucket

from notifact.model import AGE_BANDS, UNKNOWN

AgeRule = Callable[[Column], Column]

MAX_PLAUSIBLE_AGE = 119

_BAND_YEARS = 10
_DIGITS_PATTERN = r"\A[0-9]++\z"
# Spark's built-in cast would also accept "45d", "0x1p3" and "Infinity".
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def parse_truncated_int(text: Column) -> Column:
    """Parse a decimal string and truncate toward zero; return null on invalid input or 32-bit overflow."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double").try_cast("int"))


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits; return null on any other input or 32-bit overflow."""
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("int"))


def parse_age_or_zero(text: Column) -> Column:
    """Parse an age using the flat dashboard's rule: unparseable values default to 0."""
    return coalesce(parse_truncated_int(text), lit(0))


def plausible_age_band(age: Column) -> Column:
    """Return the band for an age in years, or null if it is outside the plausible range."""
    return when(age.between(0, MAX_PLAUSIBLE_AGE), _to_age_band(age))


def lenient_band(text: Column) -> Column:
    """Return the age band for any decimal string, otherwise `UNKNOWN`."""
    return coalesce(_to_age_band(parse_truncated_int(text)), lit(UNKNOWN))


def strict_band(text: Column) -> Column:
    """Return the age band for a digits-only string, otherwise `UNKNOWN`."""
    return coalesce(_to_age_band(parse_digits(text)), lit(UNKNOWN))


def _to_age_band(age: Column) -> Column:
    # The underflow and overflow buckets map to the two open-ended bands; nulls propagate.
    bounded_band_count = len(AGE_BANDS) - 2
    index = width_bucket(
        age,
        lit(_BAND_YEARS),
        lit(_BAND_YEARS * (bounded_band_count + 1)),
        bounded_band_count,
    )
    return get(lit(list(AGE_BANDS)), index.cast("int"))
