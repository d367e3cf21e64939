"""Date expressions that are independent of the session time zone and never raise on malformed text."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    substring,
    substring_index,
    timestamp_seconds,
    try_to_date,
    unix_seconds,
    weekday,
    when,
)

from notifact.model import CALENDAR_RANGE, DateRange

SECONDS_PER_DAY = 86_400

_EPOCH = date(1970, 1, 1)
_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def day_first_date(text: Column) -> Column:
    """Parse a d[d]/m[m]/yyyy string; return null unless the entire string is a valid date."""
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    return when(
        text.rlike(_DAY_FIRST_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_date_lenient(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a date, trying day-first, then yyyy-mm-dd, then each Spark date pattern in `fallback_formats`."""
    return coalesce(
        day_first_date(text),
        when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")),
        *(try_to_date(text, pattern) for pattern in fallback_formats),
    )


def null_outside_range(
    date_col: Column, date_range: DateRange = CALENDAR_RANGE
) -> Column:
    """Replace dates outside `date_range` with null."""
    return when(date_col.between(date_range.first, date_range.last), date_col)


def month_label(date_col: Column, null_label: str | None = None) -> Column:
    """Format a date as yyyy-mm, or return `null_label` if it is null."""
    return coalesce(substring(date_col.cast("string"), 1, 7), lit(null_label))


def date_key(date_col: Column) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return (F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)).cast(
        "long"
    )


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a constant timestamp, suitable for predicate pushdown."""
    return timestamp_seconds(lit(to_epoch_days(day) * SECONDS_PER_DAY))


def to_epoch_days(day: date) -> int:
    """Return the number of days since 1970-01-01, matching Spark's `unix_date`."""
    return (day - _EPOCH).days
