"""Clean records and validate them against warehouse constraints."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, monotonically_increasing_id, when

from notifact.functions.codegen import force_codegen_split
from notifact.functions.dates import day_first_date, null_outside_range
from notifact.functions.text import clean_text, exceeds_width, strip_whitespace
from notifact.model import CALENDAR_RANGE, FIELD_WIDTHS, FIELDS, DateRange


def require_columns(records: DataFrame, fields: Sequence[str] = FIELDS) -> None:
    """Raise ValueError if a required column is missing, ignoring the case of the input's column names."""
    existing_columns = {name.lower() for name in records.columns}
    missing = [name for name in fields if name not in existing_columns]
    if missing:
        raise ValueError(f"The extract lacks {', '.join(missing)}.")


def clean_fields(records: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Trim whitespace from `fields` and replace nulls with the unknown label, preserving case and accents."""
    return records.withColumns({name: clean_text(name) for name in fields})


def has_oversized_field() -> Column:
    """Return a predicate that is true when any field exceeds its maximum length in the warehouse."""
    return reduce(
        or_, (exceeds_width(name, width) for name, width in FIELD_WIDTHS.items())
    )


def clean_and_validate(records: DataFrame, first_row_id: int = 0) -> DataFrame:
    """Clean records and add a unique `row_id` and a rejection `reason`, which is empty for valid records."""
    validation_errors = (
        when(exceeds_width(name, width), f"{name} is longer than {width} characters")
        for name, width in FIELD_WIDTHS.items()
    )
    row_id = monotonically_increasing_id() + first_row_id
    return clean_fields(
        records.withColumns(
            {
                "row_id": row_id,
                "reason": force_codegen_split(concat_ws("; ", *validation_errors)),
            }
        )
    )


def with_calendar_date(
    records: DataFrame, date_range: DateRange = CALENDAR_RANGE
) -> DataFrame:
    """Add the parsed notification date as `cal_date`, or null if it is invalid or outside `date_range`."""
    return (
        records.withColumn("cal_date", strip_whitespace("datanotificacao"))
        .withColumn("cal_date", day_first_date(col("cal_date")))
        .withColumn("cal_date", null_outside_range(col("cal_date"), date_range))
    )
