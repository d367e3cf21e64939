"""Indicator flags and aggregations shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from notifact.model import CONFIRMED, DEATH

TOTAL_COLUMNS = ("notifications", "confirmed", "deaths")


def confirmed_flag(classification: Column) -> Column:
    """Return 1 for a confirmed case (exact string match), and 0 otherwise, including for null."""
    return when(classification.eqNullSafe(CONFIRMED), 1).otherwise(0)


def death_flag(outcome: Column) -> Column:
    """Return 1 for a death from the disease (exact string match), confirmed or not; 0 otherwise, including null."""
    return when(outcome.eqNullSafe(DEATH), 1).otherwise(0)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each named column, defaulting to 0 and preserving its name."""
    return [expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]
