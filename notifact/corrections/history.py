"""SCD Type 2 history of each record's classification and outcome."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lead, min_by, row_number, struct

from notifact.functions.dates import utc_midnight
from notifact.operators.cleaning import clean_fields
from notifact.operators.frames import union_by_name
from notifact.operators.joins import broadcast_if_few
from notifact.operators.numbering import add_row_numbers
from notifact.session import materialize

STATE_COLUMNS = ("classificacao", "evolucao")

MAX_VERSIONS_PER_TASK = 50_000

_VERSION_ORDER = ("is_update", "received_at", "update_id")
_PERIOD_COLUMNS = (
    "record_id",
    "period_number",
    *STATE_COLUMNS,
    "valid_from",
    "valid_to",
)


def build_state_history(
    originals: DataFrame,
    updates: DataFrame,
    max_versions_per_task: int = MAX_VERSIONS_PER_TASK,
) -> DataFrame:
    """Collapse each record's consecutive versions with the same cleaned state into validity periods.

    The original sorts first. `valid_from` never decreases, even if an update arrived before its original, and
    `valid_to` is the next period's start. Skewed records, with too many versions for a single task's window,
    are distributed across tasks.
    """
    versions = clean_fields(union_by_name([originals, updates]), STATE_COLUMNS).select(
        "record_id",
        col("update_id").isNotNull().alias("is_update"),
        "received_at",
        "update_id",
        *STATE_COLUMNS,
    )
    hot_keys = (
        updates.groupBy("record_id")
        .count()
        .filter(col("count") > max_versions_per_task)
    )
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return _build_periods_with_window(versions)
    hot_keys = broadcast_if_few(materialize(hot_keys), hot_key_count)
    unskewed_periods = _build_periods_with_window(
        versions.join(hot_keys, "record_id", "left_anti")
    )
    return unskewed_periods.unionByName(
        _build_periods_with_self_join(
            versions.join(hot_keys, "record_id", "left_semi"), hot_key_count
        )
    )


def get_states_as_of(periods: DataFrame, as_of_date: date) -> DataFrame:
    """Return the period in effect at the end of a UTC day for each record known by then."""
    end_of_day = utc_midnight(as_of_date + timedelta(days=1))
    is_open = col("valid_to").isNull() | (col("valid_to") >= end_of_day)
    return periods.filter((col("valid_from") < end_of_day) & is_open)


def _build_periods_with_window(versions: DataFrame) -> DataFrame:
    version_window = Window.partitionBy("record_id").orderBy(*_VERSION_ORDER)
    cumulative_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    state = struct(*STATE_COLUMNS)
    flagged = versions.withColumns(
        {
            "valid_from": F.max("received_at").over(cumulative_window),
            "unchanged": state.eqNullSafe(lag(state).over(version_window)),
        }
    )
    period_starts = flagged.filter(~col("unchanged")).withColumns(
        {
            "period_number": row_number().over(version_window),
            "valid_to": lead("valid_from").over(version_window),
        }
    )
    return period_starts.select(*_PERIOD_COLUMNS)


def _build_periods_with_self_join(versions: DataFrame, record_count: int) -> DataFrame:
    """Build validity periods, finding adjacent versions with a self-join on row number instead of a window."""
    numbered = add_row_numbers(
        versions.distinct(), ["record_id", *_VERSION_ORDER], "position"
    )
    predecessors = numbered.select(
        "record_id", (col("position") + 1).alias("position"), *STATE_COLUMNS
    )
    period_starts = add_row_numbers(
        numbered.join(predecessors, predecessors.columns, "left_anti"),
        ["position"],
        "serial",
    )

    first_versions = period_starts.groupBy("record_id").agg(
        F.min("serial").alias("first_serial"),
        min_by("received_at", "serial").alias("first_received_at"),
    )
    # Updates are ordered by received_at, so only the first version can have arrived after a later one.
    periods = period_starts.join(
        broadcast_if_few(first_versions, record_count), "record_id"
    ).withColumns(
        {
            "period_number": (col("serial") - col("first_serial") + 1).cast("int"),
            "valid_from": greatest("received_at", "first_received_at"),
        }
    )
    period_ends = periods.select("record_id", col("period_number") - 1, "valid_from")
    join_keys = ["record_id", "period_number"]
    return periods.join(
        period_ends.toDF(*join_keys, "valid_to"), join_keys, "left"
    ).select(*_PERIOD_COLUMNS)
