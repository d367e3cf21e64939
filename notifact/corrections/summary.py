"""An incrementally maintained monthly summary per municipality.

Each batch of updates is first written to a ledger as signed entries: -1 for a record's superseded version and
+1 for its new one. Pending entries are then applied to the summary. Replayed updates produce no entries and
the summary tracks its last applied batch, so a refresh is idempotent and safe to interrupt.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct

from notifact.corrections.versions import get_latest_versions, version_sort_key
from notifact.functions.dates import month_label
from notifact.functions.measures import (
    TOTAL_COLUMNS,
    confirmed_flag,
    death_flag,
    sum_columns,
)
from notifact.functions.text import clean_text, strip_whitespace
from notifact.model import (
    CALENDAR_RANGE,
    INSTANT,
    INT,
    LONG,
    TEXT,
    UNKNOWN_MONTH,
    DateRange,
    columns,
)
from notifact.operators.cleaning import with_calendar_date
from notifact.operators.frames import union_by_name
from notifact.operators.joins import broadcast_if_few
from notifact.session import materialize
from notifact.sources.table import Batch, Table

_COUNTED_FIELDS = ("datanotificacao", "municipio", "classificacao", "evolucao")
_VERSION_TYPES = dict(
    record_id=LONG,
    update_id=LONG,
    received_at=INSTANT,
    **dict.fromkeys(_COUNTED_FIELDS, TEXT),
)
_LEDGER_SCHEMA = columns(**_VERSION_TYPES, sign=INT, batch_number=INT)
_LEDGER = "ledger"


class MonthlySummary:
    """Monthly totals for `originals` and the updates applied so far, stored under `location`."""

    def __init__(
        self, originals: DataFrame, location: str, days: DateRange = CALENDAR_RANGE
    ):
        self._originals = originals.to(columns(**_VERSION_TYPES))
        self._days = days
        self.summary = Table(originals.sparkSession, f"{location}/summary")
        self.ledger = Table(
            originals.sparkSession, f"{location}/{_LEDGER}", "batch_number"
        )

    def read(self) -> DataFrame:
        """Return the summary as (year_month, municipality, notifications, confirmed, deaths)."""
        return self.summary.read()

    def initialize(self) -> None:
        """Create the ledger and build the initial summary from the originals if it doesn't exist."""
        self.ledger.create(_LEDGER_SCHEMA)
        if not self.summary.exists():
            self.summary.replace(
                _sum_deltas(self._amounts(self._originals.withColumn("sign", lit(1))))
            )

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates to the ledger and the summary."""
        self.book(updates)
        self.catch_up()

    def book(self, updates: DataFrame) -> None:
        """Append ledger entries for updates that supersede their record's current version."""
        batch_number = self.ledger.last_batch(_LEDGER) + 1
        entries = self._entries(updates.select(*_VERSION_TYPES)).withColumn(
            "batch_number", lit(batch_number)
        )
        self.ledger.append(entries, Batch(_LEDGER, batch_number))

    def catch_up(self) -> None:
        """Apply pending ledger entries to the summary."""
        latest_batch = Batch(_LEDGER, self.ledger.last_batch(_LEDGER))
        pending = self.ledger.read().filter(
            col("batch_number") > self.summary.last_batch(_LEDGER)
        )
        self.summary.replace(
            _sum_deltas(union_by_name([self.read(), self._amounts(pending)])),
            batch=latest_batch,
        )

    def _entries(self, updates: DataFrame) -> DataFrame:
        """Build ledger entries for each changed record: sign -1 for its current version, +1 for the new one."""
        latest_updates = materialize(get_latest_versions(updates))
        updated_ids = broadcast_if_few(
            latest_updates.select("record_id"), latest_updates.count()
        )
        known_versions = union_by_name(
            [self._originals, self.ledger.read().select(*_VERSION_TYPES)]
        )
        current = get_latest_versions(
            known_versions.join(updated_ids, "record_id", "left_semi")
        )

        def to_entries(versions: DataFrame, name: str, sign: int) -> DataFrame:
            entry = struct(*_VERSION_TYPES, lit(sign).alias("sign"))
            return versions.select(
                "record_id", version_sort_key().alias(f"{name}_rank"), entry.alias(name)
            )

        changes = to_entries(latest_updates, "new", 1).join(
            to_entries(current, "old", -1), "record_id", "left"
        )
        changes = changes.filter(
            col("old").isNull() | (col("new_rank") > col("old_rank"))
        )
        return changes.select(inline(array_compact(array("old", "new"))))

    def _amounts(self, entries: DataFrame) -> DataFrame:
        sign = col("sign")
        return with_calendar_date(entries, self._days).select(
            month_label(col("cal_date"), UNKNOWN_MONTH).alias("year_month"),
            clean_text("municipio").alias("municipality"),
            sign.alias("notifications"),
            (sign * confirmed_flag(strip_whitespace("classificacao"))).alias(
                "confirmed"
            ),
            (sign * death_flag(strip_whitespace("evolucao"))).alias("deaths"),
        )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("year_month", "municipality").agg(
        *sum_columns(*TOTAL_COLUMNS)
    )
    return totals.filter(col("notifications") > 0)
