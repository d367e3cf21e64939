"""Append-only dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from notifact.model import Dimension
from notifact.operators.dimensions import (
    build_new_members,
    drop_key_conflicts,
    unknown_member,
)
from notifact.session import materialize
from notifact.sources.table import Table


class DimensionTable:
    """A dimension table stored under a warehouse location. All methods are idempotent."""

    def __init__(self, spark: SparkSession, location: str, dimension: Dimension):
        self.dimension = dimension
        self.table = Table(spark, f"{location}/{dimension.name}")

    def read(self) -> DataFrame:
        return self.table.read()

    def initialize(self) -> None:
        """Create the table if missing, and seed the unknown member before loaded data can take its natural key."""
        write_members = self.add_keyed if self.table.exists() else self.copy_from
        write_members(unknown_member(self.table.spark, self.dimension))

    def copy_from(self, members: DataFrame) -> None:
        """Overwrite the table with members that already have surrogate keys."""
        self.table.replace(members.to(self.dimension.schema))

    def add_keyed(self, members: DataFrame) -> None:
        """Insert members with preassigned keys, such as dates, skipping surrogate or natural key conflicts."""
        self._append(
            materialize(drop_key_conflicts(members, self.read(), self.dimension))
        )

    def add_unseen(self, candidates: DataFrame, max_reserved_key: int = 0) -> None:
        """Insert new natural keys, assigning surrogate keys above both the current maximum and `max_reserved_key`."""
        self._append(
            build_new_members(candidates, self.read(), self.dimension, max_reserved_key)
        )

    def _append(self, members: DataFrame) -> None:
        """Append already materialized members, skipping the write if there are none."""
        if not members.isEmpty():
            self.table.append(members)
