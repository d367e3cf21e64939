"""Storage-agnostic read access to the five tables of the star schema."""

from collections.abc import Callable, Collection
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from notifact.functions.measures import sum_columns
from notifact.model import (
    CALENDAR,
    DIMENSIONS,
    FACT,
    FACT_YEAR,
    STAR_SCHEMAS,
    Dimension,
)
from notifact.operators.facts import with_fact_year
from notifact.operators.joins import broadcast_if_small, is_small
from notifact.sources.datasets import read_table


def is_dated() -> Column:
    """Return a predicate matching fact or calendar rows with a known date."""
    return col(CALENDAR.key) > 0


def is_death() -> Column:
    return col("is_death") == 1


def is_confirmed() -> Column:
    return col("is_confirmed") == 1


class Star:
    """A fact table and its dimensions. `reader` returns a table by name and is called at most once per table."""

    def __init__(self, reader: Callable[[str], DataFrame]):
        self.table = cache(reader)

    @classmethod
    def in_data_folder(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Open a star schema stored as `<table name>.parquet` files."""
        return cls(partial(read_table, spark, data_dir))

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT)

    def members(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.name)

    def all_members(self) -> dict[Dimension, DataFrame]:
        return {dimension: self.members(dimension) for dimension in DIMENSIONS}

    def with_facts(self, facts: DataFrame) -> "Star":
        """Return a star schema with the same dimensions and the given fact table."""
        return Star(lambda name: facts if name == FACT else self.table(name))

    def pruned_to(self, years: Collection[int] | None) -> "Star":
        """Prune fact partitions to `years` if the table is partitioned by year. Callers must still filter."""
        if years is None or FACT_YEAR not in self.facts.columns:
            return self
        return self.with_facts(self.facts.filter(col(FACT_YEAR).isin(list(years))))

    def described(
        self, df: DataFrame, *dimensions: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Join `df` to each dimension on its surrogate key to add the dimension's attributes."""
        for dimension in dimensions:
            df = df.join(
                broadcast_if_small(self.members(dimension)), dimension.key, how
            )
        return df

    def measures(
        self, *dimensions: Dimension, where: Column | None = None, how: str = "inner"
    ) -> DataFrame:
        """Return the dimension columns with the additive measures `facts`, `notifications`, `confirmed` and `deaths`.

        `where` filters on fact table columns. Facts with no matching member are dropped unless `how` is
        "left". If a dimension is too large to broadcast, the facts are pre-aggregated by key before the join,
        so that hot keys do not skew the shuffle.
        """
        keys = [dimension.key for dimension in dimensions]
        measure_columns = {
            "facts": lit(1),
            "notifications": col("notifications"),
            "confirmed": col("is_confirmed"),
            "deaths": col("is_death"),
        }
        facts = self.facts if where is None else self.facts.filter(where)
        measures_df = facts.withColumns(measure_columns).select(*keys, *measure_columns)
        if not all(is_small(self.members(dimension)) for dimension in dimensions):
            measures_df = measures_df.groupBy(keys).agg(*sum_columns(*measure_columns))
        return self.described(measures_df, *dimensions, how=how)

    def sql(self, query: str, year: int | None = None) -> DataFrame:
        """Run Spark SQL against the five tables as temp views. `:year` is a bound parameter, null for all years.

        The fact view always has a `fact_year` column. Filtering on it enables partition pruning in a warehouse.
        """
        if year is not None and (isinstance(year, bool) or not isinstance(year, int)):
            raise TypeError(f"The year must be a whole number, not {year!r}.")
        has_fact_year = FACT_YEAR in self.facts.columns
        star = (
            self
            if has_fact_year
            else self.with_facts(with_fact_year(self.facts, self.members(CALENDAR)))
        )
        for name in STAR_SCHEMAS:
            star.table(name).createOrReplaceTempView(name)
        return self.facts.sparkSession.sql(query, args={"year": year})
