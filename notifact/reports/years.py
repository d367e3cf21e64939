"""The dashboard's year filter. A report computes any number of year choices in a single scan."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, lit, when

from notifact.model import ALL, TEXT, UNKNOWN_YEAR, columns
from notifact.operators.frames import create_literal_df


@dataclass(frozen=True)
class YearChoices:
    """The `year_choice` values to report on: 'Todos' for the overall total, and individual years.

    `years=None` selects every year in the data, plus every `cal_year` in the `offered` DataFrame.
    """

    overall: bool
    years: tuple[int, ...] | None
    offered: DataFrame | None = None

    @classmethod
    def of(cls, *choices: int | None) -> "YearChoices":
        """Create choices from the given years, where None selects the unfiltered overall total."""
        return cls(
            None in choices,
            tuple({int(year): None for year in choices if year is not None}),
        )

    @property
    def years_needed(self) -> tuple[int, ...] | None:
        """The years that must be read, or None if a full scan is required."""
        return None if self.overall else self.years

    def offering(self, years_df: DataFrame) -> "YearChoices":
        """Return a copy where `years=None` also covers the years in `years_df`, even if a report has no rows for them."""
        return replace(self, offered=years_df)

    def needed(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that match at least one choice."""
        years = self.years_needed
        return df if years is None else df.filter(col("cal_year").isin(list(years)))

    def spread(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per matching `year_choice` (at most two)."""
        year = col("cal_year")
        is_selected = (
            year > UNKNOWN_YEAR if self.years is None else year.isin(list(self.years))
        )
        labels = array(
            lit(ALL if self.overall else None), when(is_selected, year.cast(TEXT))
        )
        return (
            self.needed(df)
            .withColumn("year_choice", explode(labels))
            .filter(isnotnull("year_choice"))
        )

    def labels(self, spark: SparkSession) -> DataFrame:
        """Return the `year_choice` values a report must include even without data. May contain duplicates."""
        explicit_labels = [ALL] * self.overall + [
            str(year) for year in self.years or ()
        ]
        labels_df = create_literal_df(
            spark, zip(explicit_labels), columns(year_choice=TEXT)
        )
        if self.years is None and self.offered is not None:
            return labels_df.union(self.spread(self.offered).select("year_choice"))
        return labels_df


OVERALL_ONLY = YearChoices.of(None)
ALL_YEAR_CHOICES = YearChoices(overall=True, years=None)


def resolve_year_choices(year: int | None) -> YearChoices:
    """Select the given year, or the overall total plus each individual year if `year` is None."""
    return ALL_YEAR_CHOICES if year is None else YearChoices.of(year)
