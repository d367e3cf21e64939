"""Dashboard panel aggregations, shared by the flat extract and warehouse reports.

Each panel's input needs `cal_year`, the attributes it groups by (`year_month`, `municipality`, `age_band`, `sex`
or the six comorbidity columns), and the measures `notifications`, `confirmed` and `deaths`. Measures are only
summed, so the input may be record-level or pre-aggregated. Rows with a null attribute are excluded from its panel.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from notifact.functions.measures import TOTAL_COLUMNS, total, sum_columns
from notifact.model import AGE_BANDS, ANSWERS, COMORBIDITIES, FEMALE, INT, MALE, YES
from notifact.operators.frames import union_by_name
from notifact.operators.ranking import top_k_per_group
from notifact.reports.years import YearChoices
from notifact.session import materialize


def kpis(df: DataFrame, choices: YearChoices) -> DataFrame:
    """Sum notifications, confirmed cases and deaths for each year choice."""
    yearly_df = _sum_measures(df, ["cal_year"], TOTAL_COLUMNS)
    return _sum_measures(
        union_by_name([choices.spread(yearly_df), choices.labels(df.sparkSession)]),
        ["year_choice"],
        TOTAL_COLUMNS,
    )


def monthly_series(df: DataFrame, choices: YearChoices) -> DataFrame:
    """Sum notifications for each month in the data. `month_order` is the month's position on the chart axis."""
    month_window = Window.partitionBy("year_choice").orderBy("year_month")
    return _sum_notifications_by(["year_month"], df, choices).select(
        "year_choice",
        "year_month",
        row_number().over(month_window).alias("month_order"),
        "notifications",
    )


def municipality_totals(
    df: DataFrame, choices: YearChoices, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum notifications by municipality and any `extra_keys`."""
    return _sum_notifications_by(
        ["municipality", *extra_keys], df.filter(isnotnull("municipality")), choices
    )


def top_municipalities(
    df: DataFrame, choices: YearChoices, k: int, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` municipalities by notifications. Ties break by ascending name, including at the cutoff."""
    keys = ["municipality", *extra_keys]
    ranked_df = top_k_per_group(
        municipality_totals(df, choices, extra_keys),
        "year_choice",
        "notifications",
        keys,
        k,
    )
    return ranked_df.select("year_choice", "place", *keys, "notifications")


def deaths_by_age_sex(df: DataFrame, choices: YearChoices) -> DataFrame:
    """Sum deaths for each (age band, sex) group with at least one, including groups the pyramid omits."""
    keys = ["age_band", "sex"]
    return _sum_measures(
        _filter_deaths(df, choices).dropna(subset=keys),
        ["year_choice", *keys],
        ["deaths"],
    )


def death_pyramid(df: DataFrame, choices: YearChoices) -> DataFrame:
    """Sum male and female deaths for all nine age bands. `male_signed` is negated for the chart's left half."""
    bands = lit(list(AGE_BANDS))
    all_bands_df = choices.labels(df.sparkSession).withColumn(
        "age_band", explode(bands)
    )
    male_deaths, female_deaths = (
        total(when(col("sex") == sex, col("deaths"))) for sex in (MALE, FEMALE)
    )
    return (
        union_by_name([_filter_deaths(df, choices), all_bands_df])
        .groupBy("year_choice", "age_band")
        .agg(
            F.min(array_position(bands, col("age_band"))).cast(INT),
            male_deaths,
            female_deaths,
            -male_deaths,
        )
        .toDF("year_choice", "age_band", "band_order", "male", "female", "male_signed")
        .filter(col("band_order") > 0)
    )


def comorbidity_counts(df: DataFrame, choices: YearChoices) -> DataFrame:
    """Sum deaths for each comorbidity column in `df`. A death can count toward several comorbidities."""
    deaths_by_comorbidity = {
        comorbidity.label: when(col(comorbidity.attribute) == YES, col("deaths"))
        for comorbidity in COMORBIDITIES
        if comorbidity.attribute in df.columns
    }
    deaths_df = union_by_name(
        [_filter_deaths(df, choices), choices.labels(df.sparkSession)]
    )
    return _sum_measures(
        deaths_df.withColumns(deaths_by_comorbidity),
        ["year_choice"],
        ["deaths", *deaths_by_comorbidity],
    ).drop("deaths")


def comorbidity_ranking(
    df: DataFrame, choices: YearChoices, k: int = len(COMORBIDITIES)
) -> DataFrame:
    """Return the top `k` comorbidities by deaths in long format. Zero counts are also ranked."""
    counts_df = comorbidity_counts(df, choices)
    unpivoted_df = _unpivot_measures(
        counts_df, *((lit(label), label) for label in counts_df.columns[1:])
    )
    ranked_df = top_k_per_group(unpivoted_df, "year_choice", "total", ["label"], k)
    return ranked_df.select(
        "year_choice",
        "place",
        col("label").alias("comorbidity"),
        col("total").alias("deaths"),
    )


def pre_aggregate(df: DataFrame, choices: YearChoices) -> DataFrame:
    """Aggregate to the grain the panels need in a single scan, and materialize the result for reuse.

    Age band, sex and comorbidities are nulled for rows without deaths, keeping the result far smaller than the input.
    """
    has_deaths = col("deaths") > 0
    death_attributes = [
        name for name in ("age_band", "sex", *ANSWERS) if name in df.columns
    ]
    return materialize(
        choices.needed(df)
        .groupBy(
            "cal_year",
            "year_month",
            "municipality",
            *(when(has_deaths, col(name)).alias(name) for name in death_attributes),
        )
        .agg(*sum_columns(*TOTAL_COLUMNS))
    )


class Dashboard(NamedTuple):
    """The DataFrames for the five dashboard panels."""

    headline: DataFrame
    months: DataFrame
    places: DataFrame
    pyramid: DataFrame
    comorbidities: DataFrame

    def entries(self) -> DataFrame:
        """Union all panels into one long-format DataFrame of (year_choice, panel, label, total)."""
        male_label, female_label = (
            concat(lit(f"{sex} "), "age_band") for sex in (MALE, FEMALE)
        )
        panel_dfs = {
            "kpi": _unpivot_measures(
                self.headline, *((lit(name), name) for name in TOTAL_COLUMNS)
            ),
            "month": _unpivot_measures(
                self.months, (col("year_month"), "notifications")
            ),
            "municipality": _unpivot_measures(
                self.places, (self._place_label(), "notifications")
            ),
            "pyramid": _unpivot_measures(
                self.pyramid, (male_label, "male"), (female_label, "female")
            ),
            "comorbidity": _unpivot_measures(
                self.comorbidities, (col("comorbidity"), "deaths")
            ),
        }
        combined_df = union_by_name(
            df.withColumn("panel", lit(panel)) for panel, df in panel_dfs.items()
        )
        return combined_df.select("year_choice", "panel", "label", "total")

    def in_reading_order(self) -> DataFrame:
        """Return the entries sorted by year choice and panel, with rankings in descending order of total."""
        ranking_total = when(
            col("panel").isin("municipality", "comorbidity"), col("total")
        )
        return self.entries().orderBy(
            "year_choice", "panel", ranking_total.desc(), "label"
        )

    def chart_series(self) -> DataFrame:
        """Return (year_choice, chart, draw_order, label, total) rows sorted for plotting.

        Months and age bands are ascending, rankings put the largest value last, and male deaths are negated to
        form the left half of the pyramid.
        """
        reverse_rank = row_number().over(
            Window.partitionBy("year_choice").orderBy(desc("place"))
        )
        chart_specs = {
            "month": (self.months, "month_order", "year_month", "notifications"),
            "municipality": (
                self.places,
                reverse_rank,
                self._place_label(),
                "notifications",
            ),
            "male": (self.pyramid, "band_order", "age_band", "male_signed"),
            "female": (self.pyramid, "band_order", "age_band", "female"),
            "comorbidity": (self.comorbidities, reverse_rank, "comorbidity", "deaths"),
        }
        sort_keys = ("year_choice", "chart", "draw_order")
        points_df = union_by_name(
            panel_df.select("year_choice", lit(chart), *point_columns).toDF(
                *sort_keys, "label", "total"
            )
            for chart, (panel_df, *point_columns) in chart_specs.items()
        )
        return points_df.orderBy(*sort_keys)

    def _place_label(self) -> Column:
        return concat_ws(
            "|", *self.places.drop("year_choice", "place", "notifications").columns
        )


def _sum_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.groupBy(*dict.fromkeys(keys)).agg(*sum_columns(*measures))


def _sum_notifications_by(
    keys: Sequence[str], df: DataFrame, choices: YearChoices
) -> DataFrame:
    """Sum notifications by year choice and `keys`, aggregating by year first to avoid exploding the input rows."""
    yearly_df = _sum_measures(df, ["cal_year", *keys], ["notifications"])
    return _sum_measures(
        choices.spread(yearly_df), ["year_choice", *keys], ["notifications"]
    )


def _filter_deaths(df: DataFrame, choices: YearChoices) -> DataFrame:
    return choices.spread(df.filter(col("deaths") > 0))


def _unpivot_measures(
    df: DataFrame, *labelled_measures: tuple[Column, str]
) -> DataFrame:
    """Unpivot the given measure columns into (year_choice, label, total) rows."""
    structs = array(
        *(
            struct(label.alias("label"), col(measure).alias("total"))
            for label, measure in labelled_measures
        )
    )
    return df.select(
        "year_choice", inline(structs.cast("array<struct<label: string, total: long>>"))
    )
