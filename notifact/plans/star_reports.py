"""Plans for warehouse dashboard panels, ad hoc SQL and derived tables over a data directory's star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from notifact.model import ALL
from notifact.operators.frames import union_by_name
from notifact.reports import star as reports
from notifact.reports.years import ALL_YEAR_CHOICES, YearChoices
from notifact.session import create_scratch_folder
from notifact.sources.table import save
from notifact.warehouse import marts
from notifact.warehouse.star import Star

# No filter, a high-volume year, and a recent year.
DEFAULT_YEAR_CHOICES = YearChoices.of(None, 2021, 2024)

DEATHS_PER_PROFILE_SQL = """
SELECT p.age_band, p.sex, count(*) AS deaths
FROM fact_notification f
JOIN dim_date d USING (date_key)
JOIN dim_profile p USING (profile_key)
WHERE f.is_death = 1 AND (:year IS NULL OR f.fact_year = :year)
GROUP BY ALL
"""


def star_dashboard(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return every dashboard panel for `year` or, if it is None, overall and for each calendar year."""
    return reports.dashboard_of_warehouse(spark, data_dir, year).entries()


def dashboard_chart_series(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return each chart's data points in plot order, for `year` or, if it is None, for every year choice."""
    return reports.dashboard_of_warehouse(spark, data_dir, year).chart_series()


def star_kpis(
    spark: SparkSession, data_dir: str, choices: YearChoices = ALL_YEAR_CHOICES
) -> DataFrame:
    """Count notifications, confirmed cases and deaths, overall and for each calendar year."""
    return reports.kpis(Star.in_data_folder(spark, data_dir), choices)


def star_monthly_series(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Count notifications per month."""
    return reports.monthly_series(Star.in_data_folder(spark, data_dir), choices)


def star_top_municipality_years(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Return the top ten (municipality, year) pairs by notification count."""
    return reports.top_municipality_years(Star.in_data_folder(spark, data_dir), choices)


def star_deaths_by_age_sex(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Count deaths per profile, including the unknown age band and every value of sex."""
    return reports.deaths_by_age_sex(Star.in_data_folder(spark, data_dir), choices)


def star_death_pyramid(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Count male and female deaths per age band."""
    return reports.death_pyramid(Star.in_data_folder(spark, data_dir), choices)


def star_comorbidity_counts(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Count deaths by comorbidity, with one column for each of the six comorbidities."""
    return reports.comorbidity_counts(Star.in_data_folder(spark, data_dir), choices)


def star_comorbidity_ranking(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Rank all six comorbidities by death count."""
    return reports.comorbidity_ranking(Star.in_data_folder(spark, data_dir), choices)


def municipality_year_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot notification counts into a matrix of all municipalities by year."""
    return reports.heatmap(Star.in_data_folder(spark, data_dir))


def warehouse_sql_by_year(
    spark: SparkSession,
    data_dir: str,
    query: str = DEATHS_PER_PROFILE_SQL,
    years: tuple[int | None, ...] = (None, 2020, 2021),
) -> DataFrame:
    """Run a SQL query with a `:year` parameter for each of `years` and union the results."""
    star = Star.in_data_folder(spark, data_dir)
    return union_by_name(
        star.sql(query, year).select(
            lit(ALL if year is None else str(year)).alias("year_choice"), "*"
        )
        for year in years
    )


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the denormalized table of facts and dimension attributes, partitioned by year, and read it back."""
    return marts.export_wide(
        Star.in_data_folder(spark, data_dir), create_scratch_folder(spark, "export")
    )


def summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of totals over year, municipality, age band and sex, and read it back."""
    return save(
        marts.cube(Star.in_data_folder(spark, data_dir)),
        create_scratch_folder(spark, "cube"),
    ).read()
