"""Plans that compute the flat dashboard's panels from a data directory's extract."""

from pyspark.sql import DataFrame, SparkSession

from notifact.reports import flat
from notifact.reports.years import ALL_YEAR_CHOICES, YearChoices
from notifact.session import create_scratch_folder
from notifact.sources.datasets import read_records, read_records_with_source_schema
from notifact.sources.table import save

# No filter, a high-volume year, and a pre-epidemic year.
DEFAULT_YEAR_CHOICES = YearChoices.of(None, 2021, 2018)


def flat_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat table, including the raw fields, and return its typed columns."""
    table = save(
        flat.build_flat_table(read_records(spark, data_dir)),
        create_scratch_folder(spark, "flat"),
    )
    return table.read().select("record_id", *flat.TYPED_COLUMNS)


def flat_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years available in the flat dashboard's filter."""
    return flat.years(read_records(spark, data_dir))


def flat_kpis(
    spark: SparkSession, data_dir: str, choices: YearChoices = ALL_YEAR_CHOICES
) -> DataFrame:
    """Count notifications, confirmed cases and deaths, overall and for each year in the data."""
    return flat.kpis(read_records(spark, data_dir), choices)


def flat_monthly_series(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Count notifications per month."""
    return flat.monthly_series(read_records(spark, data_dir), choices)


def flat_municipality_totals(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Count notifications per municipality spelling, with no top-k limit."""
    return flat.municipality_totals(read_records(spark, data_dir), choices)


def flat_top_municipalities(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Return the top ten municipalities by notification count."""
    return flat.top_municipalities(read_records(spark, data_dir), choices)


def flat_deaths_by_age_sex(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Count deaths by age band and sex, including every recorded value of sex."""
    return flat.deaths_by_age_sex(read_records(spark, data_dir), choices)


def flat_death_pyramid(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Count male and female deaths per age band."""
    return flat.death_pyramid(read_records(spark, data_dir), choices)


def flat_comorbidity_counts(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Count deaths by comorbidity, with one column per comorbidity in the extract's schema."""
    return flat.comorbidity_counts(
        read_records_with_source_schema(spark, data_dir), choices
    )


def flat_top_comorbidities(
    spark: SparkSession, data_dir: str, choices: YearChoices = DEFAULT_YEAR_CHOICES
) -> DataFrame:
    """Return the top five comorbidities by death count, among those in the extract's schema."""
    return flat.top_comorbidities(
        read_records_with_source_schema(spark, data_dir), choices
    )
