"""Dashboard reports built directly from an extract, without the warehouse.

Text is not normalized: a padded " Confirmados " doesn't count as confirmed, and each spelling of a name is a
separate municipality. Dates in any year are accepted, and unparseable ages default to 0.

Every report accepts either raw records or the output of `build_flat_table`, whose typed columns are reused.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from notifact.functions.ages import plausible_age_band, parse_age_or_zero
from notifact.functions.dates import parse_date_lenient, month_label
from notifact.functions.measures import confirmed_flag, death_flag
from notifact.model import COMORBIDITIES, CORE_FIELDS, UNDATED_FLAT_MONTH, UNKNOWN_YEAR
from notifact.operators.cleaning import require_columns
from notifact.reports import panels
from notifact.reports.years import (
    OVERALL_ONLY,
    ALL_YEAR_CHOICES,
    YearChoices,
    resolve_year_choices,
)
from notifact.sources.extracts import Dialect, Extracts

TOP_MUNICIPALITIES = 10
TOP_COMORBIDITIES = 5

TYPED_COLUMNS = (
    "cal_date",
    "year_month",
    "cal_year",
    "is_confirmed",
    "is_death",
    "age",
)


def build_flat_table(
    records_df: DataFrame, extra_date_formats: Sequence[str] = ()
) -> DataFrame:
    """Add the typed columns to raw records. Each row is transformed independently."""
    require_columns(records_df, CORE_FIELDS)
    return _with_dates(records_df, extra_date_formats).withColumns(
        {
            "is_confirmed": confirmed_flag(col("classificacao")),
            "is_death": death_flag(col("evolucao")),
            "age": parse_age_or_zero(col("idadenadatanotificacao")),
        }
    )


def aggregate_measures_by_date(records_df: DataFrame) -> DataFrame:
    """Return additive notification, confirmed case and death counts with their month and year.

    Date parsing dominates the cost, so raw records are grouped by date string to parse each string only once.
    """
    if _is_flat_table(records_df):
        return _select_panel_columns(records_df)
    raw_date_totals_df = records_df.groupBy("datanotificacao").agg(
        count("*").alias("notifications"),
        F.sum(confirmed_flag(col("classificacao"))).alias("confirmed"),
        F.sum(death_flag(col("evolucao"))).alias("deaths"),
    )
    return _with_dates(raw_date_totals_df)


def years(records_df: DataFrame) -> DataFrame:
    """Return the distinct notification years in ascending order."""
    yearly_df = kpis(records_df, YearChoices(overall=False, years=None)).filter(
        col("notifications") > 0
    )
    return yearly_df.select(col("year_choice").cast("int").alias("cal_year")).orderBy(
        "cal_year"
    )


def kpis(records_df: DataFrame, choices: YearChoices = OVERALL_ONLY) -> DataFrame:
    """Count records, confirmed cases and deaths. Undated records count only toward the overall totals."""
    return panels.kpis(aggregate_measures_by_date(records_df), choices)


def monthly_series(
    records_df: DataFrame, choices: YearChoices = OVERALL_ONLY
) -> DataFrame:
    """Count records per month. Undated records are grouped under 'NaT', which sorts last."""
    return panels.monthly_series(aggregate_measures_by_date(records_df), choices)


def municipality_totals(
    records_df: DataFrame, choices: YearChoices = OVERALL_ONLY
) -> DataFrame:
    """Count records per raw municipality name, excluding nulls."""
    return panels.municipality_totals(_select_panel_columns(records_df), choices)


def top_municipalities(
    records_df: DataFrame,
    choices: YearChoices = OVERALL_ONLY,
    k: int = TOP_MUNICIPALITIES,
) -> DataFrame:
    """Return the top `k` municipalities by notification count."""
    return panels.top_municipalities(_select_panel_columns(records_df), choices, k)


def deaths_by_age_sex(
    records_df: DataFrame, choices: YearChoices = OVERALL_ONLY
) -> DataFrame:
    """Count deaths by age band and sex, excluding records with an implausible age or null sex."""
    return panels.deaths_by_age_sex(_select_panel_columns(records_df), choices)


def death_pyramid(
    records_df: DataFrame, choices: YearChoices = OVERALL_ONLY
) -> DataFrame:
    """Count male and female deaths per age band. Unparseable ages inflate the youngest band."""
    return panels.death_pyramid(_select_panel_columns(records_df), choices)


def comorbidity_counts(
    records_df: DataFrame, choices: YearChoices = OVERALL_ONLY
) -> DataFrame:
    """Count deaths for each comorbidity column present in the extract."""
    return panels.comorbidity_counts(_select_panel_columns(records_df), choices)


def top_comorbidities(
    records_df: DataFrame,
    choices: YearChoices = OVERALL_ONLY,
    k: int = TOP_COMORBIDITIES,
) -> DataFrame:
    """Return the top `k` comorbidities by death count."""
    return panels.comorbidity_ranking(_select_panel_columns(records_df), choices, k)


def build_dashboard(
    records_df: DataFrame, choices: YearChoices = ALL_YEAR_CHOICES
) -> panels.Dashboard:
    """Build all dashboard panels from a single scan."""
    aggregated_df = panels.pre_aggregate(_select_panel_columns(records_df), choices)
    choices = choices.offering(aggregated_df)
    return panels.Dashboard(
        panels.kpis(aggregated_df, choices),
        panels.monthly_series(aggregated_df, choices),
        panels.top_municipalities(aggregated_df, choices, TOP_MUNICIPALITIES),
        panels.death_pyramid(aggregated_df, choices),
        panels.comorbidity_ranking(aggregated_df, choices, TOP_COMORBIDITIES),
    )


def build_dashboard_from_files(
    spark: SparkSession,
    input_folder: str,
    year: int | None = None,
    dialect: Dialect = Dialect(),
    max_records: int | None = None,
    skipped_table_path: str | None = None,
) -> panels.Dashboard:
    """Build the dashboard from delimited files for `year`, or for all year choices if it is None.

    Skipped files are logged, and also written to the table at `skipped_table_path` if provided.
    """
    extracts = Extracts(
        spark, input_folder, CORE_FIELDS, dialect, max_records=max_records
    )
    extracts.report_skipped_files(skipped_table_path)
    return build_dashboard(extracts.records(), resolve_year_choices(year))


def _is_flat_table(df: DataFrame) -> bool:
    return set(TYPED_COLUMNS) <= set(df.columns)


def _with_dates(df: DataFrame, extra_formats: Sequence[str] = ()) -> DataFrame:
    cal_date = col("cal_date")
    return df.withColumn(
        "cal_date", parse_date_lenient(col("datanotificacao"), extra_formats)
    ).withColumns(
        {
            "year_month": month_label(cal_date, UNDATED_FLAT_MONTH),
            "cal_year": coalesce(F.year(cal_date), lit(UNKNOWN_YEAR)),
        }
    )


def _select_panel_columns(records_df: DataFrame) -> DataFrame:
    flat_df = records_df if _is_flat_table(records_df) else build_flat_table(records_df)
    available_columns = {name.lower() for name in flat_df.columns}
    return flat_df.select(
        "cal_year",
        "year_month",
        col("municipio").alias("municipality"),
        plausible_age_band(col("age")).alias("age_band"),
        col("sexo").alias("sex"),
        *(
            col(comorbidity.field).alias(comorbidity.attribute)
            for comorbidity in COMORBIDITIES
            if comorbidity.field in available_columns
        ),
        lit(1).alias("notifications"),
        col("is_confirmed").alias("confirmed"),
        col("is_death").alias("deaths"),
    )
