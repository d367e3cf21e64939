"""Plans for epidemiological analyses of a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notifact.sources.datasets import read_records
from notifact.surveillance import curves, delays, mortality
from notifact.surveillance.allocation import allocate_unknown_deaths
from notifact.warehouse.star import Star


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's daily time series, with a seven-day moving average and running totals."""
    return curves.daily_curves(Star.in_data_folder(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities within each month, with month-over-month and year-over-year comparisons."""
    return curves.monthly_growth(Star.in_data_folder(spark, data_dir))


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive weeks in which a municipality was well above its recent baseline."""
    return curves.outbreak_episodes(Star.in_data_folder(spark, data_dir))


def comorbidity_risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare case fatality rates with and without each comorbidity, per age band."""
    return mortality.risk_ratios(Star.in_data_folder(spark, data_dir))


def comorbidity_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the comorbidities that co-occur among deaths."""
    return mortality.comorbidity_combinations(Star.in_data_folder(spark, data_dir))


def standardized_death_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's ratio of observed to expected deaths, standardized by age and sex."""
    return mortality.standardized_death_ratios(Star.in_data_folder(spark, data_dir))


def pyramid_unknown_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each municipality's age-sex pyramid, redistributing deaths with unknown age or sex."""
    return allocate_unknown_deaths(Star.in_data_folder(spark, data_dir))


def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delay percentiles, in days, for each municipality."""
    return delays.delay_percentiles(read_records(spark, data_dir))


def late_report_nowcast(
    spark: SparkSession, data_dir: str, as_of: date = date(2022, 1, 31)
) -> DataFrame:
    """Nowcast the final counts for the four weeks up to `as_of`, using only data available on that date."""
    return delays.nowcast(read_records(spark, data_dir), as_of)
