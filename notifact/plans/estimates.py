"""Plans for sampling, approximate statistics and modelling over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notifact.estimates import sampling, summaries
from notifact.estimates.curve_clusters import cluster_curves
from notifact.estimates.death_risk import score_cases
from notifact.estimates.forecast import backtest
from notifact.model import FIELDS, DateRange
from notifact.sources.datasets import read_records
from notifact.warehouse.star import Star

# Models are trained on the first two years and evaluated on later data.
TRAIN_DATE_RANGE = DateRange(date(2020, 1, 1), date(2021, 12, 31))
TEST_DATE_RANGE = DateRange.of_year(2022)


def head_sample(
    spark: SparkSession, data_dir: str, size: int = sampling.HEAD_RECORDS
) -> DataFrame:
    """Return the first `size` records of the extract, in file order."""
    return sampling.take_first_records(read_records(spark, data_dir), size).select(
        "record_id", "sample_position", *FIELDS
    )


def sampled_monthly_estimates(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate monthly totals from a random sample of the fact table."""
    return sampling.estimate_monthly_totals(
        Star.in_data_folder(spark, data_dir), fraction
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deaths and 10% of each year's other records, with sampling weights."""
    return sampling.stratified_sample(read_records(spark, data_dir))


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of municipalities, comorbidity combinations and records."""
    return summaries.estimate_dimension_cardinalities(read_records(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quartiles per year, separately for deaths and other notifications."""
    return summaries.compute_age_quartiles(read_records(spark, data_dir))


def approx_frequent_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spellings that make up at least 1% of the extract's municipality names."""
    return summaries.find_frequent_municipalities(read_records(spark, data_dir))


def death_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each confirmed case with its predicted risk of death."""
    return score_cases(
        read_records(spark, data_dir), train_before=TEST_DATE_RANGE.first
    )


def municipality_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into five clusters by the shape of their monthly curves."""
    return cluster_curves(Star.in_data_folder(spark, data_dir))


def weekly_notification_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each municipality's one-week-ahead forecasts against actual counts."""
    return backtest(
        Star.in_data_folder(spark, data_dir), TRAIN_DATE_RANGE, TEST_DATE_RANGE
    )
