"""Summary statistics for an extract. Each needs one scan and a shuffle that doesn't grow with the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    xxhash64,
)

from notifact.functions.ages import MAX_PLAUSIBLE_AGE, parse_digits
from notifact.functions.dates import utc_date
from notifact.functions.measures import death_flag, sum_columns
from notifact.functions.text import strip_whitespace
from notifact.model import ALL, ANSWER_FIELDS, FIELDS, TEXT, columns
from notifact.operators.cleaning import clean_fields, with_calendar_date
from notifact.operators.frames import create_literal_df, union_by_name
from notifact.operators.ranking import histogram_percentiles

# HyperLogLog sketches of 2^15 registers: 32 KiB each, with a standard error of about 0.6%.
_SKETCH_BITS = 15
_DISTINCT_COUNT_COLUMNS = {
    "municipalities": ["municipio"],
    "answer_sets": ANSWER_FIELDS,
    "distinct_records": FIELDS,
}
_QUARTILES = {"age_p25": 25, "age_p50": 50, "age_p75": 75}


def estimate_dimension_cardinalities(records: DataFrame) -> DataFrame:
    """Estimate distinct counts of cleaned values, per UTC arrival year and overall, for sizing a load.

    The overall estimates merge the yearly sketches to avoid a second scan.
    """
    yearly_sketches = (
        clean_fields(records)
        .groupBy(F.year(utc_date(col("received_at"))).alias("year"))
        .agg(
            count("*").alias("records"),
            *(
                hll_sketch_agg(xxhash64(*cols), _SKETCH_BITS).alias(name)
                for name, cols in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
        .withColumn("year_choice", explode(array(lit(ALL), col("year").cast(TEXT))))
    )
    overall = create_literal_df(
        records.sparkSession, [[ALL]], columns(year_choice=TEXT)
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return (
        union_by_name([yearly_sketches, overall])
        .groupBy("year_choice")
        .agg(*sum_columns("records"), *estimates)
    )


def compute_age_quartiles(records: DataFrame) -> DataFrame:
    """Compute age quartiles by year and death flag over dated records with a plausible age.

    With only 120 possible ages, a histogram is both exact and smaller than a quantile sketch.
    """
    year, age = F.year("cal_date"), col("age")
    histogram = (
        with_calendar_date(records)
        .withColumn("age", strip_whitespace("idadenadatanotificacao"))
        .withColumn("age", parse_digits(age))
        .groupBy(
            year.alias("cal_year"),
            death_flag(strip_whitespace("evolucao")).alias("is_death"),
            age,
        )
        .agg(count_if(year.isNotNull() & (age <= MAX_PLAUSIBLE_AGE)).alias("records"))
        .filter(col("records") > 0)
    )
    return histogram_percentiles(histogram, ["cal_year", "is_death"], "age", _QUARTILES)


def find_frequent_municipalities(records: DataFrame, one_in: int = 100) -> DataFrame:
    """Return raw municipality names that account for at least one in `one_in` non-null values, with counts.

    Counts are partially aggregated before the shuffle, so exact counting costs no more than a sketch here.
    """
    counts = (
        records.filter(isnotnull("municipio"))
        .groupBy(col("municipio").alias("municipality"))
        .agg(count("*").alias("notifications"))
    )
    return counts.filter(
        col("notifications") * one_in >= counts.agg(F.sum("notifications")).scalar()
    )
