"""Mortality analysis: comorbidity risk factors and age- and sex-standardized ratios by municipality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from notifact.functions.measures import total, sum_columns
from notifact.model import (
    ANSWERS,
    COMORBIDITIES,
    COMORBIDITY,
    LOCATION,
    NO,
    PROFILE,
    YES,
)
from notifact.session import materialize
from notifact.warehouse.star import Star, is_confirmed, is_death


def risk_ratios(star: Star) -> DataFrame:
    """Compute the fatality risk ratio of confirmed cases with vs. without each comorbidity, by age band.

    Answers other than an exact yes or no are excluded from both groups. The ratio is null where undefined.
    """
    counts_by_answer = (
        star.measures(PROFILE, COMORBIDITY, where=is_confirmed())
        .groupBy(
            "age_band",
            *(
                col(comorbidity.attribute).alias(comorbidity.label)
                for comorbidity in COMORBIDITIES
            ),
        )
        .agg(total("facts").alias("cases"), *sum_columns("deaths"))
        .unpivot(["age_band", "cases", "deaths"], None, "comorbidity", "answer")
    )
    cohort_totals = counts_by_answer.groupBy("comorbidity", "age_band").agg(
        *(
            total(when(col("answer") == answer, col(measure))).alias(
                f"{measure}_{cohort}"
            )
            for cohort, answer in {"with": YES, "without": NO}.items()
            for measure in ("cases", "deaths")
        )
    )
    ratio = try_divide(
        try_divide("deaths_with", "cases_with"),
        try_divide("deaths_without", "cases_without"),
    )
    return cohort_totals.withColumn("risk_ratio", ratio)


def comorbidity_combinations(star: Star) -> DataFrame:
    """Compute support and lift for each comorbidity itemset present in at least one death.

    Itemsets are encoded as bitmasks. Deaths are aggregated by mask (at most 64), and all metrics are
    derived from those totals.
    """
    bits = {
        comorbidity.label: 1 << index for index, comorbidity in enumerate(COMORBIDITIES)
    }
    mask = sum(
        (col(answer) == YES).cast("int") * bit
        for answer, bit in zip(ANSWERS, bits.values())
    )
    patterns = (
        star.measures(COMORBIDITY, where=is_death())
        .groupBy(mask.alias("mask"))
        .agg(*sum_columns("deaths"))
        .agg(collect_list(struct("mask", "deaths")).alias("patterns"))
    )

    def count_deaths_with(itemset_mask: Column) -> Column:
        matching = F.filter(
            "patterns",
            lambda pattern: pattern["mask"].bitwiseAND(itemset_mask) == itemset_mask,
        )
        return aggregate(
            matching, lit(0).cast("long"), lambda acc, pattern: acc + pattern["deaths"]
        )

    itemset_mask = col("wanted")
    total_deaths = col("everyone")
    itemsets = patterns.withColumn(
        "wanted", explode(sequence(lit(1), lit(sum(bits.values()))))
    )
    itemsets = itemsets.withColumns(
        {
            "deaths": count_deaths_with(itemset_mask),
            "everyone": count_deaths_with(lit(0)),
        }
    )
    expected_support = aggregate(
        lit(list(bits.values())),
        lit(1.0),
        lambda acc, bit: acc
        * count_deaths_with(itemset_mask.bitwiseAND(bit))
        / total_deaths,
    )
    labels = (
        when(itemset_mask.bitwiseAND(bit) > 0, label) for label, bit in bits.items()
    )
    support = col("deaths") / total_deaths
    return itemsets.filter(col("deaths") > 0).select(
        concat_ws("+", *labels).alias("combination"),
        bit_count(itemset_mask).alias("set_size"),
        "deaths",
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def standardized_death_ratios(star: Star) -> DataFrame:
    """Compute each municipality's ratio of observed to expected deaths among confirmed cases.

    Uses indirect standardization: expected deaths are based on the fatality rate of each age and sex
    stratum across all municipalities.
    """
    strata = materialize(
        star.measures(LOCATION, PROFILE, where=is_confirmed())
        .groupBy("municipality", PROFILE.key)
        .agg(total("facts").alias("cases"), *sum_columns("deaths"))
    )
    reference_rates = strata.groupBy(PROFILE.key).agg(
        (F.sum("deaths") / F.sum("cases")).alias("rate")
    )
    municipality_totals = (
        strata.join(reference_rates, PROFILE.key)
        .groupBy("municipality")
        .agg(
            *sum_columns("cases", "deaths"),
            F.sum(col("cases") * col("rate")).alias("expected_deaths"),
        )
    )
    return municipality_totals.select(
        "municipality",
        "cases",
        "deaths",
        (col("deaths") / col("cases")).alias("fatality"),
        "expected_deaths",
        try_divide("deaths", "expected_deaths").alias("death_ratio"),
    )
