"""Test samples and models against brute-force results, error bounds and holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from notifact.estimates import sampling
from notifact.estimates.curve_clusters import cluster_curves
from notifact.estimates.death_risk import score_cases
from notifact.estimates.forecast import backtest
from notifact.model import ANSWER_FIELDS, DEATH, FIELDS, DateRange
from notifact.plans import estimates as plans
from notifact.plans.sql import expand_shared_subqueries
from notifact.sources.datasets import read_records
from tests.builders import (
    make_df,
    record,
    records,
    collect_rows,
    has_same_rows,
    make_star,
    collect_values,
)
from tests.comparison import run_duckdb


def cleaned_records(data_dir: str) -> pd.DataFrame:
    sql = expand_shared_subqueries(
        "SELECT * EXCLUDE (written_date) FROM $cleaned_records"
    )
    return run_duckdb(sql, data_dir).to_pandas().set_index("record_id")


def located_facts(data_dir: str) -> pd.DataFrame:
    return run_duckdb(
        expand_shared_subqueries("FROM $located_facts"), data_dir
    ).to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("size", [0, 1, 1200, 2900, 5000])
def test_take_first_records_is_exact_for_unevenly_distributed_ids(spark, size):
    ids = [
        *range(-(2**63), -(2**63) + 1000),
        *range(0, 7000, 7),
        *range(2**63 - 1000, 2**63),
    ]
    head_df = sampling.take_first_records(
        make_df(spark, zip(reversed(ids)), "record_id LONG"), size
    )
    assert collect_rows(head_df, "sample_position", "record_id") == list(
        enumerate(ids[:size], 1)
    )


def test_stratified_sample_has_exact_quotas_and_is_unbiased(spark, data_dir):
    records_df = read_records(spark, data_dir)
    strata = defaultdict(list)
    for record_id, received_at, outcome in collect_rows(
        records_df, "record_id", "received_at", "evolucao"
    ):
        strata[received_at.year, int(outcome == DEATH)].append(record_id)
    sample_df = plans.stratified_sample(spark, data_dir)
    groups = dict(list(sample_df.toPandas().groupby(["arrival_year", "is_death"])))

    assert groups.keys() == strata.keys()
    for stratum, ids in strata.items():
        sampled = groups[stratum]
        quota = len(ids) if stratum[1] else (len(ids) + 9) // 10
        assert len(sampled) == len(set(sampled.record_id) & set(ids)) == quota
        assert set(sampled.weight) == {len(ids) / quota}
        assert abs(
            (sampled.record_id < ids[len(ids) // 2]).sum() - quota / 2
        ) <= 3 * math.sqrt(quota)
    assert has_same_rows(
        sample_df, sampling.stratified_sample(records_df.repartition(5))
    )


def test_sampled_totals_are_within_error_bounds(spark, data_dir):
    sql = """
        SELECT year_month, count(is_death), count(*) FILTER (is_confirmed = 1), count(*) FILTER (is_death = 1)
        FROM dim_date LEFT JOIN fact_notification USING (date_key) WHERE date_key > 0 GROUP BY ALL ORDER BY ALL
    """
    expected = [tuple(row.values()) for row in run_duckdb(sql, data_dir).to_pylist()]
    assert (
        collect_rows(
            plans.sampled_monthly_estimates(spark, data_dir, fraction=1.0).drop(
                "sampled_facts"
            )
        )
        == expected
    )
    estimates = collect_rows(plans.sampled_monthly_estimates(spark, data_dir))
    for (_, sample_size, *estimated), (_, *counts) in zip(
        estimates, expected, strict=True
    ):
        assert estimated[0] == 10 * sample_size
        assert all(
            abs(estimate - n) <= 15 * math.sqrt(n) + 40 * (n > 0)
            for estimate, n in zip(estimated, counts)
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    records_pdf = cleaned_records(data_dir)
    groups = {"Todos": records_pdf} | {
        str(year): group
        for year, group in records_pdf.groupby(records_pdf.received_at.dt.year)
    }
    estimates = {
        year_choice: counts
        for year_choice, *counts in collect_rows(
            plans.approx_dimension_sizes(spark, data_dir)
        )
    }
    assert estimates.keys() == groups.keys()
    for year_choice, group in groups.items():
        exact = [
            len(group[list(columns)].drop_duplicates())
            for columns in (["municipio"], ANSWER_FIELDS, FIELDS)
        ]
        assert estimates[year_choice][0] == len(group)
        assert estimates[year_choice][1:] == pytest.approx(exact, rel=0.05)


def test_risk_model_is_calibrated_and_beats_age_baseline_on_holdout(spark, medium_data):
    records_pdf = cleaned_records(medium_data)
    scored = (
        plans.death_risk_model(spark, medium_data)
        .toPandas()
        .set_index("record_id")
        .join(records_pdf.age_band)
    )
    assert sorted(scored.index) == sorted(
        records_pdf.index[records_pdf.is_confirmed == 1]
    )
    training = scored[scored.is_training]
    holdout = scored[~scored.is_training]
    assert training.risk.mean() == pytest.approx(training.is_death.mean(), rel=0.01)
    age_baseline = holdout.age_band.map(training.groupby("age_band").is_death.mean())
    assert compute_roc_auc(holdout.risk, holdout.is_death) > compute_roc_auc(
        age_baseline, holdout.is_death
    )


@pytest.mark.parametrize(
    "outcomes", [[], ["Cura"] * 3, [DEATH] * 3, [DEATH, "Cura", None]]
)
def test_risk_scores_are_probabilities_with_minimal_training_data(spark, outcomes):
    holdout = record(
        99, "2023-01-01", sexo=None, idadenadatanotificacao="old", comorbidadecardio="?"
    )
    records_df = records(
        spark,
        holdout,
        *(record(n, evolucao=outcome) for n, outcome in enumerate(outcomes))
    )
    risks = collect_values(score_cases(records_df, date(2022, 1, 1)), "risk")
    assert len(risks) == len(outcomes) + 1
    assert all(0 < risk < 1 for risk in risks)


def test_clusters_are_a_deterministic_k_means_fixed_point(spark, data_dir, configure):
    facts_pdf = located_facts(data_dir)
    counts = pd.crosstab(facts_pdf.municipality, facts_pdf.year_month)
    counts = counts[counts.sum(axis=1) >= 100]
    curves = counts.div(counts.sum(axis=1), axis=0)

    result_pdf = (
        plans.municipality_curve_clusters(spark, data_dir)
        .toPandas()
        .set_index("municipality")
        .sort_index()
    )
    assert result_pdf.facts.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result_pdf.cluster_id) == set(range(5))
    centroids = curves.groupby(result_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(curves.to_numpy()[:, None] - centroids, axis=2)
    assert result_pdf.cluster_id.tolist() == distances.argmin(axis=1).tolist()
    assert result_pdf.distance.tolist() == pytest.approx(distances.min(axis=1).tolist())

    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rerun_df = plans.municipality_curve_clusters(spark, data_dir)
    assert collect_rows(rerun_df) == list(result_pdf.itertuples())


def test_cluster_count_does_not_exceed_distinct_curves(spark):
    months = {"A": [1], "B": [1, 1], "C": [1, 2]}
    facts = (
        dict(municipality=name, cal_date=date(2021, month, 1))
        for name in months
        for month in months[name]
    )
    star = make_star(spark, *facts)
    (_, a, _), (_, b, _), (_, c, distance) = collect_rows(
        cluster_curves(star, min_facts=1).drop("facts")
    )
    assert a == b and {a, c} == {0, 1} and distance == 0


def test_forecasts_match_ordinary_least_squares(spark, data_dir):
    facts_pdf = located_facts(data_dir)
    municipalities = sorted(set(facts_pdf.municipality))
    weekly_totals = Counter(
        facts_pdf.groupby(["municipality", "week_start"]).notifications.sum().to_dict()
    )

    def build_regression_data(
        first_monday: date, num_weeks: int
    ) -> tuple[list, np.ndarray, np.ndarray]:
        keys = [
            (name, first_monday + timedelta(weeks=n))
            for name in municipalities
            for n in range(num_weeks)
        ]
        lagged = [
            [
                1,
                *(
                    weekly_totals[name, day - timedelta(weeks=lag)]
                    for lag in range(1, 5)
                ),
            ]
            for name, day in keys
        ]
        return keys, np.array(lagged), np.array([weekly_totals[key] for key in keys])

    coefficients = np.linalg.lstsq(*build_regression_data(date(2020, 1, 6), 104)[1:])[0]
    keys, features, actuals = build_regression_data(date(2022, 1, 3), 52)
    result = collect_rows(plans.weekly_notification_forecast(spark, data_dir))
    assert [row[:3] for row in result] == [(*key, n) for key, n in zip(keys, actuals)]
    assert [row[3] for row in result] == pytest.approx(
        (features @ coefficients).tolist(), rel=1e-9
    )


def test_forecast_is_zero_without_training_data(spark):
    star = make_star(spark, dict(cal_date=date(2022, 6, 1)))
    assert set(
        collect_values(
            backtest(star, DateRange.of_year(2020), DateRange.of_year(2022)), "forecast"
        )
    ) == {0}
