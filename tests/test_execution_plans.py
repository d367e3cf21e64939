"""Check Spark physical plans for the optimizations that the jobs need to scale."""

import re

import pytest

from notifact.model import FIELDS, LOCATION
from notifact.operators import joins
from notifact.operators.cleaning import clean_and_validate
from notifact.operators.facts import lookup_surrogate_key
from notifact.plans import flat_reports, loading, quality, star_reports, surveillance
from notifact.plans.sql import load_equivalent_sql
from notifact.sources.datasets import read_records, read_table
from notifact.sources.extracts import Extracts
from tests.builders import EDGE_CASES, HEADER, write_extract
from tests.comparison import assert_matches_sql

HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.mark.parametrize(
    ("plan", "pushed", "unread"),
    [
        (flat_reports.flat_death_pyramid, "evolucao", "municipio"),
        (flat_reports.flat_top_comorbidities, "evolucao", "sexo"),
        (flat_reports.flat_top_municipalities, "municipio", "evolucao"),
        (star_reports.star_death_pyramid, "is_death", "location_key"),
        (star_reports.star_monthly_series, "date_key", "is_death"),
        (surveillance.late_report_nowcast, "received_at", "municipio"),
    ],
)
def test_reports_use_single_scan_with_pushdown_and_column_pruning(
    spark, small_data, explain, plan, pushed, unread
):
    plan_text = explain(plan(spark, small_data))
    (scan,) = re.findall(
        r"FileScan.*(?:raw_notifications|fact_notification).*", plan_text
    )
    assert pushed in re.search(r"PushedFilters: \[(.*?)\]", scan)[1]
    assert unread not in scan
    assert not re.search("Python|Cartesian|NestedLoop|SortMergeJoin", plan_text)


def test_rankings_apply_group_limit_before_shuffle(spark, small_data, explain):
    assert re.search(
        "WindowGroupLimit.*Partial",
        explain(flat_reports.flat_top_municipalities(spark, small_data)),
    )


def test_small_dimensions_are_broadcast(spark, small_data, explain, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        explain(loading.fact_key_lookup(spark, small_data)).count("BroadcastHashJoin")
        == 4
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "plan",
    [
        loading.fact_key_lookup,
        star_reports.star_dashboard,
        surveillance.daily_moving_average,
    ],
)
def test_large_dimensions_are_not_broadcast_and_results_match_sql(
    spark, awkward_data, explain, plan
):
    result_df = plan(spark, awkward_data)
    assert "Broadcast" not in explain(result_df)
    assert_matches_sql(result_df, load_equivalent_sql(plan), awkward_data)


@pytest.mark.usefixtures("nothing_is_small")
def test_shuffled_lookup_uses_skew_join_for_hot_key(
    spark, small_data, explain, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    skewed_key_expr = "IF(id % 3 = 0, 'SERRA', STRING(id)) AS municipality"
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id)", skewed_key_expr
    )
    joined_df = lookup_surrogate_key(
        skewed_df, read_table(spark, small_data, LOCATION.name), LOCATION
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in explain(joined_df)


def test_codegen_over_all_fields_stays_below_huge_method_limit(
    spark, small_data, tmp_path, explain, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    extracts = Extracts(
        spark, write_extract(tmp_path / "a.csv", HEADER, *EDGE_CASES), FIELDS
    )
    for result_df in (
        clean_and_validate(read_records(spark, small_data)),
        clean_and_validate(extracts.records()),
        loading.fact_key_lookup(spark, small_data),
        quality.duplicate_notifications(spark, small_data),
        quality.check_text_widths(spark, small_data),
    ):
        method_sizes = map(
            int, re.findall(r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen"))
        )
        assert max(method_sizes) < HUGE_METHOD_LIMIT
