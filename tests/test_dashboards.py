"""Test both dashboards on fourteen edge cases against hand-computed expected results."""

import pytest

from notifact.model import AGE_BANDS, ANSWER_FIELDS
from notifact.reports import flat
from notifact.sources.extracts import Extracts
from notifact.sources.table import save
from notifact.warehouse.load import load_extracts
from tests.builders import (
    EDGE_CASES,
    HEADER,
    collect_rows,
    collect_values,
    write_extract,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("edge cases") / "extract.csv", HEADER, *EDGE_CASES
    )


@pytest.fixture(scope="module", params=["raw records", "stored flat table"])
def table(spark, folder, request, tmp_path_factory):
    records_df = Extracts(spark, folder).records()
    if request.param == "raw records":
        return records_df
    return save(
        flat.build_flat_table(records_df), tmp_path_factory.mktemp("flat")
    ).read()


@pytest.fixture(scope="module")
def warehouse(spark, folder, tmp_path_factory):
    return load_extracts(spark, folder, tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def star(warehouse):
    return warehouse.star()


def get_chart_points(dashboard, chart):
    points = dashboard.chart_series().collect()
    return [
        (point.label, point.total)
        for point in points
        if (point.year_choice, point.chart) == ("Todos", chart)
    ]


def get_nonzero_cells(pyramid_df):
    rows = collect_rows(
        pyramid_df, "band_order", "age_band", "male", "female", "male_signed"
    )
    assert [row[:2] for row in rows] == list(enumerate(AGE_BANDS, 1))
    assert all(male_signed == -male for *_, male, _, male_signed in rows)
    return {band: (male, female) for _, band, male, female, _ in rows if male or female}


def test_flat_ranking_does_not_normalize_municipality_names(table):
    expected = [("FUNDÃO", 1), (" SERRA ", 1), ("  ", 1), ("SERRA", 3), ("VITORIA", 6)]
    assert get_chart_points(flat.build_dashboard(table), "municipality") == expected


def test_comorbidity_columns_are_optional_in_flat_reports(table):
    assert collect_values(
        flat.top_comorbidities(table.drop(*ANSWER_FIELDS[:4])), "comorbidity"
    ) == ["Renal", "Tabagismo"]
    assert "comorbidity" not in collect_values(
        flat.build_dashboard(table.drop(*ANSWER_FIELDS)).entries(), "panel"
    )
    with pytest.raises(ValueError, match="sexo"):
        flat.build_flat_table(table.drop("sexo"))


def test_max_records_limits_dashboard_to_first_records(spark, folder):
    headline_df = flat.build_dashboard_from_files(
        spark, folder, max_records=3
    ).headline.filter("year_choice = 'Todos'")
    assert collect_rows(headline_df, "confirmed", "deaths", "notifications") == [
        (3, 2, 3)
    ]


def test_sql_binds_year_parameter_and_rejects_strings(star):
    query = "SELECT count(*) FROM fact_notification WHERE :year IS NULL OR fact_year = :year"
    assert [star.sql(query, year).first()[0] for year in (None, 2021)] == [14, 6]
    with pytest.raises(TypeError):
        star.sql(query, "2021 OR true")
