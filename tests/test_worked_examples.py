"""Test analyses and quality checks against hand-computed results, covering ties, nulls and zero denominators."""

from datetime import date

import pytest
from pyspark.sql.functions import array, explode, lit

from notifact.model import CORE_FIELDS, DEATH, FIELDS, LINE_SCHEMA, UNKNOWN, YES
from notifact.quality import deliveries, reconciliation
from notifact.quality import records as record_checks
from notifact.reports import flat
from notifact.reports.years import YearChoices
from notifact.surveillance import curves, mortality
from notifact.warehouse import marts
from tests.builders import HEADER, make_df, record, records, collect_rows, make_star


def make_numbered_records(spark, *overrides: dict):
    return records(
        spark,
        *(record(record_id, **fields) for record_id, fields in enumerate(overrides, 1)),
    )


def with_orphans(star, foreign_key: str):
    """Return the star with two extra copies of each fact: one with a null foreign key, one with an unmatched key."""
    orphans_df = star.facts.withColumn(
        foreign_key, explode(array(lit(None), lit(999).cast("long")))
    )
    return star.with_facts(star.facts.union(orphans_df))


def test_monthly_growth_compares_calendar_months_and_ranks_ties_equally(spark):
    star = make_star(
        spark,
        dict(municipality="A", cal_date=date(2020, 1, 5), notifications=4),
        dict(municipality="A", cal_date=date(2020, 12, 31), notifications=2),
        dict(municipality="A", cal_date=date(2021, 1, 1), notifications=3),
        dict(municipality="B", cal_date=date(2020, 12, 1), notifications=None),
        dict(municipality="B", cal_date=date(2021, 1, 9), notifications=3),
        dict(municipality="C", cal_date=date(2021, 1, 9)),
    )
    assert collect_rows(curves.monthly_growth(with_orphans(star, "location_key"))) == [
        ("2020-01", "A", 4, 0, 0, None, 1),
        ("2020-12", "A", 2, 0, 0, None, 1),
        ("2020-12", "B", 0, 0, 0, None, 2),
        ("2021-01", "A", 3, 2, 4, 0.5, 1),
        ("2021-01", "B", 3, 0, 0, None, 1),
        ("2021-01", "C", 1, 0, 0, None, 3),
    ]


def test_risk_ratios_count_only_confirmed_cases_with_exact_yes_no_values(spark):
    star = make_star(
        spark,
        dict(cardio=YES, diabetes=YES, is_death=1),
        dict(cardio=YES, notifications=5),
        dict(diabetes=YES, is_death=1),
        *[dict(lung=YES)] * 3,
        dict(cardio="SIM"),
        dict(cardio=YES, is_confirmed=0, is_death=1),
    )
    ratios = {
        label: tuple(metrics)
        for label, _, *metrics in collect_rows(mortality.risk_ratios(star))
    }
    assert ratios["Cardiovascular"] == (2, 1, 4, 1, 2.0)
    assert ratios["Diabetes"] == (2, 2, 5, 0, None)
    assert ratios["Pulmonar"] == (3, 0, 4, 2, 0.0)
    assert ratios["Renal"] == (0, 0, 7, 2, None)


def test_combinations_count_supersets_and_deaths_without_comorbidities(spark):
    deaths = [dict(cardio=YES, renal=YES), dict(cardio=YES), {}, dict(renal="SIM")]
    star = make_star(
        spark, *(death | {"is_death": 1} for death in deaths), dict(lung=YES)
    )
    assert collect_rows(
        mortality.comorbidity_combinations(with_orphans(star, "comorbidity_key"))
    ) == [
        ("Cardiovascular", 1, 2, 0.5, 1.0),
        ("Cardiovascular+Renal", 2, 1, 0.25, 2.0),
        ("Renal", 1, 1, 0.25, 1.0),
    ]


def test_expected_deaths_are_adjusted_for_case_mix(spark):
    star = make_star(
        spark,
        dict(municipality="A", age_band="80+", is_death=1),
        dict(municipality="A"),
        *[dict(municipality="B", age_band="80+")] * 3,
        dict(municipality="C"),
        dict(municipality="C", is_confirmed=0, is_death=1),
    )
    assert collect_rows(mortality.standardized_death_ratios(star)) == [
        ("A", 2, 1, 0.5, 0.25, 4.0),
        ("B", 3, 0, 0.0, 0.75, 0.0),
        ("C", 1, 0, 0.0, 0.0, None),
    ]


def test_cube_distinguishes_municipality_named_todos_from_grand_total(spark):
    star = make_star(
        spark,
        dict(municipality="Todos", notifications=None, is_death=1),
        dict(sex="M", notifications=3),
    )
    cells = collect_rows(marts.cube(with_orphans(star, "profile_key")))
    assert len(cells) == 12 * 2 + 4
    assert [cell for cell in cells if cell[0] in (11, 15)] == [
        (11, "Todos", "SERRA", "Todos", "Todos", 3, 1, 0),
        (11, "Todos", "Todos", "Todos", "Todos", 0, 1, 1),
        (15, "Todos", "Todos", "Todos", "Todos", 3, 2, 1),
    ]


def test_duplicate_files_require_identical_lines_in_same_order(spark):
    core_header = ";".join(CORE_FIELDS)
    ragged_lines = [
        " ",
        core_header,
        '1;"a;b";3;4;5;6',
        "1;2",
        "",
        "1;2;3;4;5;6;7",
        "\t",
    ]
    files = {
        "b": ragged_lines,
        "a": ragged_lines,
        "c": [*ragged_lines[:2], *ragged_lines[:1:-1]],
        "full": [HEADER],
        "blank": [""],
    }
    lines = [
        (name, line.encode()) for name, content in files.items() for line in content
    ]
    file_checks_df = deliveries.check_files(
        make_df(spark, [(n, *line) for n, line in enumerate(lines)], LINE_SCHEMA)
    )
    expected_findings = (4, 2, 2, 1, ",".join(FIELDS[6:]), "flat")
    assert collect_rows(file_checks_df) == [
        ("a", *expected_findings, None),
        ("b", *expected_findings, "a"),
        ("blank", 0, 1, 0, 0, ",".join(FIELDS), "none", None),
        ("c", *expected_findings, None),
        ("full", 0, 0, 0, 0, "", "warehouse", None),
    ]


def test_field_profile_breaks_ties_by_code_point_and_handles_all_null_columns(spark):
    values = ["m", "m", "M", "M", "\xa0😀😀", " ", "", None]
    profile_df = record_checks.profile_fields(
        make_numbered_records(
            spark, *(dict(sexo=value, evolucao=None) for value in values)
        )
    )
    assert collect_rows(profile_df.filter("field_name IN ('evolucao', 'sexo')")) == [
        ("evolucao", 8, 0, 0, 0, None, None, 0),
        ("sexo", 1, 2, 1, 5, 3, "M", 2),
    ]


def test_duplicate_detection_matches_null_with_unknown_but_not_blank(spark):
    municipalities = [
        dict(municipio=name) for name in (None, UNKNOWN, " ", "serra", "SERRA")
    ]
    deaths = [dict(evolucao=outcome) for outcome in (DEATH, f"{DEATH}\t", DEATH)]
    records_df = make_numbered_records(
        spark, *municipalities, *deaths, dict(datanotificacao="10/3/2021")
    )
    assert collect_rows(record_checks.find_exact_duplicates(records_df)) == [
        (1, 2, 2, 0),
        (6, 8, 3, 2),
    ]


def test_reconciliation_flags_mismatches_for_whitespace_iso_dates_and_early_years(
    spark,
):
    records_df = make_numbered_records(
        spark,
        dict(evolucao=DEATH),
        dict(datanotificacao="1/4/2021", classificacao=" Confirmados"),
        dict(datanotificacao="2021-05-01"),
        dict(datanotificacao=" 1/6/2021"),
        dict(datanotificacao="31/12/2019"),
    )
    assert collect_rows(reconciliation.reconcile_paths(records_df)) == [
        ("2019-12", 1, 0, 1, 0, 0, 0, False),
        ("2021-03", 1, 1, 1, 1, 1, 1, True),
        ("2021-04", 1, 1, 0, 1, 0, 0, False),
        ("2021-05", 1, 0, 1, 0, 0, 0, False),
        ("2021-06", 0, 1, 0, 1, 0, 0, False),
        ("undated", 1, 2, 1, 2, 0, 0, False),
    ]


def test_reload_preview_counts_rows_and_reports_all_change_types(spark):
    star = make_star(
        spark,
        dict(notifications=5),
        dict(municipality="GONE"),
        dict(municipality="MORE"),
    )
    repeated_fields = dict(municipio="MORE")
    incoming_df = make_numbered_records(
        spark,
        dict(municipio=" SERRA"),
        repeated_fields,
        repeated_fields,
        dict(municipio=None, datanotificacao="1/1/2027"),
    )
    assert collect_rows(
        reconciliation.preview_reload(with_orphans(star, "date_key"), incoming_df)
    ) == [
        ("2021-03", "GONE", 1, 0, "removed"),
        ("2021-03", "MORE", 1, 2, "changed"),
        ("2021-03", "SERRA", 1, 1, "same"),
        ("N/A", UNKNOWN, 0, 1, "added"),
    ]


def test_fractional_age_loses_sex_value_unless_matching_profile_exists(spark):
    age_sex_pairs = [
        ("45.7", "M"),
        ("45.7", "M"),
        ("-3", "F"),
        ("old", "F"),
        ("1e1", None),
    ]
    records_df = make_numbered_records(
        spark,
        *(dict(idadenadatanotificacao=age, sexo=sex) for age, sex in age_sex_pairs),
    )
    assert collect_rows(record_checks.lenient_profile_loss(records_df)) == [
        ("0-9", "F", True, 0, 0),
        ("10-19", UNKNOWN, True, 0, 0),
        ("40-49", "M", True, 0, 0),
        (UNKNOWN, UNKNOWN, True, 1, 0),
        (UNKNOWN, "F", True, 2, 0),
        (UNKNOWN, "M", False, 2, 2),
    ]


def test_flat_deaths_keep_raw_sex_values_and_map_unparseable_ages_to_youngest_band(
    spark,
):
    age_sex_pairs = [
        ("119.9", "f "),
        ("120", "F"),
        ("-1", "F"),
        ("old", "M"),
        (None, "M"),
        ("40", None),
    ]
    deaths = [
        dict(idadenadatanotificacao=age, sexo=sex, evolucao=DEATH)
        for age, sex in age_sex_pairs
    ]
    records_df = make_numbered_records(
        spark,
        *deaths,
        dict(evolucao=DEATH, datanotificacao="2018-01-31"),
        dict(evolucao=f" {DEATH}"),
    )
    assert collect_rows(
        flat.deaths_by_age_sex(records_df, YearChoices.of(None, 2018, 2030))
    ) == [
        ("2018", "40-49", "F", 1),
        ("Todos", "0-9", "M", 2),
        ("Todos", "40-49", "F", 1),
        ("Todos", "80+", "f ", 1),
    ]
