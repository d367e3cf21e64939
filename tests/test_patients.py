"""Test record linkage by patient name. All personal data is synthetic."""

import pytest

from notifact.linkage import patients
from notifact.linkage.patients import link_named_reports
from notifact.model import NAMED_REPORT_SCHEMA
from notifact.plans.linkage import named_case_linkage
from tests.builders import make_df, record, collect_rows, utc, collect_values

SAME_CASE_VARIANTS = {
    "case, accents and padding": dict(
        patient_name=" Joãozinho Conceicao {family}\xa0"
    ),
    "typo in the given name": dict(
        patient_name="JOÃOZIHNO CONCEIÇÃO {family}", mother_name=None
    ),
    "typos in both family names": dict(patient_name="JOÃOZINHO CONSEIÇÃO {family}X"),
    "dropped family name": dict(
        patient_name="JOÃOZINHO {family}", mother_name="Desconhecido"
    ),
    "stray space": dict(patient_name="JOÃO ZINHO CONCEIÇÃO {family}"),
    "birth date written otherwise": dict(birth_date="4/3/81", municipio=None),
    "wrong birth date": dict(birth_date="03/04/1987", idadenadatanotificacao="34"),
    "no birth date or mother": dict(birth_date=None, mother_name=" "),
    "weeks later": dict(received_at=utc("2021-05-10")),
}
DIFFERENT_CASE_VARIANTS = {
    "twin": dict(patient_name="PEDRO CONCEIÇÃO {family}"),
    "namesake": dict(
        mother_name="RITA LIMA ROCHA",
        birth_date="09/09/1950",
        idadenadatanotificacao="70",
    ),
    "ill again": dict(received_at=utc("2021-05-11")),
    "no name": dict(patient_name="desconhecido"),
}


@pytest.fixture(scope="module")
def is_linked(spark) -> dict[str, bool]:
    """Map each variant to whether it links to its original report, using a distinct family name per variant."""
    variants = SAME_CASE_VARIANTS | DIFFERENT_CASE_VARIANTS
    rows = []
    for index, overrides in enumerate(variants.values()):
        family_name, mother_given_name = (
            chr(ord("A") + index) * length for length in (6, 4)
        )
        original = record(0) | dict(
            patient_name="JOÃOZINHO CONCEIÇÃO {family}",
            mother_name=f"{mother_given_name} SOUZA",
            birth_date="03/04/1981",
        )
        for report_id, row in enumerate([original, original | overrides], 2 * index):
            # The pairs share most attributes, so put each in its own year to prevent cross-matches.
            received_at = row["received_at"].replace(year=2021 + index)
            name = row["patient_name"].format(family=family_name)
            rows.append(
                row
                | dict(report_id=report_id, patient_name=name, received_at=received_at)
            )
    case_ids = dict(
        collect_rows(
            link_named_reports(make_df(spark, rows, NAMED_REPORT_SCHEMA)),
            "report_id",
            "case_id",
        )
    )
    return {
        variant: case_ids[2 * index + 1] == 2 * index
        for index, variant in enumerate(variants)
    }


@pytest.mark.parametrize("kind", SAME_CASE_VARIANTS | DIFFERENT_CASE_VARIANTS)
def test_links_only_reports_of_same_case(is_linked, kind):
    assert is_linked[kind] == (kind in SAME_CASE_VARIANTS)


def test_sample_duplicate_rate_is_about_fifteen_percent(spark, medium_data):
    duplicate_flags = collect_values(
        named_case_linkage(spark, medium_data), "is_surplus"
    )
    assert sum(duplicate_flags) / len(duplicate_flags) == pytest.approx(0.15, abs=0.02)


@pytest.mark.parametrize("crowd", [10_000, 3])
def test_only_hot_keys_need_extra_shuffles_and_links_are_unchanged(
    spark, writes, monkeypatch, crowd
):
    monkeypatch.setattr(patients, "CROWD", crowd, raising=False)
    days = ["2021-03-01", "2021-03-01", "2021-04-30", "2021-06-30", "2021-06-30"]
    visits = [
        *(("ANA LIMA", day) for day in days),
        *(("RUI ROCHA", day) for day in days[:2]),
    ]
    rows = [
        record(
            0,
            day,
            report_id=report_id,
            patient_name=name,
            mother_name=None,
            birth_date="03/04/1981",
        )
        for report_id, (name, day) in enumerate(visits)
    ]
    cases_df = link_named_reports(make_df(spark, rows, NAMED_REPORT_SCHEMA))
    assert collect_rows(cases_df, "report_id", "case_id") == list(
        enumerate([0, 0, 0, 3, 3, 5, 5])
    )
    num_shuffles = sum(
        write.plan.count("Exchange hashpartitioning(key") for write in writes
    )
    assert (num_shuffles == 1) == (crowd > len(rows))
