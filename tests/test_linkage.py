import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, xxhash64

from notifact import session
from notifact.linkage.cases import link_cases, compute_monthly_overcount
from notifact.linkage.spellings import build_reporting_names, cluster_spellings
from notifact.model import ANSWER_FIELDS, DEATH, FIELDS, LOCATION, NO, UNKNOWN, YES
from notifact.operators import joins
from notifact.operators.shuffles import packed_repartition
from notifact.sources.datasets import read_records
from tests.builders import make_df, record, records, collect_rows

TOWNS = [
    "PORTO ALTO",
    "VILA SERENA",
    "RIO MANSO",
    "ÁGUA FRIA",
    "BARRA NOVA",
    "MONTE AZUL",
    "LAGOA SECA",
]
NUM_PEOPLE = 6000

# Synthetic differences between a duplicate report and its original.
DUPLICATE_VARIANTS = {
    "exact copy": lambda original, day: {},
    "new outcome": lambda original, day: {"evolucao": DEATH},
    "typo in the town": lambda original, day: {
        "municipio": original["municipio"].lower()[:-1]
    },
    "other notation": lambda original, day: {
        "datanotificacao": f"{day:%Y-%m-%d}",
        "idadenadatanotificacao": original["idadenadatanotificacao"] + " anos",
        "sexo": original["sexo"].lower(),
    },
    "shifted date": lambda original, day: {
        "datanotificacao": f"{day + timedelta(days=1):%d/%m/%Y}"
    },
    "no date": lambda original, day: {"datanotificacao": None},
    "no town": lambda original, day: {"municipio": " "},
    "no age": lambda original, day: {"idadenadatanotificacao": None},
    "mistyped age": lambda original, day: {
        "idadenadatanotificacao": str(int(original["idadenadatanotificacao"]) + 13)
    },
    "one answer missing": lambda original, day: {"comorbidaderenal": None},
    "one answer changed": lambda original, day: {
        "comorbidadecardio": NO if original["comorbidadecardio"] == YES else YES
    },
    "no sex": lambda original, day: {"sexo": "I"},
    "no answers": lambda original, day: dict.fromkeys(ANSWER_FIELDS),
}


def make_random_record(
    rng: random.Random, record_id: int, received_at: datetime
) -> dict:
    return record(
        record_id,
        received_at.isoformat(),
        datanotificacao=f"{received_at:%d/%m/%Y}",
        municipio=rng.choice(TOWNS),
        idadenadatanotificacao=str(rng.randrange(90)),
        sexo=rng.choice("MF"),
        **{name: rng.choice([NO, NO, NO, YES]) for name in ANSWER_FIELDS},
    )


@pytest.fixture(scope="module")
def linked(spark):
    """Link synthetic records with injected duplicates; return each duplicate's variant by ID and the case rows."""
    rng = random.Random(11)
    rows, variant_by_id = [], {}
    for person_id in range(NUM_PEOPLE):
        day = datetime(2021, 1, 1) + timedelta(minutes=rng.randrange(365 * 24 * 60))
        original = make_random_record(rng, person_id, day)
        rows.append(original)
        if person_id < 30 * len(DUPLICATE_VARIANTS):
            variant = list(DUPLICATE_VARIANTS)[person_id % len(DUPLICATE_VARIANTS)]
            received_at = original["received_at"] + timedelta(minutes=rng.randrange(5))
            rows.append(
                original
                | {"record_id": NUM_PEOPLE + person_id, "received_at": received_at}
                | DUPLICATE_VARIANTS[variant](original, day)
            )
            variant_by_id[NUM_PEOPLE + person_id] = variant
    rows += [record(-n, **dict.fromkeys(FIELDS)) for n in (1, 2, 3)]
    return variant_by_id, collect_rows(link_cases(records(spark, *rows)))


@pytest.mark.parametrize("slip", DUPLICATE_VARIANTS)
def test_linkage_has_high_recall_for_each_duplicate_variant(linked, slip):
    variant_by_id, cases = linked
    case_ids = {record_id: case_id for record_id, case_id, *_ in cases}
    detected = [
        case_ids.get(record_id) == record_id - NUM_PEOPLE
        for record_id, variant in variant_by_id.items()
        if variant == slip
    ]
    assert sum(detected) >= 0.8 * len(detected)


def test_linkage_has_high_precision_and_skips_empty_records(linked):
    variant_by_id, cases = linked
    duplicate_ids = [
        record_id for record_id, _, _, is_duplicate in cases if is_duplicate
    ]
    assert sum(record_id in variant_by_id for record_id in duplicate_ids) >= 0.95 * len(
        duplicate_ids
    )
    assert all(record_id >= 0 and size >= 2 for record_id, _, size, _ in cases)


def test_common_attributes_link_only_within_seconds_and_duplicate_burst_is_one_case(
    spark,
):
    every_other_hour = [
        record(hour, f"2021-03-11 {hour:02d}:00:59") for hour in range(0, 24, 2)
    ]
    two_seconds_later = record(30, "2021-03-11 04:01:01")
    one_minute_later = record(31, "2021-03-11 06:01:59")
    burst = [record(record_id, "2021-03-12 12:00") for record_id in range(100, 600)]
    cases_df = link_cases(
        records(spark, *every_other_hour, two_seconds_later, one_minute_later, *burst)
    )
    assert set(collect_rows(cases_df, "case_id", "case_records")) == {
        (4, 2),
        (100, 500),
    }


def test_links_duplicates_despite_intervening_near_match_or_two_missing_attributes(
    spark,
):
    near_match = record(2, "2021-03-11 12:00:10", datanotificacao="01/01/2020")
    interleaved = [
        record(1),
        near_match,
        record(3, "2021-03-11 12:00:20", datanotificacao=None),
    ]
    sparse = [
        record(
            n, "2021-03-12", municipio="OTHER", sexo=None, idadenadatanotificacao=None
        )
        for n in (4, 5)
    ]
    case_ids = dict(
        collect_rows(
            link_cases(records(spark, *interleaved, *sparse)), "record_id", "case_id"
        )
    )
    assert (case_ids[3], case_ids[5]) == (1, 4)


def test_bulk_upload_from_one_municipality_yields_few_false_matches(spark):
    rng = random.Random(3)
    uploaded_at = datetime(2021, 6, 1, 12)
    regular_rows = [
        make_random_record(rng, n, datetime(2021, 1, 1) + timedelta(hours=2 * n))
        for n in range(4000)
    ]
    bulk_rows = [
        make_random_record(rng, n, uploaded_at) | {"municipio": "POVOADO"}
        for n in range(4000, 6000)
    ]
    assert len({tuple(map(row.get, FIELDS)) for row in bulk_rows}) < 0.9 * len(
        bulk_rows
    )
    overcount_df = compute_monthly_overcount(records(spark, *regular_rows, *bulk_rows))
    ((num_duplicates, num_undetermined),) = collect_rows(
        overcount_df.filter("year_month = '2021-06'"),
        "surplus_notifications",
        "unjudged",
    )
    assert num_duplicates <= 0.005 * len(bulk_rows) and num_undetermined >= 0.9 * len(
        bulk_rows
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_of_duplicates_missing_age_holds_across_scale_factors(
    spark, medium_data, size
):
    records_df = read_records(spark, str(Path(medium_data).with_name(size)))
    has_age = col("idadenadatanotificacao").rlike("^[0-9]{1,2}$")
    originals_df = records_df.filter(has_age).orderBy(xxhash64("record_id")).limit(200)
    overrides = {
        "record_id": -1 - col("record_id"),
        "received_at": expr("received_at + INTERVAL 2 SECONDS"),
        "idadenadatanotificacao": lit(None).cast("string"),
    }
    cases_df = link_cases(
        records_df.union(
            make_df(
                spark,
                collect_rows(originals_df.withColumns(overrides)),
                records_df.schema,
            )
        )
    )
    case_ids = dict(collect_rows(cases_df, "record_id", "case_id"))
    assert (
        sum(
            case_id == case_ids.get(-1 - record_id)
            for record_id, case_id in case_ids.items()
            if record_id < 0
        )
        >= 190
    )


def test_only_repeated_death_reports_count_as_duplicate_deaths(spark):
    same_case_rows = [record(1), record(2, evolucao=DEATH), record(3, evolucao=DEATH)]
    records_df = records(
        spark,
        *same_case_rows,
        record(4, "2021-03-30", evolucao=DEATH),
        record(5, **dict.fromkeys(FIELDS)),
    )
    assert collect_rows(compute_monthly_overcount(records_df)) == [
        ("2021-03", 4, 2, 3, 1, 0),
        ("N/A", 1, 0, 0, 0, 1),
    ]


def test_reporting_names_use_most_frequent_spelling_except_for_unknown_member(spark):
    records_df = records(
        spark, record(1, municipio="SERRAS"), record(2, municipio="DESCONHECIDA")
    )
    members_df = make_df(
        spark,
        [(-1, UNKNOWN), (1, " Serra"), (2, "TERRA"), (3, "IUNA"), (4, "VIANA")],
        LOCATION.schema,
    )
    names = collect_rows(build_reporting_names(records_df, members_df))
    assert names == [
        (-1, UNKNOWN),
        (1, "SERRAS"),
        (2, "SERRAS"),
        (3, "IUNA"),
        (4, "VIANA"),
    ]


def test_spellings_are_clustered_transitively_by_single_edits(spark):
    chain = ["B" * n + "A" * (12 - n) for n in range(13)]
    names = [
        *chain,
        chain[-1],
        "São José",
        " SAO JOSE\t",
        "SAO JOSEE",
        "SAO JOAO",
        "IUNA",
        None,
    ]
    clusters_df = cluster_spellings(
        records(spark, *(record(n, municipio=name) for n, name in enumerate(names)))
    )
    assert {
        spelling: tuple(cluster)
        for spelling, *cluster in collect_rows(clusters_df.drop("records"))
    } == {
        **dict.fromkeys(chain, (chain[-1], 13, 14)),
        **dict.fromkeys(["São José", "SAO JOSE", "SAO JOSEE"], ("SAO JOSE", 3, 3)),
        "SAO JOAO": ("SAO JOAO", 1, 1),
    }


def test_overcount_enables_shuffle_cleanup_and_does_not_require_broadcast(
    spark, writes, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    same_case_rows = [record(1), record(2), record(3, "2021-03-11 12:00:01", sexo=None)]
    overcount_df = compute_monthly_overcount(
        records(spark, *same_case_rows, record(4, **dict.fromkeys(FIELDS)))
    )
    assert collect_rows(overcount_df) == [
        ("2021-03", 3, 2, 0, 0, 0),
        ("N/A", 1, 0, 0, 0, 1),
    ]
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert {write.settings.get(cleanup_key) for write in writes} == {"true"}


def test_reports_are_shuffled_before_replication_per_blocking_pass(spark, writes):
    cases_df = link_cases(
        records(spark, record(1), record(2, "2021-03-11 12:00:01", municipio=None))
    )
    assert collect_rows(cases_df, "record_id", "case_id") == [(1, 1), (2, 1)]
    shuffles = [
        keys
        for write in writes
        for keys in re.findall(r"Exchange hashpartitioning(.*slice.*)", write.plan)
    ]
    assert len(shuffles) == 2 and not any("block" in keys for keys in shuffles)


def test_match_attributes_are_materialized_once_and_shuffled_sorted_and_packed(
    spark, monkeypatch, tmp_path, writes
):
    monkeypatch.setattr(session, "shared_folder", lambda spark: str(tmp_path))
    rng = random.Random(5)
    rows = [
        make_random_record(rng, n, datetime(2021, 1, 1) + timedelta(days=8 * n))
        for n in range(200)
    ]
    cases_df = link_cases(records(spark, *rows, rows[0] | {"record_id": 200}))
    assert collect_rows(cases_df, "record_id", "case_id") == [(0, 0), (200, 0)]
    file_metadata = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert (
        201
        <= sum(
            metadata.num_rows
            for metadata in file_metadata
            if "answers" in metadata.schema.names
        )
        < 220
    )
    pass_plans = [
        write.plan
        for write in writes
        if re.search("Exchange hashpartitioning.slice", write.plan)
    ]
    assert len(pass_plans) == 2 and all(
        re.search(r"AS low_bits.*Sort \[(day|place)", plan, re.DOTALL)
        for plan in pass_plans
    )


def test_packed_repartition_preserves_nulls_signs_and_extreme_values(spark):
    longs = [None, 0, -1, 2**40, 2**63 - 1, -(2**63)]
    ints = [None, 0, -1, 2**24, 2**31 - 1, -(2**31)]
    df = make_df(
        spark,
        [(key, a, b) for key in (None, 1) for a in longs for b in ints],
        "key int, a long, b int",
    )
    repartitioned_df = packed_repartition(df, ["key"], {"a": 40, "b": 24})
    assert repartitioned_df.dtypes == df.dtypes and collect_rows(
        repartitioned_df
    ) == collect_rows(df)
    with pytest.raises(ValueError, match="64 bits"):
        packed_repartition(df, ["key"], {"a": 40, "b": 25})
