"""Test that the collision rate of fingerprint samples matches generalised Jaccard similarity."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from notifact.llm import fingerprints as sampling
from notifact.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from tests.llm.texts import make_documents_df, make_edge_case_rows

# Term weights for pairs of texts over the same terms. Unweighted Jaccard similarity is 1 for the first two pairs.
WEIGHTS = [
    ([1, 1, 1, 1], [4, 4, 4, 4]),
    ([30, 1, 2], [3, 20, 2]),
    ([5, 0, 1] * 40, [4, 2, 1] * 40),
    ([3, 0], [0, 3]),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    def make_text(trial: int, weights: list[int]) -> str:
        words = [
            f"t{trial}w{term}"
            for term, weight in enumerate(weights)
            for _ in range(weight)
        ]
        return " ".join(random.Random(trial).sample(words, len(words)))

    rows = [
        (case, trial, side, make_text(trial, weights))
        for case, pair in enumerate(WEIGHTS)
        for side, weights in enumerate(pair)
        for trial in range(150)
    ]
    texts_df = spark.createDataFrame(rows, "case int, trial int, side int, text string")
    pairs = compute_fingerprints(texts_df, ["case", "trial", "side"]).groupBy(
        "case", "trial"
    )
    pairs_df = pairs.agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    rates = dict(
        pairs_df.groupBy("case")
        .agg(avg(fingerprint_similarity(col("a"), col("b"))))
        .collect()
    )
    for case, pair in enumerate(WEIGHTS):
        assert rates[case] == pytest.approx(
            np.minimum(*pair).sum() / np.maximum(*pair).sum(), abs=0.02
        )


def test_fingerprints_edge_cases_and_equivalent_texts_without_python_udfs(spark):
    result_df = compute_fingerprints(
        make_documents_df(spark, [*make_edge_case_rows(), (100, "WORDS\ntwo")]),
        samples=16,
    )
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        {100, *dict(make_edge_case_rows())}
    )
    fingerprints = dict(rows)
    assert {len(value) for value in fingerprints.values()} == {128}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[4] == fingerprints[100]
    )
    assert len(set(fingerprints.values())) == len(fingerprints) - 3
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))


def test_lookup_table_matches_gamma_quantiles(spark):
    table = spark.range(1).withColumns(sampling._build_gamma_quantiles(spark)).first()
    x = np.array(table.gamma)
    np.testing.assert_allclose(
        1 - (1 + x) * np.exp(-x), (np.arange(len(x)) + 0.5) / len(x), rtol=1e-5
    )
    np.testing.assert_allclose(np.exp(table.log_gamma), x, rtol=1e-5)


def test_empty_input_returns_no_fingerprints(spark):
    assert compute_fingerprints(make_documents_df(spark, []), samples=2).collect() == []
