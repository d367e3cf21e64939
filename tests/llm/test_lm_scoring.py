"""Test lattice scores against a sum over all segmentations, and baseline scores against unigram counts."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from notifact.llm import term_sums
from notifact.llm.lattice import Lattice, PieceModel
from notifact.llm.lm_scoring import score_documents
from notifact.llm.vocabularies import get_vocabulary_path
from tests.llm.texts import make_documents_df, make_edge_case_rows, make_prose


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_sentencepiece(get_vocabulary_path("piece_bpe_32k.model"))


def segmentations(word_bytes: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word_bytes:
        return [[]]
    prefix_ids = [
        piece_id
        for piece_id, piece in enumerate(pieces)
        if word_bytes.startswith(piece)
    ]
    return [
        [first, *rest]
        for first in prefix_ids
        for rest in segmentations(word_bytes[len(pieces[first]) :], pieces)
    ]


@pytest.mark.parametrize("section_bytes", [1, 4, 1000])
def test_lattice_matches_exhaustive_segmentation(monkeypatch, section_bytes):
    monkeypatch.setattr("notifact.llm.lattice._SECTION_BYTES", section_bytes)
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"bab", b" abab"]
    words = ["abab", "b", "aababb"]
    counts = [3, 1, 2]
    small_model = PieceModel(pieces, np.arange(1.0, 9.0))
    log_likelihoods, expected_counts = [], np.zeros(8)
    for word, count in zip(words, counts):
        paths = segmentations(f" {word}".encode(), pieces)
        probs = [math.exp(small_model.log_probs[path].sum()) for path in paths]
        log_likelihoods.append(math.log(sum(probs)))
        expected_counts += (
            sum(
                np.bincount(path, minlength=8) * prob
                for path, prob in zip(paths, probs)
            )
            * count
            / sum(probs)
        )
    lattice = Lattice(small_model, pa.array(words))
    assert lattice.log_likelihoods() == pytest.approx(log_likelihoods)
    assert lattice.expected_uses(np.array(counts)) == pytest.approx(expected_counts)


def test_lattice_and_baseline_scores_match_reference_on_edge_cases(
    spark, monkeypatch, model
):
    monkeypatch.setattr(term_sums, "MAX_BROADCAST_TERMS", 50)
    log_probs = dict(zip(model.spellings, model.log_probs))

    @cache
    def marginal_log_prob(word: bytes) -> float:
        word_bytes, forward = b" " + word, [0.0]
        for end in range(1, len(word_bytes) + 1):
            starts = [
                start
                for start in range(max(end - 50, 0), end)
                if word_bytes[start:end] in log_probs
            ]
            forward.append(
                np.logaddexp.reduce(
                    [forward[s] + log_probs[word_bytes[s:end]] for s in starts]
                )
            )
        return forward[-1]

    rows = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in make_edge_case_rows()
    ]
    train_counts = Counter(
        token
        for doc_id, tokens in rows
        if doc_id is None or doc_id % 3
        for token in tokens
    )
    scored_rows = score_documents(
        make_documents_df(spark, make_edge_case_rows()),
        model,
        col("doc_id") % 3 == 0,
        calibrations=0,
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    denominator = train_counts.total() + len(train_counts) + 1
    for row in scored_rows:
        tokens = dict(rows)[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), train_counts.total())
        assert row.n_known == sum(token in train_counts for token in tokens)
        assert row.base_score == pytest.approx(
            sum(math.log10((train_counts[token] + 1) / denominator) for token in tokens)
        )
        assert row.score == pytest.approx(
            (sum(map(marginal_log_prob, tokens[:-1])) + model.end_log_prob)
            / math.log(10)
        )


def test_calibration_improves_held_out_score_without_leakage(spark, model):
    def held_out_score(rows, calibrations):
        scores_df = score_documents(
            make_documents_df(spark, rows), model, col("doc_id") >= 10, calibrations
        )
        return scores_df.filter("doc_id = 10").first().score

    rows = [(doc_id, make_prose(doc_id, 3000)) for doc_id in range(11)]
    calibrated_score = held_out_score(rows, 1)
    assert held_out_score(rows, 0) < calibrated_score < 0
    assert held_out_score(
        [*rows, (11, make_prose(11, 9000, "south"))], 1
    ) == pytest.approx(calibrated_score)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "a b")], [(1, True, 3, 0, 0, 0.0)])]
)
def test_handles_empty_training_set(spark, model, rows, expected):
    assert (
        score_documents(make_documents_df(spark, rows), model, lit(True))
        .drop("score")
        .collect()
        == expected
    )
