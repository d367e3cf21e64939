"""Test the n-gram model against a reference Kneser-Ney recursion, and the quality filter on held-out text."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from notifact.llm import term_sums
from notifact.llm.kneser_ney import (
    VOCABULARY_SIZE,
    estimate_discounts,
    train_ngram_model,
)
from notifact.llm.plans import read_corpus_table, get_trusted_document_ids
from notifact.llm.quality import QualityRules, classify_quality, drop_low_quality
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, make_prose

SCHEMA = "doc_id long, text string, lang string"


def ngrams(text: str, order: int) -> list[tuple]:
    words = [
        (word, repeat_index)
        for word, run in groupby(text.encode().split())
        for repeat_index, _ in enumerate(run)
    ]
    tokens = [*["begin"] * (order - 1), *words, "end"]
    return [tuple(tokens[start : start + order]) for start in range(len(words) + 1)]


def build_reference_model(texts: list[str], order: int):
    counts = {order: Counter(ngram for text in texts for ngram in ngrams(text, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    counts_by_context = defaultdict(list)
    for ngram_counts in counts.values():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)
    counts_of_counts = {
        n: Counter(ngram_counts.values()) for n, ngram_counts in counts.items()
    }
    discounts = {
        n: [0, *estimate_discounts([freqs[count] for count in (1, 2, 3, 4)])]
        for n, freqs in counts_of_counts.items()
    }

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / VOCABULARY_SIZE
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        estimate_discounts([100, 50, 0, 0])
        == estimate_discounts([1, 1, 50, 1])
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_log_probabilities_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(term_sums, "MAX_BROADCAST_TERMS", 100)
    train_texts = [*(make_prose(seed, 20 * seed) for seed in range(25)), "one"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        train_texts[3],
        train_texts[3],
        make_prose(99, 300),
        make_prose(98, 30, "south"),
        "kra " * 50,
    ]
    model = train_ngram_model(
        make_documents_df(spark, list(enumerate(train_texts))), order
    )
    scores_df = model.score(
        make_documents_df(spark, list(enumerate(texts))).select("doc_id", "text")
    )
    probability = build_reference_model(train_texts, order)
    for row, text in zip(sorted(scores_df.collect()), texts, strict=True):
        assert row.n_tokens == len(ngrams(text, order))
        assert row.log_prob == pytest.approx(
            sum(math.log(probability(ngram)) for ngram in ngrams(text, order))
        )


def test_filter_drops_only_low_quality_and_empty_texts(spark):
    clean_rows = [
        (doc_id, make_prose(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 40)
    ]
    valid_edge_cases = [
        clean_rows[70],
        (None, make_prose(100, 100), "north"),
        (101, make_prose(101, 100), None),
        (102, make_prose(102, 40_000), "north"),
        (103, "ein Satz in einer Sprache ohne Beispiele", "other"),
    ]
    # Synthetic low-quality texts.
    low_quality = [
        None,
        "",
        " \n",
        make_prose(1, 100).upper(),
        "kra " * 100,
        make_prose(2, 100).replace(" ", " | "),
    ]
    input_df = make_documents_df(
        spark,
        [
            *clean_rows,
            *valid_edge_cases,
            *((200 + i, t, "north") for i, t in enumerate(low_quality)),
        ],
        SCHEMA,
    )
    filtered_df = drop_low_quality(
        input_df, input_df.filter("doc_id < 60 OR doc_id = 200")
    )
    assert filtered_df.columns == input_df.columns
    assert Counter(tuple(row)[:3] for row in filtered_df.collect()) == Counter(
        [*clean_rows, *valid_edge_cases]
    )


@pytest.mark.parametrize("rows", [[], [(1, "any words", "north"), (2, None, None)]])
def test_only_empty_texts_are_rejected_without_trusted_documents(spark, rows):
    classified_df = classify_quality(
        make_documents_df(spark, rows, SCHEMA), make_documents_df(spark, [])
    )
    assert sorted(classified_df.select("doc_id", "threshold", "keep").collect()) == [
        (i, None, bool(t)) for i, t, _ in rows
    ]


def test_accuracy_on_held_out_labelled_documents(spark, medium_data):
    trusted_ids_df = get_trusted_document_ids(spark, medium_data).filter(
        "doc_id % 2 = 0"
    )
    classified_df = classify_quality(
        read_corpus_table(spark, medium_data), trusted_ids_df, QualityRules()
    )
    labels_df = read_corpus_table(spark, medium_data, "labels")
    held_out_df = classified_df.join(trusted_ids_df, "doc_id", "left_anti").join(
        labels_df, "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, held_out_df.select("quality", "keep").collect())
    )
    assert confusion_matrix[1, True] >= 0.97 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.8 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )
