"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from notifact.llm import jaccard_join
from notifact.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from notifact.llm.shingles import iter_shingle_sets
from notifact.llm.tiles import (
    fold_bitmaps,
    overlap_upper_bounds,
    count_overlaps,
    build_bitmap_signature,
)
from tests.llm.texts import make_documents_df, make_edge_case_rows, make_prose


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def make_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    return fold_bitmaps(
        [
            build_bitmap_signature(shingle_set, Fraction(4, 5))
            for shingle_set in shingle_sets
        ]
    )


def brute_force_jaccard_join(rows, width: int, percent: int) -> list[tuple]:
    rows = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))

    adjacency = [
        [j for j, (_, b) in enumerate(rows) if j != i and is_similar(a, b)]
        for i, (_, a) in enumerate(rows)
    ]
    labels, prev_labels = [doc_id for doc_id, _ in rows], None
    while labels != prev_labels:
        labels, prev_labels = [
            min(labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ], labels
    return sorted(
        (doc_id, len(a), label, len(neighbors))
        for (doc_id, a), label, neighbors in zip(rows, labels, adjacency)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def make_corpus() -> list[tuple]:
    """Build edge cases, clustered and chained near duplicates, exact duplicates, shared text and threshold ties."""
    rng = random.Random(1)
    base_words = make_prose(50, 150).split()
    chain_words = make_prose(51, 400).split()
    cluster = [
        " ".join(word for word in base_words if rng.random() > 0.012) for _ in range(70)
    ]
    chain = [" ".join(chain_words[: int(60 * 1.07**step)]) for step in range(25)]
    shared_prefix = [
        f"{make_prose(52, 80)} {make_prose(seed, seed % 12, 'south')}"
        for seed in range(40)
    ]
    threshold_ties = [
        " ".join(f"w{i}" for i in range(count)) for count in (11, 12, 20, 24, 25, 32)
    ]
    texts = [
        *cluster,
        *chain,
        *shared_prefix,
        *threshold_ties,
        *[cluster[0].upper()] * 5,
        "ONE",
        "two  WORDS",
        "",
        None,
    ]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts, 100)]


@pytest.mark.parametrize(("width", "percent", "block_sets"), [(3, 90, 8), (5, 80, 512)])
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, block_sets
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    result_df = find_similar_documents(
        make_documents_df(spark, make_corpus()), width, percent / 100
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_join(
        make_corpus(), width, percent
    )


def test_deduplication_keeps_one_document_per_component_and_preserves_schema(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    input_df = make_documents_df(spark, make_corpus())
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.schema == input_df.schema
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {row[2] for row in brute_force_jaccard_join(make_corpus(), 5, 80)}
    )


def test_near_duplicate_cluster_is_connected_with_linear_work(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    original_screen = jaccard_join._screen
    tile_row_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "_screen",
        lambda *args: tile_row_counts.append(args[0].count()) or original_screen(*args),
    )
    cluster = [
        (doc_id, f"{make_prose(7, 200)} edition{doc_id}") for doc_id in range(1000)
    ]
    result_df = find_similar_documents(
        make_documents_df(spark, cluster), count_links=False
    )
    assert Counter(row.component_id for row in result_df.collect()) == {0: len(cluster)}
    assert sum(tile_row_counts) < 3 * len(cluster)


def test_tight_cluster_links_are_counted_without_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    original_screen = jaccard_join._screen
    tile_row_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "_screen",
        lambda *args: tile_row_counts.append(args[0].count()) or original_screen(*args),
    )
    cluster = [
        (doc_id, mutate_text(make_prose(7, 300), 1, doc_id)) for doc_id in range(1000)
    ]
    result_df = find_similar_documents(
        make_documents_df(spark, [*cluster, *[cluster[5]] * 500])
    )
    assert Counter((row.component_id, row.n_links) for row in result_df.collect()) == {
        (0, 1499): 1500
    }
    assert tile_row_counts == [0]


@pytest.mark.parametrize(("width", "percent"), [(1, 90), (5, 80)])
def test_tight_and_loose_clusters_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    base_text = " ".join(f"w{position}" for position in range(190))
    base_texts = [base_text, mutate_text(base_text, 3, -1), make_prose(9, 120)]
    texts = [mutate_text(base_texts[seed % 3], seed % 8, seed) for seed in range(360)]
    rows = list(enumerate([*texts, *texts[:40]]))
    result_df = find_similar_documents(
        make_documents_df(spark, rows), width, percent / 100
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_join(rows, width, percent)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_input_and_blank_texts_produce_no_links(spark, rows):
    assert sorted(find_similar_documents(make_documents_df(spark, rows)).collect()) == [
        (i, 0, i, 0) for i, _ in rows
    ]


@given(
    st.lists(st.text("aAbé \n\x00", max_size=40), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashed_shingle_overlaps_match_reference_and_respect_bitmap_bounds(
    texts, width
):
    hashed = list(iter_shingle_sets(pa.array(texts), width))
    reference = [shingles(text, width) for text in texts]
    sizes = np.array([len(shingle_set) for shingle_set in hashed])
    overlaps = [len(reference[0] & other) for other in reference]
    assert sizes.tolist() == [len(shingle_set) for shingle_set in reference]
    if reference[0]:
        bitmaps = make_bitmaps(hashed)
        assert count_overlaps(hashed[0], hashed).tolist() == overlaps
        assert (
            overlap_upper_bounds(bitmaps[0], bitmaps, sizes[0], sizes) >= overlaps
        ).all()


def test_bitmaps_prune_unrelated_sets_of_equal_size():
    shingle_sets = list(
        iter_shingle_sets(pa.array([make_prose(seed, 2004) for seed in range(20)]), 5)
    )
    bitmaps = make_bitmaps(shingle_sets)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    assert (
        overlap_upper_bounds(bitmaps[0], bitmaps[1:], sizes[0], sizes[1:])
        < 0.85 * sizes[0]
    ).all()
