"""Test that sequence packing preserves every token ID, respects the sequence length and limits padding."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from notifact.llm.packing import (
    PackingConfig,
    Piece,
    pack_best_fit,
    repack_open_windows,
    pack_documents,
    explode_pieces,
)
from notifact.llm.vocabularies import get_vocabulary_path
from tests.llm.texts import make_documents_df, make_edge_case_rows


@pytest.fixture
def tokenizer_path() -> str:
    return get_vocabulary_path("byte_bpe_50k.json")


def pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, np.arange(length, dtype=np.uint32))
        for doc_id, length in enumerate(lengths)
    ]


def summarize_windows(windows) -> list[tuple[list[int], bool]]:
    return [
        ([len(piece.ids) for piece in window.pieces], window.is_open)
        for window in windows
    ]


def test_best_fit_selects_tightest_window_and_evicts_fullest_when_none_fits():
    config = PackingConfig(length=10, open_windows=2, max_padding=10)
    assert summarize_windows(pack_best_fit(pieces(5, 7, 2, 6, 4), config)) == [
        ([7, 2], False),
        ([6, 4], False),
        ([5], True),
    ]


def test_window_exceeding_max_padding_is_filled_before_eviction():
    config = PackingConfig(length=10, open_windows=1, max_padding=1)
    assert summarize_windows(pack_best_fit(pieces(6, 6), config)) == [
        ([6, 4], False),
        ([2], True),
    ]


@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 5), st.integers(0, 4))
def test_each_token_is_packed_once_and_at_most_one_window_exceeds_max_padding(
    lengths, open_windows, max_padding
):
    config = PackingConfig(16, open_windows, max_padding)
    first_pass = list(pack_best_fit(pieces(*lengths), config))
    assert sum(window.is_open for window in first_pass) <= open_windows
    open_pieces = [
        piece for window in first_pass if window.is_open for piece in window.pieces
    ]
    windows = [window for window in first_pass if not window.is_open] + list(
        repack_open_windows(open_pieces, config)
    )
    packed = [
        (p.doc_id, *entry)
        for window in windows
        for p in window.pieces
        for entry in enumerate(p.ids, p.start)
    ]
    assert sorted(packed) == [
        (doc_id, i, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]
    assert all(window.room >= 0 for window in windows)
    assert sum(window.room > max_padding for window in windows) <= 1


def test_packed_sequences_match_tokenizer_output(spark, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    config = PackingConfig(length=100, open_windows=3, max_padding=2, pad_id=7)
    packed_df = pack_documents(
        make_documents_df(spark, make_edge_case_rows()), tokenizer_path, config
    )
    expected = Counter()
    for doc_id, text in make_edge_case_rows():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), position, token_id)
            for position, token_id in enumerate(ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in explode_pieces(packed_df).collect()
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )

    sequences = packed_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 98 for sequence in sequences) <= 1
    for sequence in sequences:
        offsets = np.cumsum([0, *(piece.length for piece in sequence.pieces)]).tolist()
        assert [
            *(piece.offset for piece in sequence.pieces),
            sequence.n_tokens,
        ] == offsets
        assert set(np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :]) <= {7}


@pytest.mark.parametrize(
    ("empty_documents", "stored_ids"), [(0, []), (3, [1024]), (4, [4])]
)
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_path, empty_documents, stored_ids
):
    packed_df = pack_documents(
        make_documents_df(spark, [(doc_id, None) for doc_id in range(empty_documents)]),
        tokenizer_path,
    )
    assert [len(sequence.ids) // 4 for sequence in packed_df.collect()] == stored_ids
