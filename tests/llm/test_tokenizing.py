"""Test token counts, byte-level BPE and the word cache against reference tokenizers run on whole texts."""

import base64
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from notifact.llm import byte_bpe, term_sums, vocabularies
from notifact.llm.token_counts import count_tokens
from notifact.llm.vocabularies import TextEncoder, get_vocabulary_path
from tests.llm.texts import CONFLICTING_COLUMNS, make_documents_df, make_edge_case_rows

TRICKY_TEXT = st.text(" \n\t\r 　\x1c\x85'sdaé1.😀", max_size=40)


@pytest.fixture(scope="module")
def ranks() -> str:
    return get_vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole_text_encoding(ranks) -> tiktoken.Encoding:
    pairs = map(bytes.split, Path(ranks).read_bytes().splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=merges,
        special_tokens={},
    )


@pytest.mark.parametrize(
    ("file", "broadcast_terms"), [("word_bpe_49k.json", 50), ("byte_bpe_50k.json", 0)]
)
def test_token_counts_match_reference_tokenizer(
    spark, monkeypatch, file, broadcast_terms
):
    monkeypatch.setattr(term_sums, "MAX_BROADCAST_TERMS", broadcast_terms)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(file))
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows()), get_vocabulary_path(file)
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_count_tokens_handles_empty_input_and_empty_texts(spark, rows):
    counts_df = count_tokens(
        make_documents_df(spark, rows), get_vocabulary_path("word_bpe_49k.json")
    )
    assert sorted(counts_df.collect()) == [(doc_id, 0, 0) for doc_id, _ in rows]


def test_rejects_tokenizer_that_merges_across_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    tokenizer.pre_tokenizer = None
    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="white space"):
        count_tokens(make_documents_df(spark, []), str(tmp_path / "unsplit.json"))


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, whole_text_encoding):
    rows = [*make_edge_case_rows(), (100, "漢字、" * 30_000), (101, " " * 70_000 + "x")]
    result_df = byte_bpe.decode_ids(
        byte_bpe.encode_texts(make_documents_df(spark, rows), ranks), ranks
    )
    assert set(result_df.columns) == {"doc_id", "text", "decoded", *CONFLICTING_COLUMNS}
    result_rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)
    for row in result_rows:
        assert np.frombuffer(
            row.ids, "<u4"
        ).tolist() == whole_text_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_encode_and_decode_handle_empty_input(spark, ranks):
    assert (
        byte_bpe.decode_ids(
            byte_bpe.encode_texts(make_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )


def test_chunked_encoding_matches_whole_text_encoding(
    monkeypatch, ranks, whole_text_encoding
):
    monkeypatch.setattr(byte_bpe, "SECTION_CHARS", 3)
    codec = byte_bpe.ByteBpe(ranks)

    @settings(deadline=None, max_examples=500)
    @given(TRICKY_TEXT)
    def assert_ids_match(text):
        assert np.frombuffer(
            codec.encode(text), "<u4"
        ).tolist() == whole_text_encoding.encode_ordinary(text)

    assert_ids_match()


def test_long_whitespace_run_round_trips(ranks):
    codec = byte_bpe.ByteBpe(ranks)
    text = " " * 2_000_000 + "end"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_decode_allows_partial_utf8_character(ranks):
    codec = byte_bpe.ByteBpe(ranks)
    first_token = codec.decode(codec.encode("😀")[:4])
    assert "😀".encode().startswith(first_token) and 0 < len(first_token) < 4


def test_cached_encoding_matches_tokenizer_even_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(vocabularies, "_MAX_REMEMBERED_WORDS", 200)
    path = get_vocabulary_path("byte_bpe_50k.json")
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
    def assert_ids_match(texts):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
            tokenizer.encode(t).ids for t in texts
        ]

    assert_ids_match()
