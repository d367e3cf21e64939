"""Test that memory use and broadcast size stay bounded for scripts without spaces, where a document is one word."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from notifact.llm import term_sums, vocabularies
from notifact.llm.lattice import Lattice, PieceModel
from notifact.llm.token_counts import count_tokens
from notifact.llm.vocabularies import TextEncoder, get_vocabulary_path
from notifact.llm.words import hash_words
from tests.llm.texts import make_documents_df


def make_unspaced_text(seed: int, length: int) -> str:
    """Generate synthetic text from random CJK ideographs."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5200), k=length))
    )


def test_long_words_hash_consistently_without_collisions():
    long_word = make_unspaced_text(1, 1_000_000)
    words = [
        long_word,
        f"{long_word}a",
        f"{long_word}b",
        *("x" * length for length in range(250, 265)),
    ]
    result = hash_words(pa.array([" ".join(words), "", "\n".join(reversed(words))]))
    hashes = result.hashes.tolist()
    assert hashes == hashes[::-1] and len(set(hashes)) == len(words)
    assert result.offsets.tolist() == [0, len(words), len(words), 2 * len(words)]


def test_frequent_long_term_is_joined_instead_of_broadcast(spark, monkeypatch):
    original_fn = term_sums.commonest
    broadcast_tables = []
    monkeypatch.setattr(
        term_sums,
        "commonest",
        lambda *args: broadcast_tables.append(original_fn(*args))
        or broadcast_tables[-1],
    )
    path = get_vocabulary_path("word_bpe_49k.json")
    text = f"title {make_unspaced_text(2, 500)}"
    counts_df = count_tokens(
        make_documents_df(spark, [(doc_id, text) for doc_id in range(5)]), path
    )
    expected = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False))
    assert [row.n_tokens for row in counts_df.collect()] == [expected] * 5
    assert broadcast_tables[0]["term"].to_pylist() == ["title"]


def test_encoder_cache_respects_byte_limit(monkeypatch):
    monkeypatch.setattr(vocabularies, "_MAX_REMEMBERED_BYTES", 20_000)
    path = get_vocabulary_path("byte_bpe_50k.json")
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for text in (make_unspaced_text(seed % 20, 500) for seed in range(40)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )
    assert 0 < encoder._words.nbytes + encoder._word_ids.nbytes <= 20_000


def test_lattice_scores_long_word_in_chunks_with_bounded_memory():
    model = PieceModel.from_sentencepiece(get_vocabulary_path("piece_bpe_32k.model"))
    phrase = make_unspaced_text(3, 1000)
    repeats = 2000
    single_score, double_score = Lattice(
        model, pa.array([phrase, phrase * 2])
    ).log_likelihoods()
    word = pa.array([phrase * repeats])
    tracemalloc.start()
    try:
        (word_score,) = Lattice(model, word).log_likelihoods()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert word_score == pytest.approx(
        single_score + (repeats - 1) * (double_score - single_score)
    )
    assert peak_bytes < 30 * word.nbytes
