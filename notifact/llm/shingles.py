"""Build word shingle sets, represented as sorted arrays of 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from notifact.llm.words import hash_words, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIZE_BITS = 6


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct `width`-word shingle hashes of each non-null text, after ASCII lowercasing.

    A text with fewer than `width` words has a single shingle, and a text with no words has none. The high bits
    of each hash make longer shingles sort first, since those tend to be rarer.
    """
    hashes, lengths, offsets = hash_words(pc.ascii_lower(texts))
    # Zero-pad each text to complete short shingles and prevent shingles from spanning two texts.
    pad_positions = np.repeat(offsets[1:], width - 1)
    hashes = np.insert(hashes, pad_positions, 0)
    lengths = np.insert(lengths, pad_positions, 0)
    n_shingles = len(hashes) - width + 1
    combined_hashes = np.zeros(n_shingles, np.uint64)
    shingle_lengths = np.zeros(n_shingles, np.int64)
    for i in range(width):
        combined_hashes = (
            combined_hashes * _HASH_MULTIPLIER + hashes[i : i + n_shingles]
        )
        shingle_lengths += lengths[i : i + n_shingles]
    sort_prefixes = np.maximum((1 << _SIZE_BITS) - 1 - shingle_lengths, 0).astype(
        np.uint64
    )
    shingles = sort_prefixes << (64 - _SIZE_BITS) | mix64(combined_hashes) >> _SIZE_BITS

    starts = offsets[:-1] + np.arange(len(texts)) * (width - 1)
    for start, n_words in zip(starts.tolist(), np.diff(offsets).tolist()):
        doc_shingles = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield np.concatenate(
            [doc_shingles[:1], doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]]]
        )


def hash_shingle_set(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a shingle set. Equal sets have the same fingerprint."""
    return xxhash.xxh3_128_digest(shingles)
