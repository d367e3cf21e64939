"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from notifact.llm.tasks import utf8_bytes

_SPACE = ord(" ")
_LONG_WORD_BYTES = 256
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Terms(NamedTuple):
    """Dictionary-encoded terms.

    Occurrence `i` is the term `values[codes[i]]` in text `rows[i]`. `lengths` holds each text's length.
    """

    values: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray


class HashedWords(NamedTuple):
    """The 64-bit hash and byte length of each word. The words of text `i` start at index `offsets[i]`."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def words(texts: pa.Array) -> Terms:
    """Split texts on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    terms = parts.flatten()
    row_indices = pc.list_parent_indices(parts)
    is_word = pc.greater(pc.binary_length(terms), 0)
    return _encode_terms(
        terms.filter(is_word), row_indices.filter(is_word).to_numpy(), len(texts)
    )


def lower_case_words(texts: pa.Array) -> Terms:
    """Lowercase ASCII letters, then split with `words`."""
    return words(pc.ascii_lower(texts))


def space_led_words(texts: pa.Array) -> Terms:
    """Split texts before each space that is adjacent to a visible ASCII character.

    Also splits before a comma or period that follows a-z, to reduce the number of distinct words. Splitting
    is lossless, and no match of a byte-level tokenizer's split pattern crosses these boundaries.
    """
    data, offsets = utf8_bytes(texts)
    is_visible = np.pad((data > _SPACE) & (data < 0x7F), 1)
    is_boundary = np.append((data == _SPACE) & (is_visible[:-2] | is_visible[2:]), True)
    follows_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] |= follows_letter & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    terms = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    return _encode_terms(terms, row_indices, len(texts))


def hash_words(texts: pa.Array) -> HashedWords:
    """Split texts as `words` does and hash each word.

    Long words are hashed individually; the rest are hashed in vectorized steps of eight bytes.
    """
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    in_word = (data != _SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)

    hashes = mix64(sizes.astype(np.uint64))
    for index in np.flatnonzero(sizes > _LONG_WORD_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + sizes[index]]
        )
    pending = np.flatnonzero(sizes <= _LONG_WORD_BYTES)
    positions = starts[pending]
    remaining_bytes = sizes[pending]
    while len(pending):
        chunks = (
            uint64_windows[positions]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        still_pending = np.flatnonzero(remaining_bytes > 8)
        pending = pending[still_pending]
        positions = positions[still_pending] + 8
        remaining_bytes = remaining_bytes[still_pending] - 8
    return HashedWords(hashes, sizes, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _encode_terms(terms: pa.Array, row_indices: np.ndarray, text_count: int) -> Terms:
    encoded = terms.dictionary_encode()
    lengths = np.bincount(row_indices, minlength=text_count)
    return Terms(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        row_indices,
        lengths,
    )
