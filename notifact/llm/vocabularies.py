"""Load tokenizers in the `tokenizers` JSON format and encode text, tokenizing each distinct word only once."""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from notifact.llm.tasks import lengths_to_offsets, slice_bounds, utf8_bytes
from notifact.llm.words import space_led_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_REMEMBERED_WORDS = 1_000_000
_MAX_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 16

# The byte-level pre-tokenizer never splits a word that matches this pattern.
_LATIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level vocabularies map each byte to its Latin-1 character; space and non-printable bytes map to U+0100 and up.
_IS_INVISIBLE = np.array(
    [not chr(byte).isprintable() or chr(byte) == " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_INVISIBLE, 255 + np.cumsum(_IS_INVISIBLE), np.arange(256)
).astype("<u2")


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, overriding the file's settings."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the standard byte-level split pattern is the tokenizer's only preprocessing step."""
    config = json.loads(tokenizer.to_str())
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    added_tokens_are_tags = all(
        re.fullmatch(r"[<\[][^\s.,]+", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    pre_tokenizer_matches = all(
        (config["pre_tokenizer"] or {}).get(key) == expected[key] for key in expected
    )
    return pre_tokenizer_matches and not config["normalizer"] and added_tokens_are_tags


def iter_encodings(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Encoding]:
    """Encode each text without adding special tokens. Runs single-threaded, as a Spark task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for row_slice in slice_bounds(texts, _BYTES_PER_CALL):
        batch = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
        yield from tokenizer.encode_batch_fast(batch, add_special_tokens=False)


class TextEncoder:
    """Encodes texts as token ids, caching the ids per word for byte-level tokenizers."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        self._by_word = is_plain_byte_level(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the uint32 token ids of each text. Requires at least one text and no nulls."""
        if not self._by_word:
            return [
                np.array(encoding.ids, np.uint32)
                for encoding in iter_encodings(self._tokenizer, texts)
            ]
        terms = space_led_words(texts)
        ids_per_word = self._ids_of_words(terms.values).take(terms.codes)
        return np.split(
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[lengths_to_offsets(terms.lengths)[1:-1]],
        )

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = distinct_words.take(cache_misses)
        word_ids = pa.concat_arrays([self._word_ids, self._tokenize(new_words)])
        cache_bytes = self._words.nbytes + new_words.nbytes + word_ids.nbytes
        if (
            len(word_ids) <= _MAX_REMEMBERED_WORDS
            and cache_bytes <= _MAX_REMEMBERED_BYTES
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize each word. Plain Latin words go directly to the tokenizer's model, which is 3x faster."""
        data, offsets = utf8_bytes(words)
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        latin_mask = pc.match_substring_regex(words, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids, id_offsets = [], [0]
        for (start, end), is_latin in zip(pairwise(offsets.tolist()), latin_mask):
            if is_latin:
                ids += [token.id for token in tokenize(byte_level_text[start:end])]
            else:
                ids += self._tokenizer.encode(
                    data[start:end].tobytes().decode(), add_special_tokens=False
                ).ids
            id_offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(id_offsets, np.int32), np.array(ids, np.uint32)
        )
