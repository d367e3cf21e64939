"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers. Training loaders
memory-map this format, and Spark transfers it far faster than an array.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from notifact.llm.tasks import prepare_workers

# The pre-tokenization pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SECTION_CHARS = 1 << 15

# The split pattern never matches or looks ahead across a transition from non-whitespace to whitespace.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a `.tiktoken` rank file, with no special tokens."""

    def __init__(self, rank_path: str):
        self._rank_lines = Path(rank_path).read_bytes()

    def encode(self, text: str) -> bytes:
        """Encode text of any length to token ids. Long text is split into sections, which doesn't change the ids."""
        return b"".join(
            ids.tobytes()
            for section in _sections(text)
            for ids in self._encode_section(section)
        )

    def decode(self, ids: bytes) -> bytes:
        """Decode token ids to raw bytes. These may not be valid UTF-8, since a token can end inside a character."""
        tokens = np.frombuffer(ids, "<u4")
        chunks = (
            tokens[start : start + SECTION_CHARS]
            for start in range(0, len(tokens), SECTION_CHARS)
        )
        return b"".join(
            self._splitting.decode_bytes(chunk.tolist()) for chunk in chunks
        )

    def _encode_section(self, section: str) -> Iterator[np.ndarray]:
        if len(section) <= 2 * SECTION_CHARS:
            yield self._splitting.encode_to_numpy(section, disallowed_special=())
        else:
            # A very long section without a boundary can overflow the stack of tiktoken's regex engine.
            for match in regex.finditer(SPLIT_PATTERN, section):
                yield self._merging_only.encode_to_numpy(
                    match[0], disallowed_special=()
                )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _merging_only(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        fields = self._rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def encode_texts(
    df: DataFrame, rank_path: str, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Add or replace the binary column `ids` with the token ids of each full `text`.

    Null text is treated as empty and produces no ids. Special token strings are encoded as ordinary text.
    All rows and other columns are preserved, and nothing is shuffled.
    """
    codec = _broadcast_codec(df, rank_path)

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            (codec.value.encode(value.as_py() or "") for value in texts),
            pa.binary(),
            size=len(texts),
        )

    # Mark the UDF nondeterministic, or Spark re-evaluates it for each later step that reads the ids in Python.
    return df.withColumn(ids, encode.asNondeterministic()(text))


def decode_ids(
    df: DataFrame, rank_path: str, ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """Add or replace the binary column `decoded` with the raw bytes decoded from `ids`.

    Null ids decode to empty bytes. An id missing from the rank file raises an error.
    """
    codec = _broadcast_codec(df, rank_path)

    @arrow_udf("binary")
    def decode(sequences: pa.Array) -> pa.Array:
        return pa.array(
            (codec.value.decode(value.as_py() or b"") for value in sequences),
            pa.binary(),
            size=len(sequences),
        )

    return df.withColumn(decoded, decode(ids))


def _broadcast_codec(df: DataFrame, rank_path: str):
    prepare_workers(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(ByteBpe(rank_path))


def _sections(text: str) -> Iterator[str]:
    """Split text at the first safe boundary after every `SECTION_CHARS` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + SECTION_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    if start < len(text):
        yield text[start:]
