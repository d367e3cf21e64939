"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each task keeps a bounded number of windows open. A piece goes into the tightest-fitting window; if none fits,
the fullest is emitted and a new one is opened. Windows still open at the end are merged across tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    monotonically_increasing_id,
    shiftright,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from notifact.llm.tasks import (
    prepare_workers,
    checkpoint_to_storage,
    rebatch_by_text_size,
    text_or_empty,
)
from notifact.llm.vocabularies import TextEncoder

ID_BYTES = 4

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_WINDOW_SCHEMA = pa.schema(
    {
        "serial": pa.int64(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(_PIECE_TYPE),
        "ids": pa.binary(),
        "open": pa.bool_(),
    }
)
_WINDOWS_PER_BATCH = 512
_TASKS_PER_MERGE = 256
_FREE_SPACE_KEY = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    A window that would be emitted with more than `max_padding` unused positions is first filled with a prefix
    of the piece that didn't fit. If `max_padding` equals `length`, only documents longer than `length` are split.
    """

    length: int = 1024
    open_windows: int = 64
    max_padding: int = 64
    end_id: int = 0
    pad_id: int = 0

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(f"Not a usable layout: {self}")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:size]), self._replace(
            start=self.start + size, ids=self.ids[size:]
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_open: bool = True

    def add(self, piece: Piece) -> None:
        # Copy the ids: a view would keep the whole batch's ids in memory while the window is open.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)

    def closed(self) -> "Window":
        self.is_open = False
        return self


def pack_documents(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each `text`, append the end token, and pack into (sequence_id, n_tokens, pieces, ids) rows.

    `ids` holds little-endian uint32 token ids, padded to `config.length` unless `n_tokens` is a power of two.
    `pieces` lists (doc_id, start, length, doc_tokens, offset) in order, without gaps. Every input token
    belongs to exactly one piece. Sequence ids are unique but not consecutive.

    Null or empty text produces only the end token. Duplicate rows are packed separately, a null doc_id is
    preserved, and other columns are ignored. Best-fit ties go to the window that was filled first.
    """
    prepare_workers(documents.sparkSession)
    encoder = documents.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
    schema = from_arrow_schema(_WINDOW_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_batches(
            pack_best_fit(
                _tokenize_batches(batches, encoder.value, config.end_id), config
            ),
            config,
        )

    def merge_open_windows(open_windows: pa.Table) -> pa.Table:
        windows = repack_open_windows(
            _iter_window_pieces(open_windows.sort_by("serial")), config
        )
        first_serial = min(open_windows["serial"].to_pylist()) >> 33 << 33 | 1 << 32
        return pa.Table.from_batches(
            _to_batches(windows, config, first_serial), _WINDOW_SCHEMA
        )

    packed = documents.select(col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        pack_partition, schema
    )
    # The upper 31 bits of `serial` hold the partition id, and the next bit flags merged windows.
    windows = checkpoint_to_storage(
        packed.withColumn("serial", monotonically_increasing_id())
    )
    merged = (
        windows.where("open")
        .withColumn("merge", floor(shiftright("serial", 33) / _TASKS_PER_MERGE))
        .groupBy("merge")
        .applyInArrow(merge_open_windows, schema)
    )
    sequences = windows.where(~col("open")).unionByName(merged)
    return sequences.select(
        col("serial").alias("sequence_id"), "n_tokens", "pieces", "ids"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return (sequence_id, doc_id, start, length, doc_tokens, offset, ids) per piece, with `ids` sliced to match."""
    piece_ids = substring(
        "ids",
        (col("offset") * ID_BYTES + 1).cast("int"),
        (col("length") * ID_BYTES).cast("int"),
    )
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )


def pack_best_fit(pieces: Iterable[Piece], config: PackingConfig) -> Iterator[Window]:
    """Pack a stream of pieces into windows by best fit. Windows still open at the end are yielded last."""
    windows: list[Window] = []
    for piece in pieces:
        while len(piece.ids):
            best_fit_idx = bisect_left(windows, len(piece.ids), key=_FREE_SPACE_KEY)
            if best_fit_idx < len(windows):
                window = windows.pop(best_fit_idx)
            elif len(piece.ids) >= config.length or len(windows) < config.open_windows:
                window = Window(config.length)
            elif windows[0].room > config.max_padding:
                window = windows.pop(0)
            else:
                yield windows.pop(0).closed()
                window = Window(config.length)
            prefix, piece = piece.cut(window.room)
            window.add(prefix)
            if window.room:
                insort(windows, window, key=_FREE_SPACE_KEY)
            else:
                yield window.closed()
    yield from windows


def repack_open_windows(
    pieces: Iterable[Piece], config: PackingConfig
) -> Iterator[Window]:
    """Repack pieces from open windows by best-fit decreasing, then merge windows that still exceed `max_padding`."""
    remaining_pieces = []
    for window in pack_best_fit(
        sorted(pieces, key=lambda piece: -len(piece.ids)), config
    ):
        if window.room <= config.max_padding:
            yield window.closed()
        else:
            remaining_pieces += window.pieces
    for window in pack_best_fit(
        remaining_pieces,
        PackingConfig(config.length, open_windows=1, max_padding=config.max_padding),
    ):
        yield window.closed()


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], np.uint32)
    for batch in rebatch_by_text_size(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield Piece(doc_id, 0, len(ids) + 1, np.concatenate([ids, end_token]))


def _iter_window_pieces(windows: pa.Table) -> Iterator[Piece]:
    for window in windows.to_pylist():
        for piece in window["pieces"]:
            ids = np.frombuffer(
                window["ids"], "<u4", piece["length"], piece["offset"] * ID_BYTES
            )
            yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)


def _to_batches(
    windows: Iterable[Window], config: PackingConfig, first_serial: int = 0
) -> Iterator[pa.RecordBatch]:
    rows = (
        _to_row(window, serial, config)
        for serial, window in enumerate(windows, first_serial)
    )
    while batch := list(islice(rows, _WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _WINDOW_SCHEMA)


def _to_row(window: Window, serial: int, config: PackingConfig) -> dict:
    ids = np.full(config.length, config.pad_id, "<u4")
    pieces = []
    n_tokens = 0
    for piece in window.pieces:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        n_tokens += len(piece.ids)
    output_ids = ids[:n_tokens] if n_tokens.bit_count() == 1 else ids
    return {
        "serial": serial,
        "n_tokens": n_tokens,
        "pieces": pieces,
        "ids": output_ids.tobytes(),
        "open": window.is_open,
    }
