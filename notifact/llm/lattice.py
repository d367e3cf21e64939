"""Unigram subword model and word likelihoods marginalized over all segmentations."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from notifact.llm.tasks import lengths_to_offsets, utf8_bytes

# SentencePiece encodes a space as this character.
_SPACE_MARK = "▁"
# A lattice uses roughly 200 times as much memory as its input text.
_SECTION_BYTES = 1 << 18


class PieceModel:
    """Unigram language model over subword pieces. The last weight belongs to the end-of-text token.

    Each word includes its leading space. Pieces can only contain a space as their first byte, so the
    likelihood of a text is the product of its word likelihoods.
    """

    def __init__(self, spellings: Sequence[bytes], weights: np.ndarray):
        self.spellings = spellings
        self.log_probs = np.log(weights / weights.sum())

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a `.model` file, adding byte fallback so any text can be segmented.

        Unigram models store log probabilities as scores. BPE models store integer ranks, which are
        converted to probabilities using Zipf's law.
        """
        sp = SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(sp))
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        are_ranks = np.array_equal(scores, scores.round())
        probs = (
            1 / pd.Series(-scores).rank().to_numpy() if are_ranks else np.exp(scores)
        )

        weights = defaultdict(
            float, {bytes([byte]): probs.min() for byte in range(256)}
        )
        for i, prob in zip(ids, probs):
            piece = sp.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            if b" " not in piece[1:]:
                weights[piece] += prob
        return cls(list(weights), np.array([*weights.values(), probs.mean()]))

    @property
    def end_log_prob(self) -> float:
        return float(self.log_probs[-1])

    def updated(self, counts: np.ndarray) -> "PieceModel":
        """Return a model refit to `counts`, using this one as a prior averaging one pseudocount per piece."""
        return PieceModel(self.spellings, counts + len(counts) * np.exp(self.log_probs))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of every match, traversing the trie from all offsets at once."""
        transitions, node_piece_ids = self._trie
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        data = np.append(data, ord(" "))
        hits_by_depth = []
        while not hits_by_depth or len(starts):
            nodes = (
                transitions.get_indexer(nodes * 256 + data[starts + len(hits_by_depth)])
                + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            is_match = node_piece_ids[nodes] >= 0
            hits_by_depth.append(
                (
                    starts[is_match],
                    starts[is_match] + len(hits_by_depth) + 1,
                    node_piece_ids[nodes[is_match]],
                )
            )
        return tuple(np.concatenate(column) for column in zip(*hits_by_depth))

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return mandatory boundaries: both ends of `data`, and between bytes that are never adjacent in a piece."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_follow[data[:-1], data[1:]]
        return np.flatnonzero(is_boundary)

    @cached_property
    def _may_follow(self) -> np.ndarray:
        adjacency = np.zeros((256, 256), bool)
        for pair in {pair for piece in self.spellings for pair in pairwise(piece)}:
            adjacency[pair] = True
        return adjacency

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Trie transitions and each node's piece id. Transition `i`, keyed `node * 256 + byte`, leads to node `i + 1`."""
        transitions, terminal_nodes = {}, []
        for piece in self.spellings:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        node_piece_ids = np.full(len(transitions) + 1, -1)
        node_piece_ids[terminal_nodes] = np.arange(len(terminal_nodes))
        return pd.Index(list(transitions)), node_piece_ids


class Lattice:
    """Segmentation lattice for a batch of words.

    No piece crosses a mandatory boundary, so the spans between boundaries are independent. Processing them in
    sections keeps memory low even when a document in a script without spaces is treated as a single word.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        self._model, self._word_count = model, len(words)
        self._data, offsets = utf8_bytes(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        self._cuts = model.forced_cuts(self._data)
        self._word_of_run = np.searchsorted(offsets, self._cuts[:-1], side="right") - 1

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over its segmentations."""
        totals = np.zeros(self._word_count)
        for section, word_indices in self._sections():
            totals += np.bincount(
                word_indices, section.log_likelihoods(), self._word_count
            )
        return totals

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighted by `word_counts`."""
        piece_counts = np.zeros(len(self._model.log_probs))
        for section, word_indices in self._sections():
            piece_counts += section.expected_uses(word_counts[word_indices])
        return piece_counts

    def _sections(self) -> Iterator[tuple["_Section", np.ndarray]]:
        """Yield each section along with the word index of each of its spans."""
        starts = np.flatnonzero(np.diff(self._cuts[:-1] // _SECTION_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(self._word_of_run)]):
            bounds = self._cuts[start : end + 1]
            yield _Section(
                self._model, self._data[bounds[0] : bounds[-1]], bounds - bounds[0]
            ), self._word_of_run[start:end]


class _Section:
    """Lattices for consecutive byte spans. Nodes are byte boundaries and edges are pieces."""

    def __init__(self, model: PieceModel, data: np.ndarray, offsets: np.ndarray):
        span_ids = np.arange(len(offsets) - 1)
        starts, ends, self._pieces = model.matches(data)
        self._run = np.repeat(span_ids, np.diff(offsets))[starts]
        self._first = offsets[:-1] + span_ids
        self._last = offsets[1:] + span_ids
        self._sources, self._targets = starts + self._run, ends + self._run
        self._node_count = len(data) + len(span_ids)
        self._piece_count = len(model.log_probs)
        self._weights = model.log_probs[self._pieces]

    def log_likelihoods(self) -> np.ndarray:
        return self._sweep(self._first, self._sources, self._targets)[self._last]

    def expected_uses(self, span_counts: np.ndarray) -> np.ndarray:
        forward = self._sweep(self._first, self._sources, self._targets)
        backward = self._sweep(self._last, self._targets, self._sources)
        edge_log_probs = (
            forward[self._sources] + self._weights + backward[self._targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last][self._run])
        return np.bincount(
            self._pieces, posteriors * span_counts[self._run], self._piece_count
        )

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Run a log-space forward or backward pass from `origins`. Edges at the same depth have distinct targets."""
        node_log_probs = np.full(self._node_count, -np.inf)
        node_log_probs[origins] = 0.0
        depths = np.abs(sources - origins[self._run])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for start, end in pairwise(lengths_to_offsets(np.bincount(depths))):
            edges = order[start:end]
            ends = targets[edges]
            node_log_probs[ends] = np.logaddexp(
                node_log_probs[ends],
                node_log_probs[sources[edges]] + self._weights[edges],
            )
        return node_log_probs
