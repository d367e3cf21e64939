"""Cross parsing of texts into the longest phrases found in a reference text (Ziv and Merhav, 1993)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notifact.llm.tasks import lengths_to_offsets, utf8_bytes

# Texts are split into chunks of this many bytes, and parsing is vectorized across them. Each chunk starts a new phrase.
CHUNK_BYTES = 256

_SPACE, _PADDING = ord(" "), 0


def normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase non-null texts, prefix each with a space, and return their bytes and offsets.

    Each run of non-letter ASCII characters is collapsed into a single space.
    """
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), " ")
    )
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    return np.where(is_letter, data, np.uint8(_SPACE))[keep_mask], lengths_to_offsets(
        lengths
    )


class TextChunks:
    """Texts split into padded chunks and transposed, so that `steps[i]` holds byte `i` of every chunk."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.lengths = np.diff(offsets)
        chunk_counts = -(-self.lengths // CHUNK_BYTES)
        self.texts = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        remaining_bytes = (
            self.lengths[self.texts]
            - (
                np.arange(len(self.texts))
                - lengths_to_offsets(chunk_counts)[self.texts]
            )
            * CHUNK_BYTES
        )
        padded = np.full((len(self.texts), CHUNK_BYTES), _PADDING, np.uint8)
        padded[np.arange(CHUNK_BYTES) < remaining_bytes[:, None]] = data
        self.steps = padded.T.copy()


class SuffixAutomaton:
    """The minimal automaton that recognizes exactly the substrings of a text (Blumer et al., 1985)."""

    def __init__(self, text: bytes):
        transitions = [{}]
        suffix_links = [-1]
        depths = [0]
        last = 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if depths[target] > depths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                depths.append(depths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, byte, target)
            for state, outgoing in enumerate(transitions)
            for byte, target in outgoing.items()
        ]
        self._edges = np.array(edges, np.int32).reshape(-1, 3)
        self._state_count = len(transitions)
        # Encoding a phrase takes a position in the reference text plus one length byte. This compensates for
        # longer reference texts producing fewer phrases on any input.
        self.bits_per_phrase = math.log2(max(len(text), 1)) + 8

    def phrase_counts(self, chunks: TextChunks) -> np.ndarray:
        """Count the phrases in each text, where a phrase is the longest match or a single unknown byte."""
        table, symbols, padding_symbol = self._parsing_table()
        states = np.full(len(chunks.texts), padding_symbol, table.dtype)
        phrases_per_chunk = np.zeros(len(states), np.int16)
        for step in chunks.steps:
            states = table.take(
                states * np.int64(padding_symbol + 1) + symbols.take(step)
            )
            phrases_per_chunk += states < padding_symbol
        return np.bincount(chunks.texts, phrases_per_chunk, len(chunks.lengths))

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the flattened transition table, the byte-to-symbol mapping and the padding symbol.

        When a match can't be extended, the next state is the symbol's index: a copy of the state that this
        symbol reaches from the root. A low state number therefore marks the start of a phrase. The table is
        rebuilt for each batch, so only one is held in memory regardless of the number of languages.
        """
        sources, labels, targets = self._edges.T
        alphabet = labels[sources == 0]
        unknown_symbol = len(alphabet)
        padding_symbol = len(alphabet) + 1
        root = len(alphabet) + 2
        symbols = np.full(256, unknown_symbol)
        symbols[alphabet], symbols[_PADDING] = np.arange(unknown_symbol), padding_symbol
        size = root + self._state_count
        table = np.tile(
            np.arange(padding_symbol + 1, dtype=np.min_scalar_type(size)), (size, 1)
        )
        table[root + sources, symbols[labels]] = root + targets
        table[:unknown_symbol] = table[table[root, :unknown_symbol]]
        return table.ravel(), symbols, padding_symbol
