"""Find similar set pairs within a tile using a bitmap filter followed by exact verification.

Each member of a set toggles one bit in its bitmap. Shared members toggle the same bits, so the Hamming distance
between bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
Information Systems 2020). A tile compares the sets in its `low` block with those in its `high` block, which may
be the same block. Sets in the same `group` are never paired.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from notifact.llm.tasks import lengths_to_offsets

LINK_SCHEMA = pa.schema(
    {"set_id": pa.binary(), "linked_to": pa.binary(), "n_links": pa.int64()}
)

# Unrelated bitmaps differ in about half their bits, which must be well above the distance allowed for similar sets.
_BITS_PER_ALLOWED_DIFFERENCE = 4


def build_bitmap_signature(members: np.ndarray, threshold: Fraction) -> bytes:
    """Build a set's bitmap signature. The width is a power of two so it can be XOR-folded to match a narrower one."""
    max_distance = (
        2
        * len(members)
        * (threshold.denominator - threshold.numerator)
        / sum(threshold.as_integer_ratio())
    )
    width = 1 << math.ceil(math.log2(64 + max_distance * _BITS_PER_ALLOWED_DIFFERENCE))
    return np.packbits(
        np.bincount(members.view(np.int64) & (width - 1), minlength=width) & 1
    ).tobytes()


def prefilter_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the rows of a tile that have at least one candidate match after bitmap filtering."""
    has_candidate = np.zeros(len(tile), bool)
    for probe, candidates in _iter_candidate_pairs(tile.to_pydict(), threshold):
        has_candidate[probe] = has_candidate[candidates] = True
    return tile.filter(has_candidate)


def link_tile(tile: pa.Table, threshold: Fraction, count_links: bool) -> pa.Table:
    """Return each matched set's connected-component representative and the total document count of its matches.

    Pairs with overlapping `earlier_cells` are handled by another tile. If `count_links` is false, pairs
    already in the same component are skipped.
    """
    index_by_set_id = {set_id: i for i, set_id in enumerate(tile["set_id"].to_pylist())}
    columns = tile.take(list(index_by_set_id.values())).to_pydict()
    sets = [np.frombuffer(shingles, np.uint64) for shingles in columns["shingles"]]
    earlier_cells = [np.array(cells, np.int64) for cells in columns["earlier_cells"]]
    sizes = np.array(columns["n_shingles"])
    doc_counts = np.array(columns["copies"])

    components = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    for probe, candidates in _iter_candidate_pairs(columns, threshold):
        if not count_links:
            candidates = candidates[components[candidates] != components[probe]]
        if len(candidates) and len(earlier_cells[probe]):
            candidates = candidates[
                count_overlaps(
                    earlier_cells[probe], [earlier_cells[i] for i in candidates]
                )
                == 0
            ]
        if len(candidates):
            overlaps = count_overlaps(sets[probe], [sets[i] for i in candidates])
            candidates = candidates[
                _meets_jaccard_threshold(
                    overlaps, sizes[probe] + sizes[candidates], threshold
                )
            ]
            link_counts[probe] += doc_counts[candidates].sum()
            link_counts[candidates] += doc_counts[probe]
            components[np.isin(components, components[candidates])] = components[probe]

    set_ids = pa.array(columns["set_id"], pa.binary())
    matched = np.flatnonzero(link_counts)
    return pa.table(
        [
            set_ids.take(matched),
            set_ids.take(components[matched]),
            link_counts[matched],
        ],
        schema=LINK_SCHEMA,
    )


def fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold all bitmaps to the narrowest width, returning one row of 64-bit words per bitmap."""
    n_words = min(map(len, bitmaps)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, n_words))
            for bitmap in bitmaps
        ]
    )


def overlap_upper_bounds(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Return upper bounds on a set's intersection size with each other set, given their bitmaps and sizes."""
    hamming_distances = np.bitwise_count(other_bitmaps ^ bitmap).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (size + other_sizes - hamming_distances) // 2, np.minimum(size, other_sizes)
    )


def count_overlaps(members: np.ndarray, other_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the exact intersection size with each of `other_sets`. `members` must be sorted and non-empty."""
    flattened = np.concatenate(other_sets)
    is_shared = (
        members.take(np.searchsorted(members, flattened), mode="clip") == flattened
    )
    return np.diff(
        lengths_to_offsets(is_shared)[
            lengths_to_offsets([len(other) for other in other_sets])
        ]
    )


def _iter_candidate_pairs(
    columns: dict[str, list], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, candidate indices) for pairs that pass the bitmap filter. Each pair appears once."""
    bitmaps = fold_bitmaps(columns["bitmap"])
    sizes = np.array(columns["n_shingles"])
    blocks = np.array(columns["block"])
    group_keys = pa.array(
        [group or set_id for group, set_id in zip(columns["group"], columns["set_id"])]
    )
    groups = group_keys.dictionary_encode().indices.to_numpy()
    low = columns["low"][0]
    high = columns["high"][0]
    high_indices = np.flatnonzero(blocks == high)
    for i, probe in enumerate(
        high_indices[:-1] if low == high else np.flatnonzero(blocks == low)
    ):
        candidates = high_indices[i + 1 :] if low == high else high_indices
        bounds = overlap_upper_bounds(
            bitmaps[probe], bitmaps[candidates], sizes[probe], sizes[candidates]
        )
        candidates = candidates[
            _meets_jaccard_threshold(
                bounds, sizes[probe] + sizes[candidates], threshold
            )
            & (groups[candidates] != groups[probe])
        ]
        if len(candidates):
            yield probe, candidates


def _meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )
