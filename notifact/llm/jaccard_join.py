"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar sets have similar sizes, so sets are bucketed into size bands, bands are split into blocks of bounded
size, and a tile pairs two blocks of the same or adjacent bands. Tiles are first prefiltered using only bitmap
signatures, whose bit counts bound each pair's overlap. The remaining candidates are then intersected exactly,
and each tile returns a spanning forest, so a cluster's full list of pairs is never materialized.

Tiling whole bands would be quadratic in the corpus size, so tiles are built within cells, which act as a
blocking key. Two similar sets must share one of their rarest few shingles (prefix filtering; Chaudhuri, Ganti
and Kaushik, ICDE 2006), and all sets with such a shingle are assigned to the cell of the first document that
has it. Most documents are in no cell. In a skewed cell, sets already known to be connected form a `group` and
aren't compared with each other.

Throughout this module, `least` is the minimum Jaccard similarity as a fraction.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from notifact.llm.cliques import find_clique_links
from notifact.llm.shingles import hash_shingle_set, iter_shingle_sets
from notifact.llm.tasks import (
    prepare_workers,
    checkpoint_to_storage,
    rebatch_by_text_size,
    text_or_empty,
)
from notifact.llm.term_sums import commonest
from notifact.llm.tiles import (
    LINK_SCHEMA,
    link_tile,
    prefilter_tile,
    build_bitmap_signature,
)
from notifact.operators.components import connected_components
from notifact.operators.joins import broadcast_if_small

BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 19

# Number of most frequent shingles to sort last when selecting prefixes. Any ordering gives the same links.
_COMMON_SHINGLES = 300_000
_COMMON_HASH_BUCKETS = 1 << 22

_SET_COLUMNS = ("doc_id", "set_id", "n_shingles", "copies", "bitmap", "group")
_TILE_KEYS = ("cell", "low", "high")

_Transform = Callable[[DataFrame], DataFrame]


def find_similar_documents(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for every (doc_id, text) row with a non-null id.

    Two documents are linked if the Jaccard similarity of their sets of `words`-word shingles is at least
    `threshold` (inclusive). `component_id` is the smallest doc_id in the document's connected component.
    A cluster of near-duplicates that are all close to one original takes linear time. In looser clusters,
    links have to be counted pairwise; with `count_links=False`, `n_links` is omitted and any well-connected
    cluster takes linear time.

    A text with fewer than `words` words forms a single shingle. A null or blank text has no shingles and no
    links. Duplicate rows count as copies of each other, and other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1.")
    prepare_workers(documents.sparkSession)
    least = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(col("doc_id").cast("long"), text_or_empty()).where(
        col("doc_id").isNotNull()
    )
    signatures = checkpoint_to_storage(_describe(texts, words, least))
    sets = checkpoint_to_storage(
        signatures.where(col("n_shingles") > 0)
        .groupBy("set_id", "n_shingles", "bitmap")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    group_defaults = {"group": lit(None).cast("binary"), "passive": lit(False)}
    members = checkpoint_to_storage(
        _assign_cells(signatures).join(sets, "doc_id").withColumns(group_defaults)
    )
    skewed_cells = checkpoint_to_storage(
        members.groupBy("cell")
        .agg(count("*").alias("size"))
        .where(col("size") > 2 * BLOCK_SETS)
    )
    with_shingles = partial(_with_shingles, texts, words)

    def find_links(cell_members: DataFrame) -> DataFrame:
        candidates = checkpoint_to_storage(
            _screen(_assign_tiles(cell_members, least), least)
        )
        return checkpoint_to_storage(
            _link_tiles(with_shingles(candidates), least, count_links)
        )

    if skewed_cells.isEmpty():
        links = find_links(members)
    elif count_links:
        clique_links = find_clique_links(
            members.join(broadcast_if_small(skewed_cells), "cell"), with_shingles, least
        )
        links = find_links(
            _assign_groups(members, clique_links.select("set_id", "linked_to"))
        ).unionByName(clique_links)
    else:
        links = _find_spanning_links(
            members.join(broadcast_if_small(skewed_cells), "cell", "left"), find_links
        )
    set_summary = checkpoint_to_storage(_summarize_duplicate_sets(sets, links))
    result = signatures.join(broadcast_if_small(set_summary), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Repeated rows are deduplicated. Rows with a null id are dropped, and all texts without words are kept.
    """
    components = find_similar_documents(documents, words, threshold, count_links=False)
    duplicate_ids = checkpoint_to_storage(
        components.groupBy("doc_id")
        .agg(
            bool_or(col("doc_id") == col("component_id")).alias("stays"),
            count("*").alias("rows"),
        )
        .where(~col("stays") | (col("rows") > 1))
    )
    deduplicated = documents.where(col("doc_id").isNotNull()).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    if not duplicate_ids.where("stays").isEmpty():
        duplicate_rows = documents.join(
            broadcast_if_small(duplicate_ids.where("stays")), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicate_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(documents.schema)


def _describe(texts: DataFrame, words: int, least: Fraction) -> DataFrame:
    """Compute the id, size, bitmap signature and `prefix` of each document's shingle set.

    `required` is the minimum number of shingles that the prefix shares with the prefix of any similar set.
    """
    is_common = texts.sparkSession.sparkContext.broadcast(
        _build_common_shingle_filter(texts, words)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = list(iter_shingle_sets(batch["text"], words))
            prefixes = [
                _select_prefix(shingles, is_common.value, least) for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "set_id": [hash_shingle_set(shingles) for shingles in sets],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "bitmap": [
                        build_bitmap_signature(shingles, least) for shingles in sets
                    ],
                    "required": [
                        _prefix_extension(
                            len(shingles) - _max_missing_shingles(len(shingles), least),
                            least,
                        )
                        for shingles in sets
                    ],
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, set_id binary, n_shingles long, bitmap binary, required long, prefix array<long>"
    return texts.mapInArrow(compute_signatures, schema)


def _max_missing_shingles(size: int, least: Fraction) -> int:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return size * (least.denominator - least.numerator) // least.denominator


def _prefix_extension(size: int, least: Fraction) -> int:
    """Return the number of shingles by which a prefix exceeds `_max_missing_shingles`.

    Long texts share a few rare shingles by chance, but seldom this many.
    """
    return min(size, 1 + _max_missing_shingles(size, least) // 4)


def _select_prefix(
    shingles: np.ndarray, is_common: np.ndarray, least: Fraction
) -> np.ndarray:
    signed = shingles.view(np.int64)
    length = _max_missing_shingles(len(shingles), least) + _prefix_extension(
        len(shingles), least
    )
    return signed[
        np.argsort(is_common[signed & (_COMMON_HASH_BUCKETS - 1)], kind="stable")[
            :length
        ]
    ]


def _build_common_shingle_filter(texts: DataFrame, words: int) -> np.ndarray:
    """Build a fixed-size lookup table, indexed by low hash bits, flagging the most frequent shingles in the corpus."""

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, counts = np.unique(
                np.concatenate(list(iter_shingle_sets(batch["text"], words))),
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "shingle": shingles[counts > 2].view(np.int64),
                    "occurrences": counts[counts > 2],
                }
            )

    counts = texts.select("text").mapInArrow(
        count_frequent_shingles, "shingle long, occurrences long"
    )
    totals = checkpoint_to_storage(
        counts.groupBy("shingle").agg(F.sum("occurrences").alias("occurrences"))
    )
    is_common = np.zeros(_COMMON_HASH_BUCKETS, bool)
    is_common[
        commonest(totals, _COMMON_SHINGLES)["shingle"].to_numpy()
        & (_COMMON_HASH_BUCKETS - 1)
    ] = True
    return is_common


def _assign_cells(signatures: DataFrame) -> DataFrame:
    """Return (doc_id, cell) for shared prefix shingles. `cell` is the smallest doc_id whose prefix has the shingle."""
    prefixes = signatures.select(
        "doc_id", "required", explode("prefix").alias("shingle")
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("doc_id").alias("cell"), count("*").alias("holders")
    )
    shared_shingles = checkpoint_to_storage(
        shingle_stats.where(col("holders") > 1).drop("holders")
    )
    return (
        prefixes.join(shared_shingles, "shingle")
        .groupBy("doc_id")
        .agg(
            collect_set("cell").alias("cells"),
            (count("*") >= F.min("required")).alias("shares_enough"),
        )
        .where("shares_enough")
        .select("doc_id", explode("cells").alias("cell"))
    )


def _find_spanning_links(members: DataFrame, find_links: _Transform) -> DataFrame:
    """Find enough links to recover the connected components, avoiding all-pairs comparison in skewed cells.

    In a skewed cell (non-null `size`), all members are first compared with a sample, then with the members still
    outside the cell's largest component. Only pairs that are already connected are skipped.
    """
    is_sampled = isnull("size") | (
        pmod(xxhash64("cell", "set_id"), "size") < BLOCK_SETS // 4
    )
    sample_links = find_links(members.withColumn("passive", ~is_sampled))
    return sample_links.union(
        find_links(
            _assign_groups(
                members.where(isnotnull("size")), _find_set_components(sample_links)
            )
        )
    )


def _assign_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Set each member's `group` from (set_id, group) pairs, and mark the largest group in each cell as `passive`."""
    grouped = checkpoint_to_storage(
        members.drop("group").join(groups.toDF("set_id", "group"), "set_id", "left")
    )
    group_sizes = grouped.where(isnotnull("group")).groupBy("cell", "group").count()
    largest_groups = checkpoint_to_storage(
        group_sizes.groupBy("cell").agg(max_by("group", "count").alias("largest"))
    )
    is_in_largest = coalesce(col("group") == col("largest"), lit(False))
    return grouped.join(broadcast_if_small(largest_groups), "cell", "left").withColumn(
        "passive", is_in_largest
    )


def _assign_tiles(members: DataFrame, least: Fraction) -> DataFrame:
    """Assign each set a `block` and replicate it to every tile (cell, low, high) that includes that block.

    Tiles pair blocks of the same or adjacent size bands. Each band has two partitions of blocks, numbered by
    `lane`. The odd one holds the `passive` members, which aren't compared with each other.
    """
    band_width = 1e-6 - math.log(least)
    members = members.withColumn("band", floor(log("n_shingles") / band_width))
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_SETS))
    passive = col("passive").cast("int")

    def count_blocks(lane: int) -> Column:
        return ceil(
            F.sum(when(2 * col("step") + passive == lane, weight).otherwise(0))
            / BLOCK_SHINGLES
        )

    bands = checkpoint_to_storage(
        members.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy("cell", (col("band") - col("step")).alias("band"))
        .agg(
            array(*map(count_blocks, range(-2, 4))).alias("blocks"),
            count("*").alias("sets_in_reach"),
        )
        .where((col("sets_in_reach") > 1) & (col("blocks")[2] + col("blocks")[3] > 0))
    )
    assigned_block = _block_id(
        2 * col("band") + passive, pmod(xxhash64("set_id"), get("blocks", 2 + passive))
    )
    paired_block = _block_id(2 * col("band") + col("lane") - 2, col("number"))
    return (
        members.join(bands, ["cell", "band"])
        .select(
            "*",
            assigned_block.alias("block"),
            posexplode("blocks").alias("lane", "count"),
        )
        .where((col("count") > 0) & ~(col("passive") & (col("lane") % 2 == 1)))
        .withColumn("number", explode(sequence(lit(0), col("count") - 1)))
        .withColumns(
            {
                "low": F.least("block", paired_block),
                "high": greatest("block", paired_block),
            }
        )
        .select(*_SET_COLUMNS, *_TILE_KEYS, "block")
    )


def _block_id(lane: Column, block_index: Column) -> Column:
    return shiftleft(lane, 32) + block_index


def _screen(tiles: DataFrame, least: Fraction) -> DataFrame:
    """Return the sets that pass the bitmap prefilter, each with the `tiles` in which it has a candidate match."""

    def prefilter(tile: pa.Table) -> pa.Table:
        return prefilter_tile(tile, least)

    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(prefilter, tiles.schema)
    return candidates.groupBy(*_SET_COLUMNS).agg(
        collect_list(struct(*_TILE_KEYS, "block")).alias("tiles")
    )


def _with_shingles(texts: DataFrame, words: int, sets: DataFrame) -> DataFrame:
    """Replace the `doc_id` of checkpointed sets with their `shingles`, deduplicating by `set_id` within each task."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids = set()
        for batch in rebatch_by_text_size(batches):
            shingles_by_row = {}
            for row, (shingles, set_id) in enumerate(
                zip(
                    iter_shingle_sets(batch["text"], words), batch["set_id"].to_pylist()
                )
            ):
                if set_id not in seen_ids and hash_shingle_set(shingles) == set_id:
                    seen_ids.add(set_id)
                    shingles_by_row[row] = shingles.tobytes()
            rows = batch.drop_columns("text").take(
                pa.array(list(shingles_by_row), pa.int64())
            )
            yield rows.append_column(
                "shingles", pa.array(list(shingles_by_row.values()), pa.binary())
            )

    sets_with_text = texts.join(broadcast_if_small(sets), "doc_id").drop("doc_id")
    return sets_with_text.mapInArrow(
        add_shingles,
        sets_with_text.drop("text").withColumn("shingles", lit(b"")).schema,
    )


def _link_tiles(sets: DataFrame, least: Fraction, count_links: bool) -> DataFrame:
    """Shuffle each set's shingles to its candidate tiles, and compute the links within each tile."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return link_tile(tile, least, count_links)

    return (
        sets.withColumn("cells", sort_array(array_distinct("tiles.cell")))
        .select("*", inline("tiles"))
        .withColumn("earlier_cells", F.filter("cells", lambda cell: cell < col("cell")))
        .drop("tiles", "cells")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(find_tile_links, from_arrow_schema(LINK_SCHEMA))
    )


def _find_set_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("set_id", "linked_to")).toDF(
        "set_id", "component"
    )


def _summarize_duplicate_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return (set_id, component_id, n_links) for the sets that have exact or near-duplicates."""
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("partners"))
    duplicate_sets = checkpoint_to_storage(
        sets.join(_find_set_components(links), "set_id", "left")
        .join(link_counts, "set_id", "left")
        .withColumn("n_links", col("copies") - 1 + coalesce("partners", lit(0)))
        .where(col("n_links") > 0)
        .select(
            "set_id",
            "doc_id",
            "n_links",
            coalesce("component", "set_id").alias("component"),
        )
    )
    component_ids = checkpoint_to_storage(
        duplicate_sets.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return duplicate_sets.join(broadcast_if_small(component_ids), "component").select(
        "set_id", "component_id", "n_links"
    )
