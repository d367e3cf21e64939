"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into m segments and indexed by each. A code that differs from the query by more than r bits
in every segment is at least m * (r + 1) bits away. So once all segments have been searched to radius r, the
top k are final if the kth is nearer than that. Each step widens the search for the unfinished queries.

Spark hash-partitions the codes into shards and the queries into blocks (the `lane` column), both of bounded size,
and merges the results of every (shard, lane) tile. A query needs thousands of probes, so they are generated only
in the task that holds the shard's index.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    explode,
    isnan,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from notifact.llm.tasks import (
    lengths_to_offsets,
    prepare_workers,
    checkpoint_to_storage,
)

CODES_PER_SHARD = 1 << 18
QUERIES_PER_BLOCK = 1 << 16

_WORD_BITS = 64
# Segment widths target one code per bucket, while keeping the bucket table small enough for a dense array.
_SEGMENT_BITS = range(16, 23)
# Approximate number of probes or candidate codes that a task holds in memory at once.
_SEARCH_BATCH_SIZE = 1 << 17


class _Segment(NamedTuple):
    word: int
    shift: int
    width: int

    def of(self, codes: np.ndarray) -> np.ndarray:
        return (codes[self.word] >> self.shift) & ((1 << self.width) - 1)


def sign_code(vector: Column, bits: int) -> Column:
    """Pack a vector's first `bits` components into an array of 64-bit words, setting a bit for each positive one.

    A null vector yields a null code. Null, NaN or missing components yield a zero bit.
    """

    def encode_bit(value: Column, place: Column) -> Column:
        return when((value > 0) & ~isnan(value), _bit_mask(place)).otherwise(0)

    chunks = (
        F.slice(vector, start + 1, min(_WORD_BITS, bits - start))
        for start in range(0, bits, _WORD_BITS)
    )
    words = (
        aggregate(
            transform(chunk, encode_bit),
            _long_literal(0),
            lambda acc, x: acc.bitwiseOR(x),
        )
        for chunk in chunks
    )
    return when(vector.isNotNull(), array(*words))


def find_nearest_codes(
    items: DataFrame, queries: DataFrame, bits: int, k: int = 10
) -> DataFrame:
    """Return each query's `k` nearest items by Hamming distance, as (query_id, rank, neighbor_id, distance).

    Both inputs need an `id` and a `code` of `bits` bits, as produced by `sign_code`; other columns are ignored.
    The result is exact, with ties broken by the smaller id, and a query that is also an item matches itself.
    With fewer than `k` items, all are returned. Rows with a null id or code are dropped, and duplicate rows
    count once. Each distinct code is indexed once and searched for once, however many rows share it.
    """
    if k < 1 or bits < 1:
        raise ValueError("k and bits must be positive.")
    items, queries = (
        df.select(col("id").cast("long"), "code").dropna().distinct()
        for df in (items, queries)
    )
    ids_by_code = checkpoint_to_storage(
        _smallest_k_per_group(items, "code", col("id"), k).withColumnRenamed(
            "best", "ids"
        )
    )
    queries = checkpoint_to_storage(queries)
    query_codes = queries.select("code").distinct()
    spark = items.sparkSession
    num_codes = ids_by_code.count()
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = max(math.ceil(num_codes / CODES_PER_SHARD), math.isqrt(parallelism))
    num_query_blocks = max(
        math.ceil(queries.count() / QUERIES_PER_BLOCK),
        math.ceil(parallelism / num_shards),
    )
    segments = _plan_segments(bits, num_codes // num_shards)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            bucket_col, pmod(xxhash64("code"), lit(num_buckets)).cast("int")
        )
        return df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, segments, k)

    prepare_workers(spark)
    candidates = (
        bucket_and_replicate(ids_by_code, "shard", num_shards, "lane", num_query_blocks)
        .unionByName(
            bucket_and_replicate(
                query_codes, "lane", num_query_blocks, "shard", num_shards
            ),
            allowMissingColumns=True,
        )
        # The rows are small but CPU-intensive, so set the partition count explicitly regardless of data size.
        .repartition(2 * num_shards * num_query_blocks, "shard", "lane")
        .groupBy("shard", "lane")
        .applyInArrow(search, "query array<long>, distance int, ids array<long>")
        .select("query", "distance", explode("ids").alias("id"))
    )
    top_k = checkpoint_to_storage(
        _smallest_k_per_group(candidates, "query", struct("distance", "id"), k)
    )
    neighbors = queries.toDF("query_id", "query").join(top_k.hint("merge"), "query")
    return neighbors.select("query_id", posexplode("best")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.id").alias("neighbor_id"),
        "col.distance",
    )


def _search_tile(tile: pa.Table, segments: list[_Segment], k: int) -> pa.Table:
    """Return (query, distance, ids) for each query's `k` nearest items in a tile. Query rows have null `ids`.

    Ties go to the code with the smallest id, so a query's top `k` ids are among those of its top `k` codes.
    """
    items = tile.filter(tile["ids"].is_valid())
    queries = tile.filter(tile["ids"].is_null())
    items = items.take(pc.sort_indices(pc.list_element(items["ids"], 0)))
    k = min(k, len(items))
    top_k = np.empty(0, np.int64)
    if k and len(queries):
        top_k = _find_top_k_matches(
            _words(items, segments), _words(queries, segments), segments, k
        ).ravel()
    distances, item_indices = np.divmod(top_k, max(len(items), 1))
    query_codes = queries["code"].take(np.repeat(np.arange(len(queries)), k))
    return pa.table(
        {
            "query": query_codes,
            "distance": distances.astype(np.int32),
            "ids": items["ids"].take(item_indices),
        }
    )


def _words(table: pa.Table, segments: list[_Segment]) -> np.ndarray:
    """Return the codes as an array of shape (words, codes), masking out bits not covered by the segments."""
    masks = np.zeros((segments[-1].word + 1, 1), np.uint64)
    for segment in segments:
        masks[segment.word] |= ((1 << segment.width) - 1) << segment.shift
    return np.stack(
        [pc.list_element(table["code"], word).to_numpy() for word in range(len(masks))]
    ) & masks.view(np.int64)


def _find_top_k_matches(
    codes: np.ndarray, queries: np.ndarray, segments: list[_Segment], k: int
) -> np.ndarray:
    """Return each query's top `k` matches in order, encoded as distance * number of codes + code index."""
    num_codes = codes.shape[1]
    bits = sum(segment.width for segment in segments)
    indexes = [_SegmentIndex(codes, segment) for segment in segments]
    # Initialize each query with k distinct sentinel matches that are farther than any real code.
    top_k = np.tile((bits + 1) * num_codes + np.arange(k), (queries.shape[1], 1))
    stride = (bits + 2) * num_codes
    for step in range(bits + 1):
        # A code first seen at this step is at least `step` bits away.
        pending = np.flatnonzero(top_k[:, -1] // num_codes >= step)
        if not len(pending):
            break
        radius, segment_id = divmod(step, len(segments))
        for query_indices, code_indices, distances in indexes[segment_id].probe(
            queries, pending, radius, top_k[:, -1] // num_codes
        ):
            changed = np.unique(query_indices)[:, None]
            current_keys = (changed * stride + top_k[changed[:, 0]]).ravel()
            merged = np.unique(
                np.concatenate(
                    [
                        current_keys,
                        query_indices * stride + distances * num_codes + code_indices,
                    ]
                )
            )
            top_k[changed[:, 0]] = (
                merged[np.searchsorted(merged, changed * stride) + np.arange(k)]
                % stride
            )
    return top_k


class _SegmentIndex:
    """An index of a shard's codes, sorted by one segment, with the start offset of each segment value's bucket."""

    def __init__(self, codes: np.ndarray, segment: _Segment):
        self.segment = segment
        self.order = np.argsort(segment.of(codes))
        self.codes = codes.take(self.order, axis=1)
        self.sizes = np.bincount(
            segment.of(codes), minlength=1 << segment.width
        ).astype(np.int32)
        self.starts = lengths_to_offsets(self.sizes).astype(np.int32)
        self.set_bits = np.bitwise_count(np.arange(1 << segment.width, dtype=np.uint32))

    def probe(
        self,
        queries: np.ndarray,
        pending: np.ndarray,
        radius: int,
        max_distances: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query index, code index, distance) for codes exactly `radius` bits away in this segment.

        Codes whose full distance exceeds the query's entry in `max_distances` are filtered out.
        """
        flip_masks = np.flatnonzero(self.set_bits == radius)
        for batch in np.array_split(
            pending, len(pending) * len(flip_masks) // _SEARCH_BATCH_SIZE + 1
        ):
            buckets = self.segment.of(queries[:, batch])[:, None] ^ flip_masks
            sizes = self.sizes[buckets]
            candidate_counts = sizes.sum(axis=1)
            split_points = (
                np.flatnonzero(
                    np.diff(
                        lengths_to_offsets(candidate_counts)[:-1] // _SEARCH_BATCH_SIZE
                    )
                )
                + 1
            )
            for chunk in np.split(np.arange(len(batch)), split_points):
                query_indices = batch[chunk]
                counts = candidate_counts[chunk]
                lengths = sizes[chunk].ravel()
                rows = np.repeat(
                    self.starts[buckets[chunk].ravel()]
                    - lengths_to_offsets(lengths)[:-1],
                    lengths,
                )
                rows += np.arange(len(rows))
                distances = np.zeros(len(rows), np.int64)
                for code_words, query_words in zip(self.codes, queries):
                    distances += np.bitwise_count(
                        (
                            code_words[rows]
                            ^ np.repeat(query_words[query_indices], counts)
                        ).view(np.uint64)
                    )
                hits = np.flatnonzero(
                    distances <= np.repeat(max_distances[query_indices], counts)
                )
                yield query_indices[
                    np.searchsorted(np.cumsum(counts), hits, "right")
                ], self.order[rows[hits]], distances[hits]


def _smallest_k_per_group(
    df: DataFrame, group: str, value: Column, k: int
) -> DataFrame:
    """Collect each group's `k` smallest non-null values as `best`. Each task shuffles at most `k` rows per group."""
    row_number = F.row_number().over(
        Window.partitionBy(group).orderBy(value.asc_nulls_last())
    )
    top_k = df.withColumn("place", row_number).filter(col("place") <= k)
    return top_k.groupBy(group).agg(sort_array(collect_list(value)).alias("best"))


def _plan_segments(bits: int, num_codes: int) -> list[_Segment]:
    target_width = max(_SEGMENT_BITS[0], math.log2(max(num_codes, 1)))
    segments = []
    for word, start in enumerate(range(0, bits, _WORD_BITS)):
        used_bits = min(_WORD_BITS, bits - start)
        num_segments = max(
            round(used_bits / target_width), math.ceil(used_bits / _SEGMENT_BITS[-1])
        )
        boundaries = [used_bits * i // num_segments for i in range(num_segments + 1)]
        segments += [
            _Segment(word, low, high - low)
            for low, high in zip(boundaries, boundaries[1:])
        ]
    return segments


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", _long_literal(1), place)
