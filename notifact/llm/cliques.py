"""Detection of near-duplicate cliques in oversized buckets, without pairwise comparison.

A bucket's core C is the set of shingles found in the majority of a small sample of its members. If two sets
together lack m core shingles and have e others, their intersection is at least |C| - m and their union at most
|C| + e. So they reach the Jaccard threshold t if m + t * e <= (1 - t) * |C|, and the sets that each use at most
half of that budget form a clique. The bound holds for any core; a poor one only leaves more pairs to compare.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, lit, pmod, struct, xxhash64

from notifact.llm.tasks import checkpoint_to_storage
from notifact.llm.tiles import count_overlaps
from notifact.operators.joins import broadcast_if_small

_CORE_SAMPLE_SIZE = 15


def find_clique_links(
    bucket_members: DataFrame,
    with_shingles: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> DataFrame:
    """Return (set_id, linked_to, n_links) for each set in a clique.

    `linked_to` is the clique's lowest set_id, and `n_links` counts the documents in the clique's other sets.

    `bucket_members` has a row for each set in each oversized bucket (`cell`), with the bucket's `size`. A set is
    compared only with the core of its largest bucket, so cliques don't overlap. `with_shingles` adds the
    `shingles` column to materialized sets.
    """

    @arrow_udf("long")
    def overlap(sets: pa.Array, cores: pa.Array) -> pa.Array:
        return pa.array(
            [
                count_overlaps(shingles, [core])[0]
                for shingles, core in zip(
                    _decode_shingle_sets(sets), _decode_shingle_sets(cores)
                )
            ],
            pa.int64(),
        )

    largest_bucket = F.max(struct("size", "cell"))["cell"].alias("cell")
    assignments = checkpoint_to_storage(
        bucket_members.groupBy("doc_id", "set_id", "n_shingles", "copies").agg(
            largest_bucket
        )
    )
    sample_groups = assignments.groupBy(
        "cell", pmod(xxhash64("set_id"), lit(_CORE_SAMPLE_SIZE))
    )
    sampled_sets = checkpoint_to_storage(
        sample_groups.agg(F.min(struct("set_id", "doc_id")).alias("voter")).select(
            "cell", "voter.*"
        )
    )
    samples_by_bucket = with_shingles(sampled_sets).distinct().groupBy("cell")
    cores = checkpoint_to_storage(
        samples_by_bucket.applyInArrow(
            _compute_core_shingles, "cell long, core_size long, core binary"
        )
    )

    with_core_size = assignments.join(broadcast_if_small(cores.drop("core")), "cell")
    candidates = checkpoint_to_storage(
        with_core_size.filter(
            _is_close_to_core(least("n_shingles", "core_size"), threshold)
        )
    )
    # Mark the UDF nondeterministic, or Spark would try to push it into the join condition.
    overlap_size = overlap.asNondeterministic()("shingles", "core")
    clique_members = checkpoint_to_storage(
        with_shingles(candidates)
        .join(broadcast_if_small(cores.drop("core_size")), "cell")
        .filter(_is_close_to_core(overlap_size, threshold))
        .select("cell", "set_id", "copies")
        .distinct()
    )
    cliques = checkpoint_to_storage(
        clique_members.groupBy("cell").agg(
            F.min("set_id").alias("linked_to"), F.sum("copies").alias("total")
        )
    )
    link_count = (col("total") - col("copies")).alias("n_links")
    return clique_members.join(broadcast_if_small(cliques), "cell").select(
        "set_id", "linked_to", link_count
    )


def _is_close_to_core(overlap_size: Column, threshold: Fraction) -> Column:
    """Check whether a set sharing `overlap_size` shingles with the core uses at most half of the mismatch budget."""
    numerator, denominator = threshold.as_integer_ratio()
    mismatch_cost = (
        denominator * col("core_size")
        + numerator * col("n_shingles")
        - (denominator + numerator) * overlap_size
    )
    return 2 * mismatch_cost <= (denominator - numerator) * col("core_size")


def _compute_core_shingles(voters: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        np.concatenate(_decode_shingle_sets(voters["shingles"])), return_counts=True
    )
    core = shingles[2 * counts > len(voters)]
    return pa.table(
        {"cell": voters["cell"][:1], "core_size": [len(core)], "core": [core.tobytes()]}
    )


def _decode_shingle_sets(sets: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in sets.to_pylist()]
