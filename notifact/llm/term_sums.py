"""Count corpus terms and aggregate per-term lookup values by document.

Term frequencies are highly skewed, so the lookup has two stages. A bounded number of the most frequent short
terms is broadcast, and the rest go through a shuffle join, where Spark can split skewed partitions.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from notifact.llm.tasks import (
    lengths_to_offsets,
    prepare_workers,
    checkpoint_to_storage,
    rebatch_by_text_size,
)
from notifact.llm.words import Terms

Splitter = Callable[[pa.Array], Terms]

# Both limits are needed to bound the broadcast size: in a script without spaces, one term can be a whole document.
MAX_BROADCAST_TERMS = 300_000
MAX_BROADCAST_TERM_BYTES = 64


def count_terms(texts: DataFrame, split: Splitter) -> DataFrame:
    """Count the `occurrences` of each distinct `term` in the non-null `text` column.

    All other columns must be boolean flags. Each becomes the term's count over the rows where the flag is true.
    """
    prepare_workers(texts.sparkSession)
    flag_cols = [name for name in texts.columns if name != "text"]
    count_cols = ["occurrences", *flag_cols]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            terms = split(batch["text"])
            flagged_codes = [
                terms.codes[batch[flag].to_numpy(zero_copy_only=False)[terms.rows]]
                for flag in flag_cols
            ]
            counts = [
                np.bincount(codes, minlength=len(terms.values))
                for codes in (terms.codes, *flagged_codes)
            ]
            yield pa.record_batch([terms.values, *counts], ["term", *count_cols])

    partial_counts = texts.mapInArrow(
        count_partition,
        ", ".join(["term string", *(f"{name} long" for name in count_cols)]),
    )
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def commonest(table: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` rows with the most `occurrences` from a materialized table, excluding singletons."""
    repeated_terms = table.filter(col("occurrences") > 1)
    frequency_bin = floor(log2("occurrences") * 4)
    min_bin, row_budget = None, limit
    for bin_id, n_rows in sorted(
        repeated_terms.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if n_rows > row_budget:
            break
        min_bin, row_budget = bin_id, row_budget - n_rows
    return (
        repeated_terms.filter(frequency_bin >= lit(min_bin)).toArrow().combine_chunks()
    )


def sum_term_values(texts: DataFrame, split: Splitter, table: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with its term count `n_terms` and the sums of its terms' lookup values.

    `table` must be materialized, with a unique `term` key, `occurrences`, and any long or double value columns.
    Terms missing from it contribute zero. Returns one row per input row.
    """
    prepare_workers(texts.sparkSession)
    passthrough_schema = texts.drop("text").schema
    value_schema = table.drop("term", "occurrences").schema
    short_terms = table.filter(
        octet_length(col("term").cast("string")) <= MAX_BROADCAST_TERM_BYTES
    )
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(
        commonest(short_terms, MAX_BROADCAST_TERMS).drop("occurrences")
    )

    def sum_broadcast_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sums = _sum_common_terms(split(batch["text"]), broadcast_terms.value)
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_schema.names} | sums
            )

    schema = (
        StructType([*passthrough_schema, *value_schema])
        .add("n_terms", LongType())
        .add("term", ArrayType(table.schema["term"].dataType))
        .add("frequency", ArrayType(IntegerType()))
    )
    partial_sums = checkpoint_to_storage(
        texts.mapInArrow(sum_broadcast_terms, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_sums = (
        partial_sums.select(
            "row", posexplode("term").alias("place", "term"), "frequency"
        )
        .select("row", "term", get("frequency", "place").alias("frequency"))
        .join(table, "term")
        .groupBy("row")
        .agg(
            *(
                F.sum(col(name) * col("frequency")).alias(f"rare_{name}")
                for name in value_schema.names
            )
        )
    )
    totals = [
        (col(name) + coalesce(f"rare_{name}", lit(0))).alias(name)
        for name in value_schema.names
    ]
    return partial_sums.join(rare_sums, "row", "left").select(
        *passthrough_schema.names, "n_terms", *totals
    )


def _sum_common_terms(
    terms: Terms, common_terms: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's sums over `common_terms`, its term count, and its unmatched terms with their frequencies."""
    n_texts = len(terms.lengths)
    lookup_indices = (
        pc.index_in(terms.values, value_set=common_terms["term"])
        .fill_null(-1)
        .to_numpy()[terms.codes]
    )
    sums = {}
    for name in common_terms.drop("term").column_names:
        values = np.append(common_terms[name].to_numpy(), 0)
        sums[name] = np.bincount(terms.rows, values[lookup_indices], n_texts).astype(
            values.dtype
        )

    unmatched = np.flatnonzero(lookup_indices < 0)
    rare_terms = terms.values.take(terms.codes[unmatched]).dictionary_encode()
    row_term_keys, frequencies = np.unique(
        terms.rows[unmatched] << 32 | rare_terms.indices.to_numpy(), return_counts=True
    )
    offsets = pa.array(
        lengths_to_offsets(np.bincount(row_term_keys >> 32, minlength=n_texts)),
        pa.int32(),
    )
    return sums | {
        "n_terms": terms.lengths,
        "term": pa.ListArray.from_arrays(
            offsets, rare_terms.dictionary.take(row_term_keys & 0xFFFFFFFF)
        ),
        "frequency": pa.ListArray.from_arrays(offsets, frequencies.astype(np.int32)),
    }
