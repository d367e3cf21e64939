"""A blocked Bloom filter that separates out rows that cannot match in a join, without shuffling them."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from notifact.session import scratch_table

# The filter is broadcast, so it is capped at 32 MB. The false positive rate rises beyond 20 million keys.
MAX_BLOOM_BLOCKS = 1 << 18

_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 80


class BloomSplit(NamedTuple):
    suspects: DataFrame
    others: DataFrame


def split_by_bloom_filter(
    df: DataFrame, join_key: Column, keys_df: DataFrame
) -> BloomSplit:
    """Split rows by whether their `join_key` might be in `keys_df`.

    `keys_df` must be materialized and have a single column of exactly the same type as `join_key`.
    `suspects` contains every matching row plus false positives (about 1% of the rest), so an exact join must follow.
    """
    num_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, MAX_BLOOM_BLOCKS)
    key_hash = col("sieve_hash")
    block_index = shiftrightunsigned(key_hash, 28) % num_blocks
    word_index = (
        shiftrightunsigned(key_hash, 24).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int")
    )
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast("long"), p) for p in bit_positions),
    )

    masks_df = keys_df.select(xxhash64(*keys_df.columns).alias("sieve_hash")).select(
        block_index, word_index, mask
    )
    word_aggs = (
        expr(f"bit_or(IF(word = {i}, mask, 0))") for i in range(_WORDS_PER_BLOCK)
    )
    bloom_df = (
        masks_df.toDF("sieve_block", "word", "mask")
        .groupBy("sieve_block")
        .agg(array(*word_aggs).alias("sieve_words"))
    )
    probe_df = df.withColumn("sieve_hash", xxhash64(join_key))
    probe_df = probe_df.join(
        broadcast(scratch_table(bloom_df)), block_index == col("sieve_block"), "left"
    )
    might_match = get("sieve_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
    return BloomSplit(
        probe_df.filter(might_match).select(df.columns),
        probe_df.filter(~might_match).select(df.columns),
    )
