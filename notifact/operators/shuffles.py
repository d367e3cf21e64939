"""Repartitioning with bit-packed integer columns to reduce shuffle size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)

_WORD_BITS = 64


def packed_repartition(
    df: DataFrame, keys: Sequence[str], bit_widths: Mapping[str, int]
) -> DataFrame:
    """Return the same rows as `df.repartition(*keys)`, using bit packing to reduce shuffle size.

    Compressed shuffle size grows with each position at which a row differs from earlier rows, so the low bits of
    the columns in `bit_widths` are packed into one 64-bit word. These must be non-key integer columns. High bits
    and nulls stay in the original columns, so a value that exceeds its bit width takes more space but is preserved.
    """
    if sum(bit_widths.values()) > _WORD_BITS:
        raise ValueError(f"At most {_WORD_BITS} bits can be packed.")
    low_bit_cols = []
    high_bit_cols = {}
    unpacked_cols = {}
    for (name, width), offset in zip(
        bit_widths.items(), accumulate(bit_widths.values(), initial=0)
    ):
        value = col(name).cast("long")
        mask = (1 << width) - 1
        low_bit_cols.append(shiftleft(coalesce(value, lit(0)).bitwiseAND(mask), offset))
        high_bit_cols[name] = shiftright(value, width)
        low_bits = shiftrightunsigned("low_bits", offset).bitwiseAND(mask)
        unpacked_cols[name] = (
            shiftleft(name, width).bitwiseOR(low_bits).cast(df.schema[name].dataType)
        )
    packed_df = df.withColumn(
        "low_bits", reduce(lambda a, b: a.bitwiseOR(b), low_bit_cols)
    ).withColumns(high_bit_cols)
    return packed_df.repartition(*keys).withColumns(unpacked_cols).drop("low_bits")
