"""Workaround that keeps whole-stage codegen fast when a stage processes all twelve fields."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest


def force_codegen_split(value: Column) -> Column:
    """Return the same value, referenced twice so subexpression elimination evaluates it once in its own method.

    Spark otherwise generates one method for the whole stage. The JVM doesn't JIT-compile methods larger
    than 8,000 bytes, which makes a load about four times as slow.
    """
    return greatest(value, value)
