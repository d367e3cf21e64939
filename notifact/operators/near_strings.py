"""Find strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, overlay, sequence


def find_single_edit_links(strings: DataFrame) -> DataFrame:
    """Return (text, other) edges between distinct strings, with the connectivity of the edit-distance-1 graph.

    Each string is expanded into its single-character deletion variants. Strings that share a variant at the
    same position differ by one substitution; each is linked to the smallest of them, which connects the group
    with one edge per string. A variant that is itself an input string indicates an insertion.
    """
    texts = strings.toDF("text")
    deletion_variants = (
        texts.filter(col("text") != "")
        .select("text", explode(sequence(lit(1), length("text"))).alias("gap"))
        .withColumn("remainder", overlay("text", lit(""), "gap", 1))
    )
    representatives = (
        deletion_variants.groupBy("remainder", "gap")
        .agg(F.min("text").alias("other"), count("*").alias("strings"))
        .filter(col("strings") > 1)
    )
    substitutions = deletion_variants.join(
        representatives, ["remainder", "gap"]
    ).filter(col("text") != col("other"))
    insertions = deletion_variants.join(
        texts.toDF("remainder"), "remainder", "left_semi"
    )
    return substitutions.select("text", "other").union(
        insertions.select("text", "remainder")
    )
