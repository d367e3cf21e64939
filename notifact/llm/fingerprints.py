"""Document fingerprints by consistent weighted sampling (Ioffe, ICDM 2010), using only built-in Spark functions.

For each sample and term, r and c are drawn from Gamma(2, 1) and b from Uniform(0, 1), all seeded by the term's
hash. A term with weight w has level t = floor(ln(w) / r + b) and key ln(c) - r * (t - b + 1), and the minimum
key is selected. Two texts select the same term and level with a probability equal to their generalised Jaccard
similarity: the sum of the minimum weights over the sum of the maximum weights.

Spark's logarithm is slow, so the gamma draws come from a fine-grained lookup table of the distribution's quantiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    get,
    length,
    lit,
    log,
    log1p,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
)

HEX_DIGITS_PER_SAMPLE = 8

_QUANTILE_BITS = 16
_NEWTON_STEPS = 5
# Spark disables whole-stage codegen for wider aggregates, and would then copy the quantiles for every term.
_MAX_COLUMNS = 100


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64, seed: int = 0
) -> DataFrame:
    """Return the `keys` and a `fingerprint` of each full `text`, with eight hexadecimal digits per sample.

    Terms are lowercase, whitespace-delimited words, weighted by term frequency. Equal texts have equal
    fingerprints, and all null or blank texts share one. Rows with equal keys, including null keys, are merged
    using each term's maximum weight, so duplicate rows have no effect. Other columns are ignored. Texts are
    aggregated map-side, and only fingerprints are shuffled. For more samples than one call allows, concatenate
    the fingerprints of several seeds.
    """
    if not 0 < samples <= _MAX_COLUMNS - len(keys):
        raise ValueError(f"samples must be from 1 to {_MAX_COLUMNS - len(keys)}.")
    key_aliases = [f"key{index}" for index in range(len(keys))]
    terms = _compute_term_weights(
        df.select(*keys, "text").toDF(*key_aliases, "text"), key_aliases
    )
    min_keys = (
        F.min(_minhash_key(seed * _MAX_COLUMNS + sample)) for sample in range(samples)
    )
    signatures = (
        terms.withColumns(_build_gamma_quantiles(df.sparkSession))
        .groupBy(*key_aliases)
        .agg(array(*min_keys).alias("keys"))
    )
    # A MinHash key is a function of its term and level, so its hash identifies both.
    digits = transform(
        "keys",
        lambda key: substring(
            lpad(F.hex(xxhash64(key)), 16, "0"), 1, HEX_DIGITS_PER_SAMPLE
        ),
    )
    return signatures.select(*key_aliases, lower(array_join(digits, ""))).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = sequence(lit(1), length(left), lit(HEX_DIGITS_PER_SAMPLE))
    left, right = left.cast("binary"), right.cast("binary")
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, HEX_DIGITS_PER_SAMPLE)
        == substring(right, pos, HEX_DIGITS_PER_SAMPLE),
    )
    return size(matches) / size(starts)


def _compute_term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct term of each text, with the log of its term frequency.

    Frequencies are the run lengths in the sorted term hashes. A text without terms produces one null term.
    """
    words = array_remove(split(lower(coalesce("text", lit(""))), r"\s+"), "")
    hashes = sort_array(transform(words, lambda word: xxhash64(word)))
    positions = sequence(lit(0), size("hashes"))
    run_boundaries = F.filter(
        positions, lambda pos: ~get("hashes", pos).eqNullSafe(get("hashes", pos - 1))
    )
    start = get("edges", col("run"))
    end = get("edges", col("run") + 1)
    run_indices = when(size("edges") > 0, sequence(lit(0), size("edges") - 2))
    return (
        texts.select(*keys, hashes.alias("hashes"))
        .withColumn("edges", run_boundaries)
        .withColumn("run", explode_outer(run_indices))
        .select(
            *keys,
            get("hashes", start).alias("term"),
            log(end - start).alias("log_weight"),
        )
    )


def _build_gamma_quantiles(spark: SparkSession) -> dict[str, Column]:
    """Build arrays of evenly spaced Gamma(2, 1) quantiles and their logarithms, as scalar subqueries evaluated once.

    The survival function (1 + x) * exp(-x) is inverted with Newton's method.
    """
    neg_log_survival = -log((col("id") + 0.5) / (1 << _QUANTILE_BITS))
    quantile = aggregate(
        array_repeat(neg_log_survival, _NEWTON_STEPS),
        neg_log_survival + sqrt(2 * neg_log_survival),
        lambda x, target: x - (x - log1p(x) - target) * (1 + x) / x,
    )
    table = spark.range(1 << _QUANTILE_BITS, numPartitions=1)
    return {
        name: table.agg(sort_array(collect_list(values.cast("float")))).scalar()
        for name, values in {"gamma": quantile, "log_gamma": log(quantile)}.items()
    }


def _minhash_key(sample: int) -> Column:
    """Compute a term's weighted MinHash key for one sample. A single hash supplies the bits for all three draws."""
    bits = f"xxhash64({sample:d}, term)"
    mask = (1 << _QUANTILE_BITS) - 1
    r = f"get(gamma, int({bits} & {mask}))"
    log_c = f"get(log_gamma, int(shiftright({bits}, {_QUANTILE_BITS}) & {mask}))"
    b = f"(shiftrightunsigned({bits}, 32) * {2.0**-32}D)"
    level = f"IF(log_weight = 0, 0, floor(log_weight / {r} + {b}))"
    return expr(f"{log_c} - {r} * ({level} - {b} + 1)")
