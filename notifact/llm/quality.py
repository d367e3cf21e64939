"""Perplexity-based quality filter using a model trained on trusted text and per-language thresholds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    length,
    lit,
    log,
    log2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from notifact.llm.kneser_ney import train_ngram_model
from notifact.llm.tasks import checkpoint_to_storage, text_or_empty
from notifact.operators.joins import broadcast_if_small
from notifact.operators.ranking import histogram_percentiles

_BUCKETS_PER_HALVING = 16


@dataclass(frozen=True)
class QualityRules:
    """Settings for model training and threshold calibration.

    The model is trained on a hash-based sample of whole trusted texts, capped at a 50% sampling rate and
    `training_chars` characters. The rest are held out for calibration. A language's threshold is `tolerance` times
    the `percentile` of its held-out perplexities; below `min_documents`, the global threshold is a lower bound.
    A few rare words can inflate a short text's perplexity, so each text gets the surprisal budget of
    `spare_tokens` extra tokens.
    """

    order: int = 3
    training_chars: int = 6_000_000
    percentile: int = 99
    tolerance: float = 3.0
    min_documents: int = 100
    spare_tokens: int = 3

    def allowance(self) -> Column:
        """Return the factor by which `spare_tokens` scales a text's log-perplexity threshold."""
        return 1 + self.spare_tokens / col("n_tokens")


def classify_quality(
    documents: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return (doc_id, lang, text_hash, n_tokens, perplexity, threshold, keep) for each (doc_id, text, lang) row.

    `trusted_ids` holds the doc_id of known high-quality documents. A document is kept unless its perplexity
    exceeds its threshold or its text is null or blank. Rows with a null language use the global threshold.
    Languages with no held-out trusted text have no threshold and skip the perplexity check.

    Trusted texts are deduplicated. Duplicate rows and rows with a null id are classified normally, and
    other columns are ignored.
    """
    texts = documents.select(
        "doc_id", "lang", _text_hash().alias("text_hash"), text_or_empty()
    )
    trusted_hashes = checkpoint_to_storage(
        texts.filter(col("text").rlike(r"\S"))
        .select("doc_id", "text_hash", length("text").alias("chars"))
        .join(broadcast_if_small(trusted_ids.select("doc_id")), "doc_id", "left_semi")
        .select("text_hash", "chars")
        .distinct()
    )
    is_train = _sample_bucket().isin(
        _select_training_buckets(trusted_hashes, rules.training_chars)
    )
    train_hashes = checkpoint_to_storage(trusted_hashes.filter(is_train))
    train_texts = texts.filter(is_train).join(
        broadcast_if_small(train_hashes), "text_hash", "left_semi"
    )
    model = train_ngram_model(
        checkpoint_to_storage(train_texts.select("text").distinct()), rules.order
    )

    log_perplexity = -col("log_prob") / col("n_tokens")
    scores = checkpoint_to_storage(
        model.score(texts)
        .withColumn("perplexity", exp(log_perplexity))
        .drop("log_prob")
    )
    held_out = scores.join(
        broadcast_if_small(trusted_hashes.filter(~is_train)), "text_hash", "left_semi"
    )
    thresholds, global_threshold = _compute_thresholds(
        held_out.dropDuplicates(["lang", "text_hash"]), rules
    )

    base_threshold = when(col("lang").isNull(), global_threshold).otherwise(
        col("threshold")
    )
    threshold = F.pow(base_threshold, rules.allowance())
    within_threshold = coalesce(col("perplexity") <= col("threshold"), lit(True))
    return (
        scores.join(broadcast_if_small(thresholds), "lang", "left")
        .select(*scores.columns, threshold.alias("threshold"))
        .withColumn("keep", (col("n_tokens") > 1) & within_threshold)
    )


def drop_low_quality(
    documents: DataFrame, trusted_ids: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop documents rejected by `classify_quality`, preserving all input columns."""
    classified = classify_quality(documents, trusted_ids, rules)
    rejected = checkpoint_to_storage(
        classified.filter(~col("keep")).select("doc_id", "lang", "text_hash")
    )
    join_conditions = [
        documents[name].eqNullSafe(rejected[name]) for name in ("doc_id", "lang")
    ]
    return documents.join(
        broadcast_if_small(rejected),
        [*join_conditions, _text_hash() == rejected["text_hash"]],
        "left_anti",
    )


def _text_hash() -> Column:
    return xxhash64("text")


def _sample_bucket() -> Column:
    """Assign each text a sampling bucket by hash. Buckets shrink geometrically, so a few cover any corpus size."""
    uniform = (shiftrightunsigned("text_hash", 11) + 1) / float(1 << 53)
    return floor(-log2(uniform) * _BUCKETS_PER_HALVING)


def _select_training_buckets(trusted_hashes: DataFrame, char_budget: int) -> list[int]:
    """Select buckets from the lower half of the hash range, totaling at most `char_budget` characters."""
    bucket_sizes = (
        trusted_hashes.filter(_sample_bucket() >= _BUCKETS_PER_HALVING)
        .groupBy(_sample_bucket())
        .sum("chars")
    )
    buckets = []
    for bucket, n_chars in sorted(bucket_sizes.collect(), reverse=True):
        if n_chars <= char_budget:
            buckets.append(bucket)
            char_budget -= n_chars
    return buckets


def _compute_thresholds(
    held_out: DataFrame, rules: QualityRules
) -> tuple[DataFrame, Column]:
    """Return (lang, threshold) rows and the global threshold. Perplexities are binned at 1% resolution."""
    perplexity_bin = ceil(log("perplexity") / rules.allowance() * 100).alias("level")
    histogram = checkpoint_to_storage(
        held_out.groupBy("lang", perplexity_bin).agg(count("*").alias("records"))
    )
    global_histogram = histogram.groupBy("level").agg(F.sum("records").alias("records"))
    percentiles = {"cut": rules.percentile}
    global_cutoff = lit(
        histogram_percentiles(global_histogram, [], "level", percentiles).first()["cut"]
    ).cast("long")

    def to_threshold(cutoff: Column) -> Column:
        return exp(cutoff / 100) * rules.tolerance

    adjusted_cutoff = when(
        col("records") < rules.min_documents, greatest("cut", global_cutoff)
    ).otherwise(col("cut"))
    language_cutoffs = histogram_percentiles(histogram, ["lang"], "level", percentiles)
    return language_cutoffs.select(
        "lang", to_threshold(adjusted_cutoff).alias("threshold")
    ), to_threshold(global_cutoff)
