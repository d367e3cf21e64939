"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) stored in a Spark table.

Tokens are unnormalized words. Consecutive repeats of a word are distinguished by their position in the run, so
that repetitive text is as unlikely as it is in the training data, however common the word.

The table stores one value per n-gram: its contribution to the log probability of its last word, plus the
log of its back-off weight for the next word. A text's log probability is then a plain sum over its n-grams
found in the table, which a join can compute shard by shard.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    log,
    log1p,
    shiftleft,
    shiftrightunsigned,
)

from notifact.functions.measures import sum_columns
from notifact.llm.tasks import (
    prepare_workers,
    checkpoint_to_storage,
    rebatch_by_text_size,
)
from notifact.llm.term_sums import sum_term_values
from notifact.llm.words import Terms, hash_words, mix64
from notifact.operators.frames import union_by_name

# The lowest order is interpolated with a uniform distribution over a vocabulary of this size.
VOCABULARY_SIZE = 1 << 32

# Fallback discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_BEGIN, _END, _REPEAT = mix64(np.array([1, 2, 3], np.uint64))
_HASH_ROTATION_BITS = 13
_FILTER_INDEX_BITS = 20
_FILTER_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class NgramModel:
    """A checkpointed table of (term, occurrences, log_prob), plus a baseline log probability added per token."""

    table: DataFrame
    order: int
    log_prob_per_token: float

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace the non-null `text` column with `n_tokens` (including the end token) and `log_prob` (natural log).

        Most n-grams of a text aren't in the model. A fixed-size Bloom filter keeps them out of the join.
        """
        bloom_filter = texts.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(self.table)
        )
        order = self.order

        def extract_candidate_ngrams(batch: pa.Array) -> Terms:
            histories, rows, _ = _build_token_contexts(batch, order)
            keys, key_rows, key = [], [], np.uint64(0)
            for lag, word in enumerate(histories):
                rotation = lag * _HASH_ROTATION_BITS % 64
                key = key ^ (word << rotation | word >> (-rotation % 64))
                hits = np.flatnonzero(_may_contain(bloom_filter.value, key))
                keys.append(key[hits])
                key_rows.append(rows[hits])
            candidates = pa.array(np.concatenate(keys).view(np.int64))
            return Terms(
                candidates,
                np.arange(len(candidates)),
                np.concatenate(key_rows),
                np.bincount(rows) - 1,
            )

        sums = sum_term_values(
            texts, extract_candidate_ngrams, self.table
        ).withColumnRenamed("n_terms", "n_tokens")
        return sums.withColumn(
            "log_prob", col("log_prob") + col("n_tokens") * self.log_prob_per_token
        )


def train_ngram_model(texts: DataFrame, order: int = 3) -> NgramModel:
    """Train a model on the non-null `text` column. Empty input yields a uniform distribution over words."""
    if order < 1:
        raise ValueError("order must be positive.")
    word_cols = [f"w{lag}" for lag in range(order)]
    counts = checkpoint_to_storage(
        _compute_adjusted_counts(_extract_ngrams(texts, word_cols), word_cols)
    )
    discounts, count_totals, discount_totals = _compute_discount_stats(counts, order)
    discount = get(
        lit([value for level in discounts for value in level]),
        expr("3 * n + least(count, 3) - 4"),
    )
    counts = counts.withColumn("discount", discount)
    contexts = checkpoint_to_storage(
        counts.filter(col("n") > 1)
        .groupBy("context")
        .agg(
            F.sum("count").alias("total"),
            (F.sum("discount") / F.sum("count")).alias("backoff"),
        )
    )

    unseen_prob = (
        discount_totals[0] / count_totals[0] if count_totals[0] else 1.0
    ) / VOCABULARY_SIZE
    discounted_prob = (col("count") - col("discount")) / col("total")
    level = counts.filter(col("n") == 1).withColumns(
        {"total": lit(count_totals[0]), "inherited": lit(unseen_prob)}
    )
    contributions = [
        contexts.select(col("context").alias("term"), log("backoff").alias("log_prob"))
    ]
    for n in range(1, order + 1):
        log_prob_delta = log1p(discounted_prob / col("inherited"))
        contributions.append(
            level.select("term", "occurrences", log_prob_delta.alias("log_prob"))
        )
        lower_order = level.select(
            col("term").alias("suffix"),
            (discounted_prob + col("inherited")).alias("lower"),
        )
        level = (
            counts.filter(col("n") == n + 1)
            .join(contexts, "context")
            .join(lower_order, "suffix")
        )
        level = level.withColumn("inherited", col("backoff") * col("lower"))

    # The start of a text is the only context that isn't also an n-gram, and it occurs in every text.
    occurrences = coalesce(F.sum("occurrences"), lit(count_totals[-1])).alias(
        "occurrences"
    )
    table = (
        union_by_name(contributions)
        .groupBy("term")
        .agg(occurrences, F.sum("log_prob").alias("log_prob"))
    )
    return NgramModel(checkpoint_to_storage(table), order, math.log(unseen_prob))


def _build_token_contexts(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return, for each token position, the tokens at lags 0 to `order` - 1, its row, and whether it is predicted."""
    hashes, _, offsets = hash_words(texts)
    boundaries = np.stack([offsets[:-1], offsets[1:]], axis=1).ravel()
    tokens = np.insert(hashes, boundaries, np.tile([_BEGIN, _END], len(texts)))
    positions = np.arange(len(tokens))
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets) + 2)
    run_starts = np.maximum.accumulate(
        np.where(tokens != np.roll(tokens, 1), positions, 0)
    )
    tokens += (positions - run_starts).astype(np.uint64) * _REPEAT
    text_starts = (offsets[:-1] + 2 * np.arange(len(texts)))[rows]
    return (
        [tokens[np.maximum(positions - lag, text_starts)] for lag in range(order)],
        rows,
        positions > text_starts,
    )


def _extract_ngrams(texts: DataFrame, word_cols: Sequence[str]) -> DataFrame:
    """Return one row per token, with the token in `w0`, the previous token in `w1`, and so on."""
    prepare_workers(texts.sparkSession)

    def iter_ngram_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            histories, _, is_predicted = _build_token_contexts(
                batch["text"], len(word_cols)
            )
            yield pa.record_batch(
                [word[is_predicted].view(np.int64) for word in histories], word_cols
            )

    return texts.select("text").mapInArrow(
        iter_ngram_batches, ", ".join(f"{word} long" for word in word_cols)
    )


def _compute_adjusted_counts(ngrams: DataFrame, word_cols: Sequence[str]) -> DataFrame:
    """Count n-grams of every order `n`. Lower orders use continuation counts (distinct preceding words) as `count`."""
    level = ngrams.groupBy(*word_cols).agg(
        F.count("*").alias("count"), F.count("*").alias("occurrences")
    )
    levels = []
    for n in range(len(word_cols), 0, -1):
        keys = {
            "term": _ngram_hash(word_cols[:n]),
            "context": _ngram_hash(word_cols[1:n]),
            "suffix": _ngram_hash(word_cols[: n - 1]),
        }
        levels.append(level.withColumns({"n": lit(n)} | keys).drop(*word_cols))
        level = level.groupBy(*word_cols[: n - 1]).agg(
            F.count("*").alias("count"), *sum_columns("occurrences")
        )
    return union_by_name(levels)


def _ngram_hash(word_cols: Sequence[str]) -> Column:
    """Hash an n-gram by XORing its word hashes, each rotated in proportion to its distance from the end."""
    rotations = (
        (word, lag * _HASH_ROTATION_BITS % 64) for lag, word in enumerate(word_cols)
    )
    rotated = (
        shiftleft(word, shift).bitwiseOR(shiftrightunsigned(word, -shift % 64))
        for word, shift in rotations
    )
    return reduce(lambda acc, word: acc.bitwiseXOR(word), rotated, lit(0).cast("long"))


def _compute_discount_stats(
    counts: DataFrame, order: int
) -> tuple[list[Sequence[float]], list[int], list[float]]:
    """Return, per order, the discounts for counts of 1, 2 and 3+, the total count, and the total discount."""
    counts_of_counts = np.zeros((order, 5), np.int64)
    count_totals = [0] * order
    histogram = counts.groupBy("n", least("count", lit(5))).agg(
        F.count("*"), F.sum("count")
    )
    for n, count, num_ngrams, total in histogram.collect():
        counts_of_counts[n - 1, count - 1] = num_ngrams
        count_totals[n - 1] += total
    discounts = [estimate_discounts(level.tolist()) for level in counts_of_counts]
    return (
        discounts,
        count_totals,
        [
            float(level @ [*d, d[2], d[2]])
            for level, d in zip(counts_of_counts, discounts)
        ],
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    n = counts_of_counts
    if not all(n[:4]):
        return _DEFAULT_DISCOUNTS
    y = n[0] / (n[0] + 2 * n[1])
    discounts = [
        count - (count + 1) * y * n[count] / n[count - 1] for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _build_bloom_filter(table: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each term sets a few bits of the 64-bit word indexed by its top bits."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(term, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    index = shiftrightunsigned("term", 64 - _FILTER_INDEX_BITS).alias("index")
    nonzero_words = (
        table.groupBy(index).agg(bit_or(expr(mask_expr)).alias("bits")).toArrow()
    )
    words = np.zeros(1 << _FILTER_INDEX_BITS, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _may_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter[(keys >> (64 - _FILTER_INDEX_BITS)).view(np.int64)]
    return (
        reduce(
            np.bitwise_and, (words >> (keys >> shift & 63) for shift in _FILTER_SHIFTS)
        )
        & 1
        == 1
    )
