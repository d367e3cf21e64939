"""Score documents by subword lattice likelihood, with an add-one smoothed word model as the baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, lit, log10

from notifact.llm.lattice import Lattice, PieceModel
from notifact.llm.tasks import checkpoint_to_storage, text_or_empty
from notifact.llm.term_sums import count_terms, sum_term_values
from notifact.llm.words import lower_case_words


def score_documents(
    documents: DataFrame, model: PieceModel, held_out: Column, calibrations: int = 1
) -> DataFrame:
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Tokens are the ASCII-lowercased words of `text` plus an end token. `score` is the log10 probability of the
    text, marginalized over all subword segmentations. Each distinct word is scored once for the whole corpus.
    Before scoring, `calibrations` expectation-maximization (EM) steps adapt the model to the training rows
    (those not `held_out`); pass 0 to use the vocabulary's original scores. `base_score` is the log10 probability
    under add-one smoothed training counts. `train_tokens` is the total number of training tokens, and
    `n_known` is the number of the document's tokens seen in training.

    Null text is treated as empty and has only the end token. Rows with a null `held_out` are used for training.
    Duplicate rows are all counted and returned, and other columns are ignored.
    """
    texts = documents.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), text_or_empty()
    )
    word_counts = checkpoint_to_storage(
        count_terms(
            texts.select("text", (~col("held_out")).alias("learnt")), lower_case_words
        )
    )
    n_train_docs = texts.filter(~col("held_out")).count()
    n_train_words, vocab_size = word_counts.agg(
        coalesce(F.sum("learnt"), lit(0)), count_if(col("learnt") > 0)
    ).first()
    n_train_tokens = n_train_words + n_train_docs
    denominator = n_train_tokens + vocab_size + bool(n_train_docs) + 1
    for _ in range(calibrations):
        model = _run_em_step(model, word_counts, n_train_docs)

    word_scores = word_counts.select(
        "term",
        "occurrences",
        (col("learnt") > 0).cast("long").alias("n_known"),
        log10((col("learnt") + 1) / denominator).alias("base_score"),
        _word_score(word_counts, model).alias("score"),
    )
    return sum_term_values(
        texts, lower_case_words, checkpoint_to_storage(word_scores)
    ).select(
        "doc_id",
        "held_out",
        (col("n_terms") + 1).alias("n_tokens"),
        (col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("base_score") + math.log10((n_train_docs + 1) / denominator)).alias(
            "base_score"
        ),
        (col("score") + model.end_log_prob / math.log(10)).alias("score"),
    )


def _word_score(word_counts: DataFrame, model: PieceModel) -> Column:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def log10_likelihood(terms: pa.Array) -> pa.Array:
        return pa.array(
            Lattice(broadcast_model.value, terms).log_likelihoods() / math.log(10)
        )

    return log10_likelihood(word_counts["term"])


def _run_em_step(
    model: PieceModel, word_counts: DataFrame, n_end_tokens: int
) -> PieceModel:
    """Run one EM step. Only one aggregated count per vocabulary piece is collected to the driver."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value.log_probs))
        for batch in batches:
            counts += Lattice(broadcast_model.value, batch["term"]).expected_uses(
                batch["learnt"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = (
        word_counts.filter(col("learnt") > 0)
        .select("term", "learnt")
        .mapInArrow(run_e_step, "piece long, uses double")
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.append(np.zeros(len(model.spellings)), n_end_tokens)
    piece_counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return model.updated(piece_counts)
