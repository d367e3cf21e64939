"""Language identification by cross-parsing: predict the language whose sample encodes a text in the fewest bits."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    explode,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from notifact.llm.cross_parsing import TextChunks, SuffixAutomaton, normalize_letters
from notifact.llm.tasks import prepare_workers, slice_bounds, checkpoint_to_storage
from notifact.operators.joins import broadcast_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 250

_PASSAGE_CHARS = 128
_LETTER_PATTERN = r"\p{L}"


class LanguageModel:
    """A language classifier with one suffix automaton per language, built from sample text."""

    def __init__(self, samples: Mapping[str, bytes]):
        self.languages = sorted(samples)
        self._automata = [
            SuffixAutomaton(samples[language]) for language in self.languages
        ]

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of `lang_pred` and `score`, computed over the full text.

        The score, from 0 to 1, is the fraction of bits that the best language saves over the second best. Ties
        are broken alphabetically and score 0. A text that is null or has no letters is labelled `und` with a
        score of 0, as is every text if the model has no languages.
        """
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.predict(texts.fill_null(""))

        return when(text.rlike(_LETTER_PATTERN), predict(text)).otherwise(undetermined)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.empty(len(texts), np.int64)
        scores = np.empty(len(texts))
        for rows in slice_bounds(texts):
            chunks = TextChunks(*normalize_letters(texts[rows]))
            bit_costs = [
                automaton.phrase_counts(chunks) * automaton.bits_per_phrase
                for automaton in self._automata
            ]
            label_ids[rows] = np.argmin(bit_costs, axis=0)
            # Use the best language's worst-case cost (one phrase per byte) as a fallback for the second-best cost.
            bits_per_phrase = np.array(
                [automaton.bits_per_phrase for automaton in self._automata]
            )
            best, second_best = np.sort(
                [*bit_costs, chunks.lengths * bits_per_phrase[label_ids[rows]]], axis=0
            )[:2]
            scores[rows] = 1 - best / second_best
        return pa.StructArray.from_arrays(
            [pa.array(self.languages).take(label_ids), scores], ["lang_pred", "score"]
        )


def train_language_model(
    labelled: DataFrame, sample_documents: int = 1000, sample_bytes: int = 32_000
) -> LanguageModel:
    """Train a model on the (text, lang) rows that have a non-null language and at least one letter.

    The sample is bounded: per language, at most `sample_bytes` of passages, selected by hash from anywhere in
    at most `sample_documents` distinct texts. Duplicates therefore count once, and row order doesn't matter.
    Raises ValueError for more than `MAX_LANGUAGES` languages, which bounds the data collected and broadcast.
    """
    valid_rows = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    texts = valid_rows.select("lang", xxhash64("text").alias("ticket"), "text")
    # Keep one text per hash bucket, which spreads sampling across many tasks even for a single language.
    buckets = texts.groupBy("lang", pmod("ticket", lit(sample_documents)).alias("slot"))
    sampled_hashes = checkpoint_to_storage(buckets.agg(F.min("ticket").alias("ticket")))
    if sampled_hashes.agg(count_distinct("lang")).first()[0] > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")

    sample = (
        texts.join(broadcast_if_small(sampled_hashes), ["lang", "ticket"], "left_semi")
        .select(
            "lang",
            explode(
                regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
            ).alias("text"),
        )
        .filter(col("text").rlike(_LETTER_PATTERN))
        .groupBy(
            "lang",
            pmod(xxhash64("text"), lit(4 * sample_bytes // _PASSAGE_CHARS + 1)).alias(
                "slot"
            ),
        )
        .agg(min_by("text", xxhash64("text")).alias("text"))
    )
    passages_by_language = defaultdict(list)
    for language, _, passage in sorted(sample.collect()):
        passages_by_language[language].append(passage)
    return LanguageModel(
        {
            language: normalize_letters(pa.array(passages))[0][:sample_bytes].tobytes()
            for language, passages in passages_by_language.items()
        }
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the `lang_pred` and `score` columns; see `LanguageModel.prediction`.

    Only `text` is read. All rows are preserved, including duplicates, and no shuffle is needed.
    """
    scored = documents.withColumn(
        "lang_pred", model.prediction(documents.sparkSession, col("text"))
    )
    return scored.withColumn("score", col("lang_pred.score")).withColumn(
        "lang_pred", col("lang_pred.lang_pred")
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.01
) -> DataFrame:
    """Keep the documents whose predicted language scores at least `min_score`, preserving all columns.

    This drops null texts, texts without letters, and texts that match no language better than another,
    such as those in an unseen script. A model with no languages can only drop the first two kinds.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(_LETTER_PATTERN))
    return documents.filter(
        model.prediction(documents.sparkSession, col("text"))["score"] >= min_score
    )
