"""Per-document token counts, computed without materializing each document's token ids."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from notifact.llm.tasks import checkpoint_to_storage, text_or_empty
from notifact.llm.term_sums import Splitter, count_terms, sum_term_values
from notifact.llm.vocabularies import (
    iter_encodings,
    is_plain_byte_level,
    load_tokenizer,
)
from notifact.llm.words import space_led_words, words


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) with the UTF-8 size and token count of each `text`.

    Each distinct pre-token in the corpus is tokenized once. The resulting counts are joined to each
    document's pre-token frequencies and summed. No special tokens are added, but one that appears literally
    in a text is counted as that token.

    Returns one row per input row, including duplicates and null ids. Null text is treated as empty and has
    no tokens. Other columns are ignored. Raises ValueError if the tokenizer's tokens can span words.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    splitter = _pre_token_splitter(tokenizer)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("long")
    def count_subwords(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            [
                len(encoding)
                for encoding in iter_encodings(broadcast_tokenizer.value, pre_tokens)
            ],
            pa.int64(),
        )

    texts = documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text_or_empty(),
    )
    term_token_counts = checkpoint_to_storage(
        count_terms(texts.select("text"), splitter).withColumn(
            "n_tokens", count_subwords("term")
        )
    )
    return sum_term_values(texts, splitter, term_token_counts).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _pre_token_splitter(tokenizer: Tokenizer) -> Splitter:
    """Return a splitter that only splits where the tokenizer does, so parts can be tokenized independently."""
    if is_plain_byte_level(tokenizer):
        return space_led_words
    probes = pa.array(["a", "b.", "7", "?", " a\tb. ?\n\n7\v7\fa\r\n a b.  "])
    a_ids, b_ids, digit_ids, punct_ids, combined_ids = (
        encoding.ids for encoding in iter_encodings(tokenizer, probes)
    )
    if (
        combined_ids
        != a_ids + b_ids + punct_ids + digit_ids + digit_ids + a_ids + a_ids + b_ids
    ):
        raise ValueError(
            "The tokenizer must be byte-level, or split at white space and drop it."
        )
    return words
