"""Synthetic test data: text in invented languages, plus edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "kra skel vor drum gast hol ny brek tor sva".split(),
    "south": "mia lú pe chi ño ia bo za qué fi".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "  It's  padded,\tisn't it?\n\n  YES  ",
    "ÉTÉ été été İstanbul ΟΔΟΣ straße ́x",
    "no break   wide　space   \x1c\x1f \x85 é è",
    "数字 123 ４５ 3.14 😀👍🏽 \x00 nul",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|>",
    "?!... --- 42",
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "term row n_terms n_tokens score ids cell set_id band text_hash keep ticket place key0 hashes open".split()


def make_prose(seed: int, num_words: int, language: str = "north") -> str:
    """Generate random words of one to three syllables, with Zipf-distributed syllable frequencies."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with all edge cases, some prose, a very long text, a duplicate and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(seed, 10 * seed) for seed in range(1, 15)),
        make_prose(0, 30_000, "south"),
    ]
    return [*enumerate(texts), (4, texts[4]), (None, "nobody's text")]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that collide with internal column names."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )
