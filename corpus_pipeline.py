"""Convert raw documents to training sequences: filter by quality and language, deduplicate, and pack.

Each stage takes (spark, docs, sf_dir). Its output is checkpointed to shared storage and read back by the next
stage, so losing an executor reruns a few tasks but never an earlier stage. See the operators' docstrings for
how nulls, empty texts and duplicate rows are handled. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from notifact.llm import jaccard_join, language_id, packing, quality
from notifact.llm.plans import read_corpus_table, get_trusted_document_ids
from notifact.llm.tasks import checkpoint_to_storage
from notifact.llm.vocabularies import get_vocabulary_path


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and those with far lower likelihood than trusted documents in their language."""
    return quality.drop_low_quality(docs, get_trusted_document_ids(spark, sf_dir))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the documents' own labels and drop texts that match no known language."""
    return language_id.drop_unidentified(docs, language_id.train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, words=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per chunk with its token ids and position."""
    return packing.explode_pieces(
        packing.pack_documents(docs, get_vocabulary_path("byte_bpe_50k.json"))
    )


STAGES = [
    ("quality", keep_fluent),
    ("language", keep_identified),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
