"""Entry points that take (spark, data_dir) and run the corpus operators on full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, crc32, octet_length, sha2

from notifact.llm import (
    byte_bpe,
    hamming_search,
    jaccard_join,
    language_id,
    lm_scoring,
    packing,
    quality,
    token_counts,
    warc,
)
from notifact.llm.lattice import PieceModel
from notifact.llm.vocabularies import get_vocabulary_path
from notifact.session import create_scratch_folder

CONTEXT_TOKENS = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_trusted_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labeled high quality and not flagged as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for membership in `fold`, assigned deterministically by hashing `doc_id`."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 20th embedding among all embeddings, by sign-bit Hamming distance."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    n_bits = embeddings.agg(F.max(array_size("embedding"))).first()[0] or 1
    codes = embeddings.select(
        "vec_id", hamming_search.sign_code(col("embedding"), n_bits)
    ).toDF("id", "code")
    return hamming_search.find_nearest_codes(
        codes, codes.filter(col("id") % 20 == 0), n_bits
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join.find_similar_documents(
        read_corpus_table(spark, data_dir), words=3, threshold=0.9
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage, read them back, and return each page's record details."""
    archive_dir = create_scratch_folder(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    sequences = packing.pack_documents(
        read_corpus_table(spark, data_dir), get_vocabulary_path("byte_bpe_50k.json")
    )
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under subword and word models, holding out one of seven folds."""
    model = PieceModel.from_sentencepiece(get_vocabulary_path("piece_bpe_32k.model"))
    return lm_scoring.score_documents(
        read_corpus_table(spark, data_dir), model, held_out=in_fold(7, 2)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir), get_vocabulary_path("word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on trusted documents."""
    classified = quality.classify_quality(
        read_corpus_table(spark, data_dir), get_trusted_document_ids(spark, data_dir)
    )
    return classified.drop("text_hash")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out one of three folds from training."""
    documents = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(3, 1))
    model = language_id.train_language_model(documents.filter(~col("held_out")))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    ranks_path = get_vocabulary_path("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), ranks_path
    )
    return byte_bpe.decode_ids(encoded, ranks_path).select(
        "doc_id",
        (octet_length("ids") / packing.ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
