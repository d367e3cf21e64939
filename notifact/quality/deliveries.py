"""Pre-load validation of source files: missing columns, field count mismatches and duplicate files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    bit_xor,
    col,
    count,
    decode,
    greatest,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from notifact.functions.measures import total
from notifact.model import CORE_FIELDS, FIELDS
from notifact.operators.joins import broadcast_if_few
from notifact.operators.numbering import add_row_numbers
from notifact.session import materialize
from notifact.sources.extracts import (
    Dialect,
    find_missing_fields,
    parse_header,
    is_blank,
    split_line,
)


def check_files(lines_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return one row of validation results per file.

    `lines_df` has columns (file_name, line_id, line_bytes), where line_id gives the line order within a file.
    `usable_for` is 'warehouse' with all twelve fields, 'flat' if only comorbidity fields are missing, else 'none'.
    For a duplicate file, `copy_of` is the lowest file name among those with the same lines in the same order.
    """
    line_stats_df = materialize(_summarize_field_counts(lines_df, dialect))
    headers_df = (
        line_stats_df.filter(isnotnull("width"))
        .groupBy("file_name")
        .agg(
            F.min("first")["line"].alias("header"),
            min_by("width", "first").alias("header_width"),
        )
    )
    field_count = col("width")
    line_count = col("lines")
    files_df = (
        line_stats_df.join(headers_df, "file_name", "left")
        .groupBy("file_name", "header")
        .agg(
            greatest(
                total(when(field_count.isNotNull(), line_count)) - 1, lit(0)
            ).alias("records"),
            total(when(field_count.isNull(), line_count)).alias("blank_lines"),
            total(when(field_count < col("header_width"), line_count)).alias(
                "short_records"
            ),
            total(when(field_count > col("header_width"), line_count)).alias(
                "long_records"
            ),
        )
        .withColumn(
            "missing", find_missing_fields(parse_header(col("header"), dialect), FIELDS)
        )
    )
    usable_for = (
        when(size("missing") == 0, "warehouse")
        .when(arrays_overlap("missing", lit(list(CORE_FIELDS))), "none")
        .otherwise("flat")
    )
    return (
        files_df.withColumns(
            {"missing_fields": array_join("missing", ","), "usable_for": usable_for}
        )
        .drop("header", "missing")
        .join(_find_duplicate_files(lines_df, line_stats_df), "file_name", "left")
    )


def _summarize_field_counts(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Compute the line count, first line and digest per file and field count (null for blank lines)."""
    line = col("line")
    return (
        lines_df.withColumn("line", decode("line_bytes", dialect.encoding))
        .groupBy(
            "file_name",
            when(~is_blank(line), size(split_line(line, dialect))).alias("width"),
        )
        .agg(
            count("*").alias("lines"),
            F.min(struct("line_id", "line")).alias("first"),
            F.sum(xxhash64("line_bytes").cast("decimal(20, 0)")).alias("digest"),
        )
    )


def _find_duplicate_files(lines_df: DataFrame, line_stats_df: DataFrame) -> DataFrame:
    """Return (file_name, copy_of) for each file that duplicates another.

    The first scan already provides an order-independent digest. Only files that share that digest have their
    lines numbered to compute a second, order-sensitive digest.
    """
    unordered_digests_df = line_stats_df.groupBy("file_name").agg(
        struct(F.sum("lines"), F.sum("digest")).alias("content")
    )
    shared_digests_df = (
        unordered_digests_df.groupBy("content").count().filter(col("count") > 1)
    )
    candidates_df = materialize(
        unordered_digests_df.join(shared_digests_df, "content", "left_semi")
    )
    candidate_count = candidates_df.count()

    candidate_lines_df = lines_df.join(
        broadcast_if_few(candidates_df, candidate_count), "file_name", "left_semi"
    )
    hashed_df = candidate_lines_df.select(
        "file_name", "line_id", xxhash64(lit(1), "line_bytes").alias("hash")
    )
    numbered_df = add_row_numbers(hashed_df, ["file_name", "line_id"], "number")
    file_offsets_df = numbered_df.groupBy("file_name").agg(
        F.min("number").alias("start")
    )
    ordered_digests_df = (
        numbered_df.join(
            broadcast_if_few(file_offsets_df, candidate_count), "file_name"
        )
        .groupBy("file_name")
        .agg(bit_xor(xxhash64(col("number") - col("start"), "hash")).alias("order"))
        .join(candidates_df, "file_name")
    )
    originals_df = ordered_digests_df.groupBy("content", "order").agg(
        F.min("file_name").alias("copy_of")
    )
    duplicates_df = ordered_digests_df.join(originals_df, ["content", "order"]).filter(
        col("file_name") != col("copy_of")
    )
    return duplicates_df.select("file_name", "copy_of")
