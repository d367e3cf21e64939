"""Sampling for trial runs and previews: the first N records of an extract, random and stratified samples."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    year,
)

from notifact.functions.dates import utc_date
from notifact.functions.measures import death_flag, total
from notifact.model import CALENDAR, FIELDS
from notifact.operators.frames import union_by_name
from notifact.operators.joins import broadcast_if_few
from notifact.operators.numbering import add_row_numbers
from notifact.session import materialize
from notifact.sources.extracts import Dialect, Extracts
from notifact.warehouse.star import Star, is_dated

HEAD_RECORDS = 500_000

_CUTOFF_RANK_ERROR = 0.0001
_HASHES_PER_BUCKET = 100_000


def take_first_records(records: DataFrame, size: int = HEAD_RECORDS) -> DataFrame:
    """Return the first `size` records by `record_id` (file order), with a 1-based `sample_position`.

    A sort with a limit would shuffle `size` records from every partition to a single task. Instead, an approximate
    quantile of the ids gives a guaranteed upper bound, and only ids up to that cutoff are numbered.
    """
    quantile = size / max(records.count(), 1) + 2 * _CUTOFF_RANK_ERROR
    if quantile < 1:
        (cutoff,) = records.approxQuantile("record_id", [quantile], _CUTOFF_RANK_ERROR)
        records = records.filter(
            col("record_id") <= min(int(math.nextafter(cutoff, math.inf)), 2**63 - 1)
        )
    positions = add_row_numbers(
        records.select("record_id"), ["record_id"], "sample_position"
    )
    return records.join(
        broadcast_if_few(positions.filter(col("sample_position") <= size), size),
        "record_id",
    )


def read_files_with_sample_flag(
    spark: SparkSession,
    input_dir: str,
    size: int = HEAD_RECORDS,
    dialect: Dialect = Dialect(),
    skipped_table: str | None = None,
) -> DataFrame:
    """Read all records from delimited files, numbered by file name and line, flagging the first `size` `in_sample`.

    A trial load or dashboard with `max_records` equal to `size` reads only the flagged records.
    """
    extracts = Extracts(spark, input_dir, dialect=dialect)
    extracts.report_skipped_files(skipped_table)
    in_sample = (col("sample_position") <= size).alias("in_sample")
    return extracts.numbered_records().select(
        "sample_position", "file_name", "file_position", in_sample, *FIELDS
    )


def estimate_monthly_totals(
    star: Star, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Estimate facts, confirmed cases and deaths for every calendar month by scaling up a random sample."""
    sampled = star.with_facts(star.facts.sample(fraction=fraction, seed=seed)).measures(
        CALENDAR, where=is_dated()
    )
    calendar = star.members(CALENDAR).filter(is_dated())
    estimates = (
        F.round(total(name) / fraction).cast("long").alias(name)
        for name in ("facts", "confirmed", "deaths")
    )
    return (
        union_by_name([sampled, calendar])
        .groupBy("year_month")
        .agg(total("facts").alias("sampled_facts"), *estimates)
    )


def stratified_sample(records: DataFrame, one_in: int = 10, seed: int = 1) -> DataFrame:
    """Sample all deaths, plus exactly one in `one_in` other records (rounded up) per UTC arrival year.

    Records with the lowest id hashes are selected, so the sample is deterministic. Hashes are counted per
    bucket, and only the bucket containing a stratum's cutoff is ranked; the records are then filtered by
    that cutoff. `weight` is the sampling weight: the number of records each sampled record represents.
    """
    stratum_keys = ["arrival_year", "is_death"]
    bucket_bits = max(1, (records.count() // _HASHES_PER_BUCKET).bit_length())
    hashed = records.select(
        "record_id",
        year(utc_date(col("received_at"))).alias("arrival_year"),
        death_flag(col("evolucao")).alias("is_death"),
        xxhash64(lit(seed), "record_id").alias("ticket"),
    ).withColumn("block", shiftright("ticket", 64 - bucket_bits))

    stratum_size = F.sum("count").over(Window.partitionBy(stratum_keys))
    sample_size = when(col("is_death") == 1, stratum_size).otherwise(
        ceil(stratum_size / one_in)
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(stratum_keys).orderBy("block")
    ) - col("count")
    cutoff_buckets = materialize(
        hashed.groupBy(*stratum_keys, "block")
        .count()
        .withColumns(
            {"owed": sample_size - bucket_offset, "weight": stratum_size / sample_size}
        )
        .filter(col("owed").between(1, col("count")))
    )
    stratum_count = cutoff_buckets.count()
    sort_key = struct("ticket", "record_id")
    cutoffs = (
        hashed.join(
            broadcast_if_few(cutoff_buckets, stratum_count), [*stratum_keys, "block"]
        )
        .withColumn(
            "turn",
            row_number().over(
                Window.partitionBy(stratum_keys).orderBy("ticket", "record_id")
            ),
        )
        .filter(col("turn") == col("owed"))
        .select(*stratum_keys, "weight", sort_key.alias("last_winner"))
    )
    sampled = hashed.join(
        broadcast_if_few(cutoffs, stratum_count), stratum_keys
    ).filter(sort_key <= col("last_winner"))
    return sampled.select("record_id", *stratum_keys, "weight")
