"""WARC I/O: a writer that deduplicates payloads and a reader that splits large files.

Tasks open the archives directly through PyArrow, so the directory must be on a file system that all executors
share and PyArrow supports, such as a shared mount, HDFS, S3 or GCS.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from notifact.llm.tasks import (
    SLICE_BYTES,
    prepare_workers,
    slice_bounds,
    checkpoint_to_storage,
)
from notifact.llm.warc_format import Archive, Record, build_gzip_member
from notifact.operators.joins import broadcast_if_small
from notifact.sources.files import Folder, escape_glob, input_bytes

PAGE_ID_FIELD = "Page-ID"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Output columns that the reader copies verbatim from WARC header fields.
_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "captured_at": "warc-date",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_WARC_RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "page_id": pa.int64()}
    | dict.fromkeys(_FIELD_COLUMNS, pa.string())
    | {"http_head": pa.string(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per (page_id, url, html) row to a new or empty directory and return the count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest page_id is
    written as a response, and the others as revisits that refer to it and have no payload. Each task writes
    one hidden temporary file and renames it on completion, so retries neither lose nor duplicate records.
    A `_SUCCESS` marker is written last.

    Null html is treated as empty. A missing url defaults to a `urn:page:` URI, and spaces and control
    characters in urls are percent-encoded. A page without an id is always a response. Duplicate rows are
    each written, and other columns are ignored.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty.")
    prepare_workers(pages.sparkSession)
    output_uri = target.path
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_bounds(batch["payload"])
        )
        gzip_members = (
            _serialize_page(page, warc_date)
            for batch in slices
            for page in batch.to_pylist()
        )
        yield pa.record_batch({"records": [_write_file(gzip_members, output_uri)]})

    record_counts = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    total = record_counts.agg(F.sum("records")).first()[0] or 0
    target.create_text("_SUCCESS", "")
    return total


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read `.warc.gz` files into one row per record: file, offset, main WARC fields, HTTP headers and payload.

    Files are divided into splits of `split_bytes`. A task scans its split for the gzip magic number, validates
    each candidate by decompressing it and parsing its header, and reads the records that start in the split.
    A corrupt or truncated file fails the job with the file name and byte offset. An empty file or directory
    yields no rows.
    """
    prepare_workers(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(escape_glob(path))
    )
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files.where(col("length") > 0).select(
        "path", "length", split_starts.alias("start")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_bytes(files) // max(split_bytes, SLICE_BYTES),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_range(
                split["path"],
                split["start"],
                min(split["start"] + split_bytes, split["length"]),
            )

    return splits.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_WARC_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) for each response and revisit.

    Size and SHA-256 are computed from the payload. A revisit takes both from the response it refers to, and
    `refers_to` is that response's page_id. All three are null if the response is missing from `records`.
    """
    captures = checkpoint_to_storage(
        records.where(col("record_type").isin("response", "revisit")).select(
            "page_id",
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to_record",
        )
    )
    responses = captures.where(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = (
        captures.where(col("record_type") == "revisit")
        .select("page_id", "record_type", "refers_to_record")
        .join(checkpoint_to_storage(originals.distinct()), "refers_to_record", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop(
        "record_id", "refers_to_record"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, digest and, for duplicates, the `original` page with the lowest id."""
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    duplicate_digests = checkpoint_to_storage(
        payloads.where(
            col("page_id").isNotNull() & (octet_length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(col("copies") > 1)
        .drop("copies")
    )
    is_revisit = col("page_id") > col("original.page_id")
    joined = payloads.join(broadcast_if_small(duplicate_digests), "digest", "left")
    return joined.withColumn("original", when(is_revisit, col("original")))


def _serialize_page(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if not original:
        return build_gzip_member(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, page["digest"]),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return build_gzip_member(fields | revisit_fields, http_header)


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        page["url"] or f"urn:page:{page['page_id']}",
    )


def _write_file(gzip_members: Iterable[bytes], output_uri: str) -> int:
    """Write this task's archive and return its record count. Empty partitions produce no file."""
    numbered_members = enumerate(gzip_members, 1)
    count, first_member = next(numbered_members, (0, None))
    if not count:
        return 0
    task_context, (file_system, output_dir) = TaskContext.get(), _resolve_filesystem(
        output_uri
    )
    temp_path = f"{output_dir}/.attempt-{task_context.taskAttemptId()}"
    file_system.create_dir(output_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as file:
        file.write(first_member)
        for count, member in numbered_members:
            file.write(member)
    file_system.move(
        temp_path, f"{output_dir}/part-{task_context.partitionId():06}.warc.gz"
    )
    return count


def _read_range(file_uri: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(file_uri)
    rows, batch_bytes = [], 0
    with file_system.open_input_file(path) as file:
        for record in Archive(file, file_uri).records_starting_in(start, end):
            rows.append(_to_row(record, file_uri))
            batch_bytes += len(record.block) + record.end - record.start
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _WARC_RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _WARC_RECORD_SCHEMA)


def _to_row(record: Record, file_uri: str) -> dict:
    http_header, payload = record.http_head_and_payload()
    page_id = record.fields.get(PAGE_ID_FIELD.lower())
    return {
        column: record.fields.get(name) for column, name in _FIELD_COLUMNS.items()
    } | {
        "file": file_uri,
        "offset": record.start,
        "page_id": int(page_id) if page_id else None,
        "http_head": http_header,
        "payload": payload,
    }


def _resolve_filesystem(hadoop_uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", hadoop_uri), safe="/:@")
    )
