"""Test that WARC archives round-trip losslessly and each record is read exactly once for any split boundaries."""

import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf

from notifact.llm.warc import read_archives, resolve_revisits, write_archives
from notifact.llm.warc_format import Archive, build_gzip_member
from tests.llm.texts import make_prose

# Synthetic pages.
SHARED = f"<p>{make_prose(1, 80, 'south')}\r\n\r\nWARC/1.1\r\n</p>"
JUST_ENOUGH = "é" * 50
TOO_SMALL = "y" * 99
PAGES = [
    (7, "http://example.org/b", SHARED),
    (3, "http://example.org/a b\r\nWARC-Type: evil", SHARED),
    (3, "http://example.org/a b\r\nWARC-Type: evil", SHARED),
    (9, None, SHARED),
    (None, "http://example.org/none", SHARED),
    (10, "http://example.org/é", JUST_ENOUGH),
    (11, "", JUST_ENOUGH),
    (12, "http://example.org/c", TOO_SMALL),
    (13, "http://example.org/c", TOO_SMALL),
    (14, "http://example.org/d", None),
    (0, "http://example.org/e", ""),
    (-5, "http://example.org/long", make_prose(2, 60_000)),
]
REFERS_TO = {7: 3, 9: 3, 11: 10}


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.withColumns(
        dict.fromkeys(["payload", "digest", "original"], lit("extra"))
    )


def make_resource_record(record_id: int, block: bytes, level: int = 6) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return build_gzip_member(headers, block, level)


def read_blocks_by_split(content: bytes, split_bytes: int) -> list[bytes]:
    archive = Archive(pa.BufferReader(content), "test")
    ranges = (
        (start, min(start + split_bytes, len(content)))
        for start in range(0, len(content), split_bytes)
    )
    return [
        record.block
        for start, end in ranges
        for record in archive.records_starting_in(start, end)
    ]


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, tmp_path):
    output_dir = tmp_path / "crawl 50%[1]"
    assert write_archives(make_pages_df(spark, PAGES), str(output_dir)) == len(PAGES)
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in REFERS_TO else "response"
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            REFERS_TO.get(page_id),
        ] += 1
    records_df = read_archives(spark, str(output_dir), split_bytes=700)
    assert Counter(map(tuple, resolve_revisits(records_df).collect())) == expected
    assert {
        row.payload for row in records_df.filter("record_type = 'revisit'").collect()
    } == {b""}
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.glob("*.warc.gz")
    )


def test_task_retry_writes_each_record_exactly_once(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})

    @udf("string")
    def flaky_html_udf(page_id):
        if page_id == 1900 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This executor is lost.")
        return f"<p>{page_id}</p>"

    pages_df = spark.range(2000, numPartitions=1).select(
        col("id").alias("page_id"), lit("u").alias("url")
    )
    write_archives(
        pages_df.withColumn("html", flaky_html_udf("page_id")), str(tmp_path)
    )
    assert sorted(
        row.page_id for row in read_archives(spark, str(tmp_path)).collect()
    ) == list(range(2000))


def test_empty_input_writes_no_records_and_output_dir_cannot_be_reused(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)) == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), str(tmp_path))


@pytest.mark.parametrize("split", [1, 2, 3, 97, 10_000])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(split):
    nested = make_resource_record(8, b"inner") + make_resource_record(9, b"also inner")
    blocks = [
        b"\x1f\x8b\x08" * 20,
        nested,
        b"",
        gzip.compress(b"not a record"),
        b"last" + nested,
    ]
    content = b"".join(
        make_resource_record(record_id, block, level=0)
        for record_id, block in enumerate(blocks)
    )
    assert read_blocks_by_split(content, split) == blocks


def test_large_nested_archive_is_not_parsed_as_records():
    nested = b"".join(
        make_resource_record(record_id, random.Random(record_id).randbytes(3000))
        for record_id in range(80)
    )
    assert read_blocks_by_split(
        make_resource_record(0, nested, level=0) + make_resource_record(1, b"next"),
        30_000,
    ) == [nested, b"next"]


@pytest.mark.parametrize("split", [50, 130, 10_000])
@pytest.mark.parametrize("damaged", [0, 3, 5])
def test_truncated_record_raises_regardless_of_split_boundaries(split, damaged):
    members = [make_resource_record(record_id, b"some block") for record_id in range(6)]
    members[damaged] = members[damaged][:-6]
    with pytest.raises(ValueError, match="no valid WARC record"):
        read_blocks_by_split(b"".join(members), split)
