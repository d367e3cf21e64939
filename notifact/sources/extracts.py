"""Reader for delimited extracts, whose headers may list the fields in any order and letter case.

Spark binds CSV columns by position, using one schema for all files. A cheap first pass therefore reads each
file's header. A single CSV scan then reads the valid files by position, and values are mapped to fields
using each file's layout. Large files are split across tasks as usual.
"""

import logging
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    decode,
    explode,
    expr,
    from_csv,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from notifact.functions.codegen import force_codegen_split
from notifact.model import CORE_FIELDS, FIELDS, INT, LONG, TEXT, columns
from notifact.operators.frames import create_local_df, create_empty_df, union_by_name
from notifact.operators.joins import broadcast_if_few
from notifact.session import materialize
from notifact.sources.files import Folder, escape_glob
from notifact.sources.table import save

log = logging.getLogger(__name__)

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_VALUE_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

SKIPPED_FILE_SCHEMA = columns(file_name=TEXT, file_size=LONG, reason=TEXT)

_LAYOUT_SCHEMA = columns(file_path=TEXT, file_name=TEXT, **dict.fromkeys(FIELDS, INT))
_ORIGIN_SCHEMA = columns(file_path=TEXT, split=LONG, split_end=LONG, serial=LONG)
_SPLIT_OFFSET_SCHEMA = columns(
    file_path=TEXT, split=LONG, file_position=LONG, sample_position=LONG
)
_SPLIT_START = "_metadata.file_block_start"
_MORE_FILES_FACTOR = 8


@dataclass(frozen=True)
class Dialect:
    """CSV format options for extracts. Values may be double-quoted, with embedded quotes escaped by doubling.

    The encoding must be ASCII-compatible. `multi_line` allows line breaks inside quotes, but each file
    must then be read by a single task.
    """

    separator: str = ";"
    encoding: str = "ISO-8859-1"
    multi_line: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1:
            raise ValueError(
                f"The separator must be one character, not {self.separator!r}."
            )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def split_line(line: Column, dialect: Dialect) -> Column:
    """Split a line into raw values, preserving quotes."""
    separator = f"\\x{{{ord(dialect.separator):x}}}"
    value_pattern = f'("(?:[^"]++|"")*+"|[^{separator}]*+){separator}'
    return regexp_extract_all(concat(line, lit(dialect.separator)), lit(value_pattern))


def parse_header(header: Column, dialect: Dialect) -> Column:
    """Parse a header line into lowercase column names. A null header is treated as empty."""
    values = split_line(lower(coalesce(header, lit(""))), dialect)
    return transform(values, lambda value: regexp_replace(value, r'\A"(.*)"\z', "$1"))


def find_missing_fields(header_names: Column, expected_fields: Sequence[str]) -> Column:
    """Return the expected fields that are missing from a header, in the order given."""
    return array_except(lit(list(expected_fields)), header_names)


class _FileLayout(NamedTuple):
    """A file's metadata, 1-based field positions (0 if absent) and skip reason, if any."""

    uri: str
    name: str
    size: int
    places: Sequence[int]
    reason: str | None


class Extracts:
    """Reader for a folder of extracts or a single file. Files missing any `required` field are skipped.

    `paths` restricts the read to specific files in the folder. File names are relative to the folder.
    `max_records` limits a trial run to the first records, ordered by file name and line. Files are then
    opened incrementally until the limit is reached, and the rest are neither read nor validated.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        required: Sequence[str] = CORE_FIELDS,
        dialect: Dialect = Dialect(),
        paths: Sequence[str] | None = None,
        max_records: int | None = None,
    ):
        folder = Folder(spark, location)
        self._spark = spark
        self._required = required
        self._dialect = dialect
        self._max_records = max_records
        self._root = folder.path
        self._given = [escape_glob(path) for path in paths or [folder.path]]
        # Treat an empty folder as an error too; otherwise a failed delivery would empty the warehouse.
        if not folder.exists() or not (
            input_files := self._reader().text(self._given).inputFiles()
        ):
            raise FileNotFoundError(f"There are no extracts at {location}.")
        self._listed = sorted(map(_normalize_uri, input_files), key=unquote)

        file_limit = len(self._listed) if max_records is None else 1
        self._read_headers(self._listed[:file_limit])
        self._head_end = None
        while (
            max_records is not None
            and not self._find_head_end()
            and file_limit < len(self._listed)
        ):
            file_limit *= _MORE_FILES_FACTOR
            self._read_headers(self._listed[:file_limit])

    def skipped_files(self) -> DataFrame:
        """Return file_name, file_size (in bytes) and reason for each skipped file, including empty files."""
        skipped = [
            (file.name, file.size, file.reason) for file in self._files if file.reason
        ]
        return create_local_df(self._spark, skipped, SKIPPED_FILE_SCHEMA)

    def report_skipped_files(self, table_path: str | None = None) -> None:
        """Log warnings for each skipped file and the total count, and save the list to `table_path` if provided."""
        skipped = [file for file in self._files if file.reason]
        for file in skipped:
            log.warning("Skipped %s (%d bytes): %s", file.name, file.size, file.reason)
        if skipped:
            log.warning("Skipped %d of %d files in all", len(skipped), len(self._files))
        if table_path:
            save(self.skipped_files(), table_path)

    def records(self) -> DataFrame:
        """Return file_name and the twelve fields as untrimmed strings, null where absent or marked as missing."""
        if self._max_records is not None:
            return self.numbered_records().select("file_name", *FIELDS)
        parsed_df = self._parsed_records(self._usable)
        return union_by_name(
            map(
                self._with_fields,
                (parsed_df, self._control_lines().to(parsed_df.schema.toNullable())),
            )
        )

    def numbered_records(self) -> DataFrame:
        """Return records with 1-based row numbers across all files (`sample_position`) and per file (`file_position`).

        Avoids a sort by adding a cumulative offset to each split's row IDs. Lines are materialized first,
        since two scans may split the files differently, and only the selected lines are parsed.
        """
        lines_df = materialize(self._record_lines(self._head_end))
        offsets = []
        records_per_file = Counter()
        total_records = 0
        for split in self._splits(lines_df):
            records_per_file[split.file_path] += split.records
            total_records += split.records
            offsets.append(
                (
                    split.file_path,
                    split.split,
                    records_per_file[split.file_path] - split.last,
                    total_records - split.last,
                )
            )
        offsets_df = broadcast_if_few(
            create_local_df(self._spark, offsets, _SPLIT_OFFSET_SCHEMA), len(offsets)
        )
        numbered_df = (
            lines_df.join(offsets_df, ["file_path", "split"])
            .withColumns(
                {
                    name: col(name) + col("serial")
                    for name in ("file_position", "sample_position")
                }
            )
            .filter(col("file_position") > 0)
        )
        if self._max_records is not None:
            numbered_df = numbered_df.filter(
                col("sample_position") <= self._max_records
            )
        if not self._dialect.multi_line:
            line = decode(col("value").cast("binary"), self._dialect.encoding)
            values = from_csv(
                line,
                self._value_schema().toDDL(),
                {"sep": self._dialect.separator, "escape": '"'},
            )
            numbered_df = numbered_df.withColumn("values", values).select(
                "*", "values.*"
            )
        records_df = self._with_fields(numbered_df, "sample_position", "file_position")
        return records_df.select(
            "sample_position", "file_name", "file_position", *FIELDS
        )

    @property
    def _usable(self) -> list[_FileLayout]:
        return [file for file in self._files if not file.reason]

    def _reader(self) -> DataFrameReader:
        return self._spark.read.option("recursiveFileLookup", True)

    def _paths(self, uris: Sequence[str]) -> list[str]:
        return (
            self._given
            if len(uris) == len(self._listed)
            else [escape_glob(unquote(uri)) for uri in uris]
        )

    def _read_headers(self, uris: Sequence[str]) -> None:
        """Read the given files' headers. As in Spark's file listing, only a few values per file reach the driver."""
        self._outline = materialize(_outline(self._reader().text(self._paths(uris))))
        header = decode(F.min("first")["line"], self._dialect.encoding)
        positions = array(*(array_position("names", name) for name in FIELDS))
        headers_df = (
            self._outline.groupBy("file_path", "file_size")
            .agg(
                header.isNotNull().alias("has_header"),
                parse_header(header, self._dialect).alias("names"),
            )
            .select("file_path", "file_size", when(col("has_header"), positions))
        )
        metadata_by_uri = {uri: metadata for uri, *metadata in headers_df.collect()}
        self._files = [
            self._describe(uri, *metadata_by_uri.get(uri, (0, None))) for uri in uris
        ]

    def _describe(
        self, uri: str, size: int, positions: Sequence[int] | None
    ) -> _FileLayout:
        path = unquote(uri)
        name = (
            path[len(self._root) + 1 :]
            if path.startswith(f"{self._root}/")
            else path.rpartition("/")[2]
        )
        if positions is None:
            return _FileLayout(uri, name, size, (), "no header line")
        missing_fields = [
            field for field in self._required if not positions[FIELDS.index(field)]
        ]
        return _FileLayout(
            uri,
            name,
            size,
            positions,
            f"header lacks {', '.join(missing_fields)}" if missing_fields else None,
        )

    def _find_head_end(self) -> bool:
        """Check whether the opened files reach `max_records`. If so, store the last required split's file and end offset."""
        remaining_records = self._max_records
        for split in self._splits(self._record_lines()):
            remaining_records -= split.records
            if remaining_records <= 0:
                self._head_end = split.file_path, split.split_end
                return True
        return False

    def _splits(self, lines_df: DataFrame) -> list[Row]:
        """Collect the input splits in order, each with its record count (`records`) and highest row ID (`last`)."""
        has_header = (col("split") == 0) & lit(not self._dialect.multi_line)
        splits_df = lines_df.groupBy("file_path", "split", "split_end").agg(
            (count("*") - has_header.cast("int")).alias("records"),
            F.max("serial").alias("last"),
        )
        return sorted(
            splits_df.collect(),
            key=lambda split: (unquote(split.file_path), split.split),
        )

    def _record_lines(self, cutoff: tuple[str, int] | None = None) -> DataFrame:
        """Read non-blank lines (parsed records in multi-line mode) from valid files, up to a (file, byte offset) cutoff."""
        files = [
            file
            for file in self._usable
            if not cutoff or unquote(file.uri) <= unquote(cutoff[0])
        ]
        if self._dialect.multi_line:
            return self._parsed_records(files)
        if not files:
            return create_empty_df(self._spark, columns(*_ORIGIN_SCHEMA, value=TEXT))
        lines_df = (
            self._reader()
            .text(self._paths([file.uri for file in files]))
            .filter(~is_blank(col("value")))
        )
        if cutoff:
            lines_df = lines_df.filter(
                (col("_metadata.file_path") != cutoff[0])
                | (col(_SPLIT_START) < cutoff[1])
            )
        return lines_df.select(*_origin_columns(), "value")

    def _value_schema(self, spare: int = 0) -> StructType:
        num_columns = max(
            (position for file in self._usable for position in file.places), default=1
        )
        return columns(
            **{
                f"value_{position}": TEXT
                for position in range(1, num_columns + spare + 1)
            }
        )

    def _parsed_records(self, files: Sequence[_FileLayout]) -> DataFrame:
        """Parse files into positional columns with Spark's CSV reader, up to the highest field position in any file."""
        if not files:
            return create_empty_df(
                self._spark, columns(*_ORIGIN_SCHEMA, *self._value_schema())
            )
        parsed_df = self._reader().csv(
            self._paths([file.uri for file in files]),
            # With an extra column to prune, Spark pads short lines instead of treating each as malformed.
            schema=self._value_schema(spare=1),
            header=True,
            sep=self._dialect.separator,
            encoding=self._dialect.encoding,
            escape='"',
            multiLine=self._dialect.multi_line,
        )
        return parsed_df.select(*_origin_columns(), *self._value_schema().names)

    def _control_lines(self) -> DataFrame:
        """Recover control-character lines as single-value records. The CSV reader skips them only in single-line mode."""
        skipped_df = self._outline.filter(
            isnotnull("control_line") & lit(not self._dialect.multi_line)
        )
        repeated_lines = array_repeat("control_line", col("lines").cast("int"))
        return skipped_df.select("file_path", explode(repeated_lines).alias("value_1"))

    def _with_fields(
        self, values_df: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Map positional values to named fields using each file's layout, and add file_name."""
        files = self._usable
        layouts_df = create_local_df(
            self._spark,
            ((file.uri, file.name, *file.places) for file in files),
            _LAYOUT_SCHEMA,
        )
        fields = (
            _extract_field(name, sorted({file.places[index] for file in files}))
            for index, name in enumerate(FIELDS)
        )
        return values_df.join(
            broadcast_if_few(layouts_df, len(files)), "file_path"
        ).select(*passthrough_columns, "file_name", *fields)


def list_empty_files(spark: SparkSession, location: str) -> list[str]:
    """Return the paths of zero-byte files. Spark lists them, but they yield no rows in batch or streaming reads."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(location))
    )
    listed_df = create_local_df(
        spark,
        ([unquote(_normalize_uri(uri))] for uri in files_df.inputFiles()),
        columns(path=TEXT),
    )
    return [path for (path,) in listed_df.join(files_df, "path", "left_anti").collect()]


def _normalize_uri(listed_uri: str) -> str:
    return re.sub(r"^(\w+):///", r"\1:/", listed_uri)


def _outline(text_df: DataFrame) -> DataFrame:
    """Find the `first` non-blank line in each file's first split. Later splits are only checked for control lines.

    Spark's CSV reader also skips lines of tabs and other control characters, which are records in this
    format. They are counted here so that they can be restored later.
    """
    raw_line = col("value")
    is_control_line = (
        (raw_line < "!") & ~raw_line.rlike(r"[^\x00-\x20]") & ~is_blank(raw_line)
    )
    numbered_line = struct(
        _SPLIT_START,
        monotonically_increasing_id().alias("serial"),
        raw_line.cast("binary").alias("line"),
    )
    lines_df = text_df.filter((col(_SPLIT_START) == 0) | is_control_line).select(
        "_metadata.file_path",
        "_metadata.file_size",
        when(is_control_line, raw_line).alias("control_line"),
        when(~is_blank(raw_line), numbered_line).alias("numbered"),
    )
    return lines_df.groupBy("file_path", "file_size", "control_line").agg(
        F.min("numbered").alias("first"), count("*").alias("lines")
    )


def _extract_field(name: str, positions: Sequence[int]) -> Column:
    """Extract a field's value, given a column of the same name that holds its position (0 if absent).

    Only the `positions` used by at least one file are referenced, so Spark can prune the columns a report doesn't need.
    """
    when_clauses = " ".join(
        f"WHEN {position} THEN value_{position}" for position in positions if position
    )
    value_sql = f"CASE {name} WHEN 0 THEN STRING(NULL) {when_clauses} END"
    markers = ", ".join(f"'{marker}'" for marker in MISSING_VALUE_MARKERS)
    return force_codegen_split(
        expr(f"IF({value_sql} IN ({markers}), NULL, {value_sql})")
    ).alias(name)


def _origin_columns() -> list[Column]:
    """Return columns for a row's source file, its split's byte range and a row ID that increases within the split."""
    split_start = col(_SPLIT_START)
    metadata_columns = (
        col("_metadata.file_path"),
        split_start,
        split_start + col("_metadata.file_block_length"),
    )
    return [
        column.alias(name)
        for column, name in zip(
            [*metadata_columns, monotonically_increasing_id()], _ORIGIN_SCHEMA.names
        )
    ]
