"""Read uploaded CSV files from a table with one row per file, or from a folder of raw files."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from curvematch.errors import DataLoadError
from curvematch.files import Location
from curvematch.functions import csv_text
from curvematch.runtime import default_settings, materialize
from curvematch.schemas import CSV_UPLOADS, require_columns
from curvematch.sources.inputs import read_input

LINES_PER_PAGE = 512

_CSV_LOOKUP_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RANGE_KEYS = ["file_id", "range_start"]

# Uploads are mostly small files, a few per folder. By default Spark launches a listing task per path, whose result
# sent to the driver is far larger than the listing itself, and then reads only 32 files per task.
_MANY_FILES_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1),
    "spark.sql.files.openCostInBytes": "256k",
}


@dataclass(frozen=True)
class Uploads:
    """Uploads in the `CSV_UPLOADS` schema, with one whole file in each row's `content`."""

    files: DataFrame

    def where(self, condition: Column) -> Self:
        return replace(self, files=self.files.where(condition))

    def only(self, file_ids_df: DataFrame) -> Self:
        """Filter to the files whose `file_id` appears in `file_ids_df`."""
        return replace(
            self,
            files=self.files.join(
                file_ids_df.select("file_id"), "file_id", "left_semi"
            ),
        )

    def headers(self) -> DataFrame:
        """Return the files with their `header_line` (empty if there are no lines) and `is_lost` (content missing)."""
        files_df = require_columns(self.files, CSV_UPLOADS.names, "csv_uploads").select(
            *CSV_UPLOADS.names
        )
        return files_df.selectExpr(
            "*",
            f"{csv_text.first_line('content')} AS header_line",
            "content IS NULL AS is_lost",
        )

    def data_lines(self, headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return each `line` after the header, with its 1-based `row_no` and its file's `columns` from `headers_df`."""
        return (
            headers_df.selectExpr(
                *columns, f"posexplode({csv_text.lines('content')}) AS (row_no, line)"
            )
            .where("row_no > 0")
            .repartition("file_id", expr(f"row_no DIV {LINES_PER_PAGE}"))
            .withColumn("row_no", col("row_no").cast("bigint"))
        )


@dataclass(frozen=True)
class UploadFolder(Uploads):
    """Uploads read in byte ranges, so that no task has to hold an entire file in memory.

    `lines` are numbered within their range. `ranges` has one row per range, with the offset (`shift`) that converts
    those numbers to row numbers in the file.
    """

    lines: DataFrame
    ranges: DataFrame

    def headers(self) -> DataFrame:
        return self.files

    def data_lines(self, headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        # Join headers to ranges first, so that lines are joined by range and large files do not cause key skew.
        ranges_df = self.ranges.join(headers_df.select(*columns), "file_id")
        # Without the hint, Spark mistakes the compressed lines for the smaller side and broadcasts them.
        lines_df = self.lines.join(ranges_df.hint("merge"), _RANGE_KEYS)
        lines_df = lines_df.selectExpr(
            *columns, "number + shift AS row_no", f"{_LINE_TEXT_SQL} AS line"
        )
        bare_cr_df = ranges_df.where("bare_return_row > 0").selectExpr(
            *columns, "bare_return_row", r"'\r'"
        )
        return lines_df.where("row_no > 0").union(bare_cr_df)


# Strip a trailing carriage return as part of the line ending, unless it is the last character of the file.
_LINE_TEXT_SQL = r"if(endswith(value, '\r') AND NOT number <=> open_number, left(value, length(value) - 1), value)"


def read_uploads(spark: SparkSession, source: str) -> Uploads:
    """Read uploads from `source`: either a data folder with a `csv_uploads` table or a folder of raw CSV files."""
    if Location(spark, f"{source}/csv_uploads.parquet").exists():
        return Uploads(read_input(spark, source, "csv_uploads"))
    return read_upload_folder(spark, source)


def read_upload_folder(spark: SparkSession, folder: str) -> UploadFolder:
    """Read files laid out as `<folder>/<submission id>/<kind>[anything].csv`, of any size and each with its own header.

    Files are read once, eagerly, in ranges of at most `spark.sql.files.maxPartitionBytes`. Every CSV file gets a row
    with its `path`. Files outside a numbered folder have a null `submission_id`. Files that Spark skips because a
    path component starts with "_" or "." are flagged `is_lost`.
    """
    with default_settings(spark, _MANY_FILES_SETTINGS):
        files_df = materialize(_list_files(spark, [folder]))
        if Location(spark, folder).n_files() > files_df.count():
            skipped = _list_skipped_files(
                spark,
                folder,
                set(files_df.select("path").toArrow()["path"].to_pylist()),
            )
            files_df = files_df.union(
                spark.createDataFrame(list(skipped), files_df.schema.simpleString())
            )
        return _read_in_byte_ranges(_to_upload_metadata(files_df), [folder])


def read_upload_files(spark: SparkSession, paths: Sequence[str]) -> UploadFolder:
    """Read specific upload files, with the same ids as in a full folder read. Paths are literal, not glob patterns."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    with default_settings(spark, _MANY_FILES_SETTINGS):
        return _read_in_byte_ranges(
            _to_upload_metadata(_list_files(spark, escaped_paths)), escaped_paths
        )


def watch_upload_folder(
    spark: SparkSession, folder: str, options: Mapping[str, str | int]
) -> DataFrame:
    """Stream the `path` of every CSV file that arrives in an upload folder, without opening the files."""
    # Use a dedicated session, because a running source keeps listing files with the config of its original session.
    session = spark.newSession()
    view = f"curvematch_arrivals_{uuid.uuid4().hex}"
    for name, value in (
        _MANY_FILES_SETTINGS | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **_CSV_LOOKUP_OPTIONS, **options
    ).createGlobalTempView(view)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).select("path")
    finally:
        spark.catalog.dropGlobalTempView(view)


def _read_in_byte_ranges(files_df: DataFrame, paths: list[str]) -> UploadFolder:
    segments_df = materialize(_read_line_segments(files_df.sparkSession, paths))
    ranges_df = materialize(_describe_ranges(segments_df))
    headers_df = ranges_df.where("header_line IS NOT NULL").select(
        "file_id", "header_line"
    )
    files_df = materialize(
        files_df.join(headers_df, "file_id", "left").fillna("", ["header_line"])
    )
    return UploadFolder(
        files_df, segments_df.where("number IS NOT NULL"), ranges_df.drop("header_line")
    )


def _list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    try:
        files_df = spark.read.format("binaryFile").load(paths, **_CSV_LOOKUP_OPTIONS)
    except AnalysisException as error:
        raise DataLoadError(
            f"cannot read uploads from {paths[0]}: {error.getMessage()}"
        ) from error
    return files_df.selectExpr(
        "_metadata.file_path AS address",
        "path",
        "unix_millis(modificationTime) AS changed",
        "false AS is_lost",
    )


def _to_upload_metadata(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "xxhash64(address) AS file_id",
        "try_cast(regexp_extract(path, '/([^/]+)/[^/]+$', 1) AS bigint) AS submission_id",
        "lower(regexp_extract(path, '/([A-Za-z]*)[^/]*$', 1)) AS kind",
        "timestamp_millis(changed) AS received_at",
        "is_lost",
        "path",
    )


def _list_skipped_files(
    spark: SparkSession, folder: str, listed_paths: set[str]
) -> Iterator[tuple[str, str, int, bool]]:
    """Yield the hidden and empty CSV files, both of which Spark's readers skip."""
    for name, size, mtime in Location(spark, folder).files(listed_paths):
        is_hidden = any(
            part[0] == "." or part[0] == "_" and "=" not in part
            for part in name.split("/")
        )
        if name.lower().endswith(".csv") and (is_hidden or not size):
            yield f"{folder}/{name}", f"{folder}/{name}", mtime, size > 0


def _read_line_segments(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read all LF-delimited segments, each with a `place` index that is consecutive within its byte range.

    Segments that contain more than a line ending count as lines and also get a consecutive `number`.
    """
    return spark.read.text(paths, lineSep="\n", **_CSV_LOOKUP_OPTIONS).selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_block_start AS range_start",
        "_metadata.file_size AS file_size",
        "monotonically_increasing_id() AS place",
        r"if(value IN ('', '\r'), NULL, monotonically_increasing_id()) AS number",
        "value",
    )


def _describe_ranges(segments_df: DataFrame) -> DataFrame:
    """Return each byte range's row number offset (`shift`), `header_line` if it contains one, and end-of-file details.

    `open_number` and `bare_return_row` are set only for the last range of a file with no trailing line feed.
    `open_number` is the `number` of the unterminated last line. If that line is only a carriage return,
    `bare_return_row` holds its row number instead.
    """
    file_window = Window.partitionBy("file_id").orderBy("range_start")
    # `n_bytes` counts a line feed for every segment, and Spark's reader has already stripped any byte-order mark.
    extra_bytes = F.sum("n_bytes").over(file_window) - col("file_size")
    is_unterminated = lead("range_start").over(file_window).isNull() & extra_bytes.isin(
        1, 1 - len(csv_text.BYTE_ORDER_MARK.encode())
    )
    return (
        segments_df.groupBy(*_RANGE_KEYS, "file_size")
        .agg(
            expr("count(number) AS n_lines"),
            expr("sum(octet_length(value) + 1) AS n_bytes"),
            expr("min(number) AS number"),
            expr("min_by(value, number) AS value"),
            expr(r"max_by(struct(number, value = '\r' AS is_return), place) AS last"),
        )
        .withColumns(
            {
                "n_before": F.sum("n_lines").over(file_window) - col("n_lines"),
                "is_open": is_unterminated,
            }
        )
        .selectExpr(
            "*",
            "if(is_open, last.number, NULL) AS open_number",
            "if(is_open AND last.is_return, n_before + n_lines, NULL) AS bare_return_row",
        )
        .selectExpr(
            *_RANGE_KEYS,
            "n_before - number AS shift",
            "open_number",
            "bare_return_row",
            rf"CASE WHEN bare_return_row = 0 THEN '\r' WHEN n_before = 0 THEN {_LINE_TEXT_SQL} END AS header_line",
        )
    )
