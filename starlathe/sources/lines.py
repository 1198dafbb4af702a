"""Read plain or compressed text files as one row per line. A path may be a file, a directory tree or a glob."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.folders import materialize, qualify_path
from starlathe.operators.joins import join_skewed
from starlathe.operators.rejects import REJECT_COLUMNS, is_reportable_reject
from starlathe.session import get_shuffle_partitions

# Schemas for a line's lineage, and for a rejected line once its position has been resolved to a line number.
LINEAGE_COLUMNS = {
    "file_path": "string",
    "position": "struct<block: bigint, row: bigint>",
}
LOCATED_REJECT_COLUMNS = {
    **REJECT_COLUMNS,
    "reject_line": "bigint",
    "reject_feed": "string",
}

# Files with these extensions are not splittable, so Hadoop reads each one in a single task.
_UNSPLITTABLE_PATTERN = r"\.(gz|deflate|zst|zstd|lz4|snappy)\z"
_COMPRESSED_PATTERN = rf"{_UNSPLITTABLE_PATTERN}|\.bz2\z"

_SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(//[^/]*)?"
_LINE_END_PATTERN = r"\r\n|\r|\n"
_SMALL_FILE_BYTES = 64 << 10


@dataclass(frozen=True)
class Files:
    """A recursive selection of the files under ``path`` whose name matches one of the case-sensitive ``patterns``.

    Spark ignores names that start with a dot or an underscore. File paths are reported relative to ``root``, the
    landing directory, which defaults to ``path``.
    """

    path: str
    patterns: Sequence[str] = ("*",)
    root: str | None = None

    @classmethod
    def of(cls, source: "str | Files", patterns: Sequence[str] = ("*",)) -> "Files":
        """Wrap a string path with the given glob patterns, or return an existing ``Files`` unchanged."""
        return source if isinstance(source, Files) else cls(source, patterns)

    @property
    def options(self) -> dict[str, str]:
        """The Spark reader options that select these files."""
        return {
            "recursiveFileLookup": "true",
            "pathGlobFilter": f"{{{','.join(self.patterns)}}}",
        }

    def extended(self, suffix: str) -> "Files":
        return replace(self, path=self.path + suffix, root=self.root or self.path)

    def relative(self, spark: SparkSession, uri: Column) -> Column:
        return uri_to_relative_path(spark, uri, self.root or self.path)


# All readers and loaders accept either a path or a path with file-name glob patterns.
Source = str | Files


def list_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per file with its ``file_path`` and on-disk ``size_bytes``, without opening any file."""
    files_df = _scan_files(spark, source, "binaryFile")
    return files_df.select(
        F.col("_metadata.file_path"), F.col("length").alias("size_bytes")
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per ``line``, with its ``file_path`` (a URI) and a ``position`` that orders it within the file."""
    return _with_line_position(_scan_files(spark, source, "text"))


def drop_headers(lines_df: DataFrame, scratch: str | None = None) -> DataFrame:
    """Drop each file's first line from the raw or parsed output of :func:`read_lines`.

    The input must be materialized, since rescanning the files may assign different positions.
    """
    row_id = F.col("position.row")
    headers_df = (
        lines_df.where(F.col("position.block") == 0)
        .groupBy("file_path")
        .agg(F.min(row_id).alias("header_row"))
    )
    return lines_df.join(
        materialize(headers_df.select("header_row"), scratch),
        row_id == F.col("header_row"),
        "left_anti",
    )


def read_lines_balanced(spark: SparkSession, source: Source) -> DataFrame:
    """Read lines like :func:`read_lines`, rebalancing when a large compressed file would cause skew.

    Each gzip file is decompressed by a single task. If such a file exceeds twice the average bytes per core, the lines
    are rebalanced right after decompression, so that parsing and writing are not bottlenecked on that task.
    """
    size = F.col("size_bytes")
    unsplittable_size = F.when(F.col("file_path").rlike(_UNSPLITTABLE_PATTERN), size)
    largest_bytes, total_bytes = (
        list_files(spark, source).agg(F.max(unsplittable_size), F.sum(size)).first()
    )
    lines_df = read_lines(spark, source)
    return (
        lines_df.hint("rebalance")
        if largest_bytes
        and largest_bytes > 2 * total_bytes / spark.sparkContext.defaultParallelism
        else lines_df
    )


def read_small_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read lines like :func:`read_lines`, optimized for directories where most files hold only a record or two.

    Spark's text reader spends far longer on per-file setup than on reading such files, and assigns only a few dozen to
    a task. Small files are therefore read as binary, with one task per shuffle partition. The rest use the text reader.
    """
    size = F.col("_metadata.file_size")
    is_small = (size <= _SMALL_FILE_BYTES) & ~F.col("_metadata.file_name").rlike(
        _COMPRESSED_PATTERN
    )
    files_df = _scan_files(spark, source, "binaryFile")

    text = F.regexp_replace(
        F.col("content").cast("string"), rf"\A\uFEFF|(?:{_LINE_END_PATTERN})\z", ""
    )
    exploded_df = files_df.where(is_small & (size > 0)).select(
        "_metadata.file_path", F.posexplode(F.split(text, _LINE_END_PATTERN))
    )
    position = (
        F.struct(F.lit(0), "pos").cast(LINEAGE_COLUMNS["position"]).alias("position")
    )
    lines_df = exploded_df.select(
        "file_path", position, F.col("col").alias("line")
    ).coalesce(get_shuffle_partitions(spark))
    if not files_df.where(~is_small).isEmpty():
        lines_df = lines_df.union(
            _with_line_position(_scan_files(spark, source, "text").where(~is_small))
        )
    return lines_df


def read_numbered_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per ``line``, with its ``file_path`` and 1-based ``line_no``.

    Each file block is numbered by the task that reads it and then offset by the line count of the preceding blocks,
    so a large file never has to pass through a single task.
    """
    lines_df = materialize(read_lines(spark, source))
    return with_line_numbers(
        lines_df, materialize(compute_block_offsets(lines_df))
    ).select("file_path", "line_no", "line")


def compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each file block's offset from position to line number. Requires all materialized lines of one scan."""
    blocks_df = lines_df.groupBy(
        "file_path", F.col("position.block").alias("block")
    ).agg(F.max("position.row").alias("last_row"), F.count("*").alias("lines"))
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("block"))
    return blocks_df.select(
        "file_path", "block", (last_line_no - F.col("last_row")).alias("shift")
    )


def with_line_numbers(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the materialized lines passed to :func:`compute_block_offsets`, or to a subset of them."""
    joined_df = join_skewed(
        lines_df.withColumn("block", F.col("position.block")),
        offsets_df,
        ["file_path", "block"],
    )
    return joined_df.select(
        *lines_df.columns, (F.col("position.row") + F.col("shift")).alias("line_no")
    )


def locate_rejects(validated_df: DataFrame, files: Files) -> DataFrame:
    """Return the rejects among all validated, materialized lines of a load, with file path, line number and feed.

    Accepted rows are only counted, which avoids both rereading the raw files and shuffling those rows.
    """
    path = files.relative(validated_df.sparkSession, F.col("reject_file"))
    numbered_df = with_line_numbers(
        validated_df.where(is_reportable_reject()), compute_block_offsets(validated_df)
    )
    located_df = numbered_df.withColumns(
        {
            "reject_file": path,
            "reject_line": "line_no",
            "reject_feed": extract_feed_name(path),
        }
    )
    return located_df.select(*LOCATED_REJECT_COLUMNS)


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI to a path by stripping the scheme and host and decoding percent escapes."""
    path = F.regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def uri_to_relative_path(spark: SparkSession, uri: Column, base_dir: str) -> Column:
    """Convert a file URI to a path relative to ``base_dir``. Files outside it keep their full path."""
    prefix = (
        re.sub(_SCHEME_AND_HOST_PATTERN, "", qualify_path(spark, base_dir)).rstrip("/")
        + "/"
    )
    return F.regexp_replace(uri_to_path(uri), rf"\A{re.escape(prefix)}", "")


def extract_feed_name(relative_path: Column) -> Column:
    """Return a file's feed name: the top-level directory of its path within the landing directory."""
    return F.substring_index(relative_path, "/", 1)


def _scan_files(spark: SparkSession, source: Source, file_format: str) -> DataFrame:
    files = Files.of(source)
    return spark.read.load(files.path, file_format, **files.options)


def _with_line_position(raw_df: DataFrame) -> DataFrame:
    block_start = F.col("_metadata.file_block_start").alias("block")
    row_id = F.monotonically_increasing_id().alias("row")
    return raw_df.select(
        "_metadata.file_path",
        F.struct(block_start, row_id).alias("position"),
        F.col("value").alias("line"),
    )
