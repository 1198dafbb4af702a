"""Reader for zip archives, which Spark doesn't support natively. Tasks extract them without using local disk."""

import io
import json
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from itertools import chain, islice
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.session import get_shuffle_partitions
from starlathe.sources.lines import Files, Source, list_files

_LINE_SCHEMA = pa.schema([("file_path", pa.string()), ("line", pa.string())])
_LINES_PER_BATCH = 4096
_READ_AHEAD_BYTES = 1 << 20


def open_with_arrow(uri: str) -> BinaryIO:
    """Open a file for random access using the Arrow file system for its URI scheme."""
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return io.BufferedReader(file_system.open_input_file(path), _READ_AHEAD_BYTES)


def each_line(member: TextIO) -> Iterable[str]:
    return (line.removesuffix("\n") for line in member)


def whole_object_or_lines(member: TextIO) -> Iterable[str]:
    """Return the member as one record if it is a single multiline JSON object; otherwise split it into lines."""
    lines = each_line(member)
    first_line = next((line for line in lines if line.strip()), "")
    if not first_line.lstrip().startswith("{") or _is_json(first_line):
        return chain([first_line], lines)
    content = "\n".join([first_line, *lines])
    return [content] if _is_json(content) else content.split("\n")


def read_zipped_lines(
    spark: SparkSession,
    archives: Source,
    member_pattern: str = "*",
    bytes_per_task: int = 64 << 20,
    *,
    split: Callable[[TextIO], Iterable[str]] = each_line,
    open_file: Callable[[str], BinaryIO] = open_with_arrow,
) -> DataFrame:
    """Read the matching members of the zip archives under a folder, returning one row per ``line``.

    ``file_path`` is the member's path within its archive. Directory entries and macOS metadata files are skipped.
    Archives are never fully loaded into memory: each task extracts a range of members of about ``bytes_per_task``.
    Tasks open archives by URI with ``open_file``; override it for storage systems that Arrow doesn't support.
    """
    splits_df = (
        list_files(spark, Files.of(archives, ["*.zip"]))
        .select(
            "file_path", F.ceil(F.col("size_bytes") / bytes_per_task).alias("shares")
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .repartition(get_shuffle_partitions(spark), "file_path", "share")
    )

    def read_split(file_path: str, share: int, shares: int) -> Iterator[dict]:
        with open_file(file_path) as file, zipfile.ZipFile(file) as archive:
            members = archive.infolist()
            for member in members[
                len(members) * share // shares : len(members) * (share + 1) // shares
            ]:
                if _is_data_file(member) and fnmatchcase(
                    posixpath.basename(member.filename), member_pattern
                ):
                    with io.TextIOWrapper(
                        archive.open(member), encoding="utf-8-sig", errors="replace"
                    ) as stream:
                        yield from (
                            {"file_path": member.filename, "line": line}
                            for line in split(stream)
                        )

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (
            line
            for batch in batches
            for split_spec in batch.to_pylist()
            for line in read_split(**split_spec)
        )
        while chunk := list(islice(lines, _LINES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _LINE_SCHEMA)

    return splits_df.mapInArrow(extract_lines, "file_path string, line string")


def _is_data_file(member: zipfile.ZipInfo) -> bool:
    parts = member.filename.split("/")
    return not member.is_dir() and parts[-1] != ".DS_Store" and parts[0] != "__MACOSX"


def _is_json(text: str) -> bool:
    try:
        json.loads(text)
    except (ValueError, RecursionError):
        return False
    return True
