"""Inspect the landing folder before a load: read its lines, list its files and detect malformed lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.folders import materialize
from starlathe.operators.joins import join_skewed
from starlathe.operators.rows import union_by_name, with_materialized_column
from starlathe.plans.landing.event_csv import EVENT_LAYOUT
from starlathe.plans.landing.tickets import TICKET_LAYOUT
from starlathe.plans.reviews.jobs import REVIEW_LAYOUT
from starlathe.sinks.table import Table
from starlathe.sources.json_lines import is_json_object
from starlathe.sources.lines import (
    Files,
    Source,
    extract_feed_name,
    list_files,
    read_numbered_lines,
)

JSON_FEEDS = ("log_data", "song_data")
DELIMITED_FEEDS = {
    "event_data": EVENT_LAYOUT,
    "reviews": REVIEW_LAYOUT,
    "tickets": TICKET_LAYOUT,
}
FEEDS_WITH_HEADER = ("event_data",)

LOAD_ERRORS = Table(
    "load_errors",
    {
        "file_path": "string",
        "line_no": "bigint",
        "feed": "string",
        "reason": "string",
        "line": "string",
    },
    key=["file_path", "line_no"],
)


def read_landing_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the selected landing files, of any size, in the schema of the ``landing_lines`` table.

    Lines end with LF, CRLF or CR and are numbered from 1. A file's ``feed`` is its top-level folder.
    """
    file_path = Files.of(source).relative(spark, F.col("file_path"))
    lines = read_numbered_lines(spark, source).withColumn("file_path", file_path)
    return lines.select(
        "file_path",
        "line_no",
        extract_feed_name(F.col("file_path")).alias("feed"),
        "line",
    )


def list_landing_files(spark: SparkSession, source: Source) -> DataFrame:
    """List the landing files with their ``feed`` and on-disk ``size_bytes``, without reading their contents."""
    files = list_files(spark, source).withColumn(
        "file_path", Files.of(source).relative(spark, F.col("file_path"))
    )
    return files.select(
        extract_feed_name(F.col("file_path")).alias("feed"), "file_path", "size_bytes"
    )


def build_reject_report(reject_outputs: Iterable[DataFrame]) -> DataFrame:
    """Union the stored rejects of several file loads. ``reason`` is the error type without the field name."""
    error_type = F.substring_index("reject_reason", ":", 1)
    reason = F.when(error_type == "missing", "missing_value").otherwise(error_type)
    report = union_by_name(reject_outputs).select(
        "reject_file", "reject_line", "reject_feed", reason, "reject_record"
    )
    return report.toDF("file_path", "line_no", "feed", "reason", "record")


def build_manifest(lines: DataFrame) -> DataFrame:
    """Return each file's line count and uncompressed size, and the number of files in its feed."""
    file_metrics = F.count("*").alias("line_count"), F.sum(
        F.octet_length("line") + 1
    ).alias("size_bytes")
    file_stats = materialize(lines.groupBy("feed", "file_path").agg(*file_metrics))
    feed_stats = file_stats.groupBy("feed").agg(F.count("*").alias("files_in_feed"))
    return join_skewed(file_stats, feed_stats, ["feed"])


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Find lines that don't match their feed's format, with the ``reason``, in one scan. Values are not validated."""
    feed, line = F.col("feed"), F.col("line")
    is_header = feed.isin(*FEEDS_WITH_HEADER) & (F.col("line_no") == 1)
    records = lines.where(feed.isin(*JSON_FEEDS, *DELIMITED_FEEDS) & ~is_header)

    fields = F.coalesce(
        *(
            F.when(feed == name, layout.split(line))
            for name, layout in DELIMITED_FEEDS.items()
        )
    )
    reason = F.coalesce(
        F.when(
            feed.isin(*JSON_FEEDS) & (line != "") & ~is_json_object(line), "bad_json"
        ),
        *(
            F.when(feed == name, layout.shape_problem(F.col("fields")))
            for name, layout in DELIMITED_FEEDS.items()
        ),
    )
    checked_records = with_materialized_column(
        with_materialized_column(records, "fields", fields), "reason", reason
    )
    return checked_records.dropna(subset="reason").select(*LOAD_ERRORS.columns)
