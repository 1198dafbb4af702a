"""Web log reports over the ``access`` feed in a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.operators.rules import LineParser, parse_with
from starlathe.plans.weblogs import reports
from starlathe.plans.weblogs.parsing import example_parser, parse_access_log
from starlathe.sources.datasets import read_feed

EXAMPLE_FIELDS = (
    "host",
    "date_time",
    "endpoint",
    "response_code",
    "content_size",
    "referrer",
)


def top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` hosts by request count."""
    return reports.top_k_by_requests(
        _load_access_log(spark, data_dir, "host"), "host", k
    )


def top_endpoints(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` endpoints by request count."""
    return reports.top_k_by_requests(
        _load_access_log(spark, data_dir, "endpoint"), "endpoint", k
    )


def largest_responses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` responses by content size."""
    return reports.largest_responses(
        _load_access_log(spark, data_dir, "endpoint", "content_size"), k
    )


def frequent_endpoints_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return endpoints that receive at least the given ``share`` of all requests, with approximate counts."""
    return reports.find_frequent_endpoints(
        _load_access_log(spark, data_dir, "endpoint"), share
    )


def custom_log_parser(
    spark: SparkSession,
    data_dir: str,
    parser: LineParser = example_parser,
    fields: Sequence[str] = EXAMPLE_FIELDS,
) -> DataFrame:
    """Apply a custom parser and return each line's space-delimited token count and the selected fields."""
    parsed_df = parse_with(read_feed(spark, data_dir, "access"), parser, fields)
    return parsed_df.select(F.size(F.split("line", " ")).alias("token_count"), *fields)


def _load_access_log(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return parse_access_log(read_feed(spark, data_dir, "access"), fields)
