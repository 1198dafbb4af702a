"""Common Log Format parsing with native Spark expressions, plus an example Python parser."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.text import parse_digits
from starlathe.functions.times import parse_zoned_time
from starlathe.operators.rows import with_materialized_column
from starlathe.sources.lines import Source, read_lines

# Regex for the start of a request line, its capture group names, and the timestamp format.
REQUEST_PATTERN = (
    r'(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)?" (\d{3}) (\S+)'
)
REQUEST_FIELDS = (
    "host",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
)
TIME_FORMAT = "d/MMM/yyyy:H:m:s Z"
NO_CONTENT = "-"

_REQUEST_REGEX = re.compile(REQUEST_PATTERN, re.ASCII)


def read_access_log(spark: SparkSession, source: Source) -> DataFrame:
    """Read and parse all plain-text or gzipped log files under a path."""
    return parse_access_log(read_lines(spark, source))


def parse_access_log(
    lines: DataFrame, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Parse each ``line`` into a typed row. Malformed lines are kept, with ``is_valid`` false and null fields.

    ``date_time`` becomes ``request_time``, in UTC. An invalid timestamp or size becomes null without invalidating
    the line. Selecting fewer ``fields`` is faster.
    """
    # Spark extracts one group per regex match. Rewrite the line as delimited groups to get them all in one match.
    replacement = "\n".join(
        f"${REQUEST_FIELDS.index(name) + 1}" for name in ("response_code", *fields)
    )
    delimited_groups = F.regexp_replace(
        "line", rf"(?s)\A(?:{REQUEST_PATTERN})?.*", replacement
    )
    split_df = with_materialized_column(
        lines, "_groups", F.split(delimited_groups, "\n")
    )

    is_valid = F.col("_groups")[0] != ""
    field_cols = (
        _cast_field(name, F.when(is_valid, F.col("_groups")[index]))
        for index, name in enumerate(fields, 1)
    )
    return split_df.select(is_valid.alias("is_valid"), *field_cols)


def example_parser(line: str) -> dict[str, str] | None:
    """Parse a line into string fields, or return None if it is malformed. Serves as a template for custom parsers."""
    request_match = _REQUEST_REGEX.match(line)
    if request_match is None:
        return None
    fields = dict(zip(REQUEST_FIELDS, request_match.groups()))
    return (
        fields | {"content_size": "0"}
        if fields["content_size"] == NO_CONTENT
        else fields
    )


def _cast_field(name: str, raw_value: Column) -> Column:
    match name:
        case "date_time":
            return parse_zoned_time(raw_value, TIME_FORMAT).alias("request_time")
        case "response_code":
            return raw_value.cast("int").alias(name)
        case "content_size":
            return (
                F.when(raw_value == NO_CONTENT, 0)
                .otherwise(parse_digits(raw_value))
                .alias(name)
            )
    return raw_value.alias(name)
