"""Convert JSON logs with an unknown schema to CSV, for tools that only read CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.text import empty_to_null
from starlathe.sinks.lake import write_csv_fields
from starlathe.sources.delimited import CsvFormat, read_csv
from starlathe.sources.json_lines import JSON_FILE_GLOBS, flatten_json_lines
from starlathe.sources.lines import Files, Source, read_lines


def json_to_csv(spark: SparkSession, source: Source, csv_folder: str) -> list[str]:
    """Convert JSON objects to CSV, overwriting ``csv_folder``, and return the header (their top-level keys)."""
    header, records = flatten_json_lines(
        read_lines(spark, Files.of(source, JSON_FILE_GLOBS))
    )
    write_csv_fields(records, F.col("texts"), header, csv_folder)
    return header


def read_exported_csv(
    spark: SparkSession, csv_folder: str, header: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Read the columns for ``keys`` from the output of :func:`json_to_csv`. Missing keys become all-null columns.

    Columns are resolved by position, since keys may differ only in case. Decoded JSON strings may contain line breaks.
    """
    column_by_key = {key: f"_{index}" for index, key in enumerate(header)}
    schema = dict.fromkeys(column_by_key.values() or ["_0"], "string")
    df = read_csv(spark, csv_folder, schema, CsvFormat(line_breaks=True))
    columns = (
        F.col(column_by_key[key]) if key in column_by_key else F.lit("") for key in keys
    )
    return df.select(
        *(empty_to_null(column).alias(key) for column, key in zip(columns, keys))
    )
