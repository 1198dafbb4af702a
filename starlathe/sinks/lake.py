"""Writers for plain Parquet or CSV directories that can be read without a warehouse.

A directory is overwritten only if it contains nothing but previous output, so a mistyped path won't delete other files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from starlathe.folders import list_names
from starlathe.operators.keys import is_first_in_partition
from starlathe.operators.ordering import constant_array
from starlathe.operators.rows import repartition_for_write

# Spark's defaults escape quotes with a backslash, trim surrounding whitespace and truncate timestamps to milliseconds.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame that reads it back.

    ``partition_by`` enables partition pruning. ``cluster_by`` sorts each partition so that readers can skip files
    and row groups. Small partitions produce few files, while large ones are written by many tasks.
    """
    if cluster_by:
        output_df = df.repartitionByRange(
            *partition_by, *cluster_by
        ).sortWithinPartitions(*partition_by, *cluster_by)
    else:
        output_df = repartition_for_write(df, *partition_by) if partition_by else df
    _build_overwrite_writer(output_df, path, partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, *, quote_all: bool = False) -> None:
    """Overwrite a directory with CSV files that each start with a header."""
    # In single-column output, an unquoted null would be a blank line, which readers skip.
    quote_all = quote_all or len(df.columns) == 1
    _build_overwrite_writer(df, path).options(**LOSSLESS_CSV_OPTIONS).csv(
        path, header=True, quoteAll=quote_all
    )


def write_csv_fields(
    df: DataFrame, fields: Column, header: Sequence[str], path: str
) -> None:
    """Like :func:`write_csv` with all fields quoted, for a string array that may be too wide to expand into columns."""

    def to_csv_line(values: Column) -> Column:
        escaped = F.transform(
            values, lambda value: F.replace(value, F.lit('"'), F.lit('""'))
        )
        return F.concat(F.lit('"'), F.array_join(escaped, '","', ""), F.lit('"'))

    header_line = F.when(
        is_first_in_partition(), to_csv_line(constant_array(header, "string"))
    )
    lines = df.select(F.concat_ws("\n", header_line, to_csv_line(fields)))
    _build_overwrite_writer(lines, path).option("maxRecordsPerFile", 0).text(path)


def _build_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    output_prefixes = (
        "part-",
        "_SUCCESS",
        "_temporary",
        *(f"{name}=" for name in partition_by),
    )
    if unexpected := [
        name
        for name in list_names(df.sparkSession, path)
        if not name.startswith(output_prefixes)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not earlier output; choose another folder."
        )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
