"""Size estimates and bounded samples. These only affect how work is distributed, never query results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.folders import count_parquet_rows

_SEED = 17
# Overestimates the typical on-disk row size, so that a sample still reaches its target size after a filter.
_ASSUMED_ROW_BYTES = 512
_UNKNOWN_BYTES = 2**63 - 1
_MAX_FOOTERS = 32
# Spark's broadcast threshold is meant for compressed files, so the in-memory size may exceed it by this factor.
_FILE_EXPANSION_FACTOR = 4


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files, or a very large value if Spark doesn't know it."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def has_small_input(df: DataFrame, num_tasks: int = 1) -> bool:
    """Whether each of so many tasks gets no more of the rows' files than ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_input_bytes(df) <= num_tasks * _get_broadcast_threshold(df)


def get_max_row_count(df: DataFrame) -> int | None:
    """Return an upper bound on the row count, read from Parquet footers.

    Returns None if the plan could increase the row count or the input is not a small number of Parquet files.
    """
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter", "Aggregate"):
        node = node.child()
    files = df.inputFiles() if node.nodeName() == "LogicalRelation" else []
    if not 0 < len(files) <= _MAX_FOOTERS or not all(
        file.endswith(".parquet") for file in files
    ):
        return None
    return sum(count_parquet_rows(df.sparkSession, file) for file in files)


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows with this DataFrame's schema are small enough to broadcast."""
    return (
        row_count * df._jdf.schema().defaultSize()
        <= _FILE_EXPANSION_FACTOR * _get_broadcast_threshold(df)
    )


def sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a uniform random sample of at most ``sample_size`` rows in a single pass.

    The input is first downsampled based on its file sizes; otherwise every task would return a full-size sample.
    """
    input_bytes = estimate_input_bytes(df)
    target_bytes = sample_size * _ASSUMED_ROW_BYTES
    sampled_df = (
        df.sample(target_bytes / input_bytes, _SEED)
        if target_bytes < input_bytes < _UNKNOWN_BYTES
        else df
    )
    return (
        sampled_df.withColumn("_draw", F.rand(_SEED + 1))
        .orderBy("_draw")
        .limit(sample_size)
        .drop("_draw")
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()
