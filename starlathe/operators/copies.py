"""Deduplicate large, wide DataFrames with a single shuffle and a bounded number of rows per task.

Spark's ``distinct`` buffers each task's entire input for partial aggregation. When duplicates are rare, this saves
nothing and causes spills. These operators instead range-partition directly on a key that duplicates share. Similar rows
stay together, so shuffle and output files compress well. Inputs are counted and sampled first, so materialize them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlathe.operators.joins import has_hot_key
from starlathe.operators.rows import union_by_name

MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 200_000


def deduplicate_rows(rows: DataFrame, near: Sequence[str]) -> DataFrame:
    """Equivalent to ``rows.distinct()``. Rows with equal ``near`` values share a partition unless there are too many."""
    count = rows.count()
    hashed = _deduplicate_hot_keys(rows, rows.columns, count).withColumn(
        "_hash", F.hash(*rows.columns)
    )
    return _in_ranges(hashed, [*near, "_hash"], count).distinct().drop("_hash")


def get_new_rows(rows: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per ``key`` not in ``existing`` (null-safe), in key order. Reads only the keys of ``existing``."""
    count = rows.count()
    combined = union_by_name(
        [
            _deduplicate_hot_keys(rows, key, count),
            existing.select(*key, F.lit(True).alias("_seen")),
        ]
    )
    rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(F.asc_nulls_last("_seen"))
    )
    ranked = _in_ranges(combined, key, count + existing.count()).withColumn(
        "_rank", rank
    )
    return ranked.where((F.col("_rank") == 1) & F.col("_seen").isNull()).drop(
        "_rank", "_seen"
    )


def _deduplicate_hot_keys(rows: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Keep one row for each key frequent enough to overload a task, leaving all other rows unchanged."""
    if count <= MAX_ROWS_PER_TASK:
        return rows
    is_hot = has_hot_key(rows, key)
    return union_by_name(
        [rows.where(~is_hot), rows.where(is_hot).dropDuplicates(list(key))]
    )


def _in_ranges(rows: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Range-partition about ``count`` rows, using all cores if there is enough data and more partitions as it grows."""
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, count // MIN_ROWS_PER_TASK
    )
    return rows.repartitionByRange(
        max(1, parallelism, math.ceil(count / MAX_ROWS_PER_TASK)), *key
    )
