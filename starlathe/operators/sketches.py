"""Approximate aggregations. Each task shuffles a fixed-size, mergeable sketch instead of its distinct values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
_MERGE_TASKS = 256
_SKETCH_CAPACITY_FACTOR = 64


def find_frequent_values(
    df: DataFrame, column: str, min_support: float, count_col: str
) -> DataFrame:
    """Return the values found in at least a ``min_support`` fraction of the non-null rows, with estimated counts.

    Runs in a single pass. There are no false negatives, and no value below half of ``min_support`` is returned. The
    count error is less than ``min_support / 10`` of the rows. Sketches are merged in two stages, so that no single
    task reads a sketch from every other task.
    """
    k = math.ceil(2 / min_support)
    capacity = F.lit(_SKETCH_CAPACITY_FACTOR * k)
    partial_sketches = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS)))
        .agg(
            F.call_function("approx_top_k_accumulate", column, capacity).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark fails when combining zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", capacity).alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_items = merged_sketch.select(
        F.inline(F.call_function("approx_top_k_estimate", "sketch", F.lit(k))), "rows"
    )
    frequent_items = top_items.where(
        F.col("count") >= 0.75 * min_support * F.col("rows")
    )
    return frequent_items.select(
        F.col("item").alias(column), F.col("count").alias(count_col)
    )


def estimate_rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: int
) -> DataFrame:
    """Return the row count and approximate distinct counts ``in_day`` and ``in_window`` for each date with data.

    The window covers that date and the preceding ``window_days - 1`` calendar days. It merges daily HyperLogLog
    sketches, so the input is scanned once and raw values are never shuffled or replicated per window.
    """
    sketch = F.hll_sketch_agg(value_col, _DISTINCT_SKETCH_BITS).alias("sketch")
    daily_df = df.groupBy(date_col).agg(F.count("*").alias("rows"), sketch)
    exploded_df = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    is_current_day = F.col("age") == 0
    rolling_df = exploded_df.groupBy(F.date_add(date_col, "age").alias(date_col)).agg(
        F.max(F.when(is_current_day, F.col("rows"))).alias("rows"),
        F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias("in_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_window"),
    )
    return rolling_df.where(F.col("rows").isNotNull())
