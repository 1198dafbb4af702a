"""Top-k and ranking operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with their row number in a leading ``place`` column.

    Each task keeps only its local top ``k``, which avoids a full sort and limits the window to ``k`` rows.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit in each task before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so large groups don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)


def most_frequent(df: DataFrame, column: str, count_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of a column with their counts, breaking ties by ascending value."""
    return top_k(
        df.groupBy(column).agg(F.count("*").alias(count_col)),
        [F.desc(count_col), column],
        k,
    )


def rows_at_maximum(df: DataFrame, measure: str) -> DataFrame:
    """Return all rows tied for the maximum value of ``measure``."""
    return df.where(F.col(measure) == df.agg(F.max(measure)).scalar())
