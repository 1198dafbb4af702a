"""DataFrame helpers for unions, column materialization, salting and repartitioning."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.schemas import quoted

_WRITERS_PER_DESTINATION = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like :func:`union_by_name`, with each DataFrame's name in a leading column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_materialized_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced downstream.

    Spark inlines an ordinary column's expression into every filter on it, but never inlines a generator's output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def row_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)``, evenly distributed even for identical rows in different partitions.

    Unlike ``rand``, the salt doesn't depend on row order within a partition. A task retried after executor loss
    therefore sends every row to the same shuffle partition, so no rows are lost or duplicated.
    """
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts).cast(
        "int"
    )


def repartition_for_write(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition by output partition or bucket, so that not every task writes a small file to each one.

    Each output partition is salted across a few tasks so that a skewed one doesn't stall the write. Rebalancing then
    coalesces small shuffle partitions and splits oversized ones according to their size.
    """
    salt = F.spark_partition_id() % _WRITERS_PER_DESTINATION
    return (
        df.withColumn("_writer", F.hash(*partition_cols, salt))
        .hint("rebalance", "_writer")
        .drop("_writer")
    )
