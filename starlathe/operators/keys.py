"""Distributed generation of dense surrogate keys."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialize
from starlathe.operators.ordering import SortOrder, constant_array
from starlathe.operators.running import running_sum_rows

# Number of low bits that monotonically_increasing_id uses for the row index. The upper bits hold the partition id.
_ROW_BITS = 33


def is_first_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1) == 0


def with_sequence_key(
    df: DataFrame, key_column: str, order_by: SortOrder, start: int = 1
) -> DataFrame:
    """Assign consecutive keys from ``start`` in sort order. The keys are deterministic if ``order_by`` has no ties."""
    numbered = running_sum_rows(df, key_column, F.lit(1), order_by)
    return numbered.withColumn(key_column, F.col(key_column) + (start - 1))


def with_dense_key(
    df: DataFrame,
    key_column: str,
    start: int = 1,
    scratch: str | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Assign consecutive keys from ``start`` in arbitrary order, without sorting or shuffling the rows.

    Rows are numbered within each partition and materialized in ``scratch``, so the keys are stable across repeated
    actions and executor loss. If ``only`` is given, rows that do not satisfy it get a null key.
    """
    counter = F.monotonically_increasing_id()
    # The counter only increments when evaluated, so excluded rows leave no gaps.
    materialized_df = materialize(
        df.withColumn(key_column, counter if only is None else F.when(only, counter)),
        scratch,
    )
    partition_id = F.shiftright(key_column, _ROW_BITS).cast("int")
    counts_by_partition = dict(
        materialized_df.dropna(subset=key_column)
        .groupBy(partition_id)
        .count()
        .collect()
    )
    partition_sizes = (
        counts_by_partition.get(i, 0)
        for i in range(max(counts_by_partition, default=0))
    )
    partition_offsets = constant_array(
        list(accumulate(partition_sizes, initial=start)), "bigint"
    )
    return materialized_df.withColumn(
        key_column,
        partition_offsets[partition_id]
        + F.col(key_column).bitwiseAND(2**_ROW_BITS - 1),
    )
