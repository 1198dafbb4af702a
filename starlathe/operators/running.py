"""Skew-resistant running sums and ranks over groups of any size.

A plain window sends each group to one task, which fails when a shared account holds a third of the events. These
operators range-partition the sort order, so a large group spans many tasks. A first pass computes the cumulative sum
at each range bound. The rows are then shuffled once, and that sum is the offset for the running sum within each range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starlathe.operators.ordering import (
    RANGE_COLUMN,
    SortOrder,
    SortRanges,
    constant_array,
    to_sort_keys,
)
from starlathe.operators.rows import row_salt

_NUM_SALTS = 1 << 30


def running_sum_rows(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of ``value`` per group, up to and including the current row (a ``ROWS`` frame).

    Nulls count as zero. Rows that tie on ``order_by`` are summed by a single task in nondeterministic order, so end
    ``order_by`` with a unique tiebreaker column.
    """
    weight = F.coalesce(value, F.lit(0))
    ranges = SortRanges(df, [*partition_by, *order_by])
    _, inclusive = _cumulative_sums_at_bounds(
        df, weight, ranges, partition_by, order_by
    )

    offset = F.when(
        ranges.at_lower_bound(partition_by), inclusive[F.col(RANGE_COLUMN) - 1]
    ).otherwise(0)
    window = _range_window(partition_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return ranges.assign(df).select(
        *df.columns, (offset + F.sum(weight).over(window)).alias(output_col)
    )


def running_sum_range(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
    *,
    include_ties: bool = True,
) -> DataFrame:
    """Add the running sum of ``value`` per group, including rows tied with the current row (a ``RANGE`` frame).

    If ``include_ties`` is false, only strictly preceding rows are summed. Nulls count as zero. Any number of rows may
    tie, since salting lets them span ranges. Only rows that tie with a bound can do so, and they use that bound's sum.
    """
    weight = F.coalesce(value, F.lit(0))
    range_id = F.col(RANGE_COLUMN)
    salted_df = df.withColumn("_salt", row_salt(df, F.lit(_NUM_SALTS)))
    ranges = SortRanges(salted_df, [*partition_by, *order_by, "_salt"])
    # -1 sorts before every salt, so tied rows are all counted at their first bound, however salting distributes them.
    exclusive, inclusive = _cumulative_sums_at_bounds(
        df.withColumn("_salt", F.lit(-1)), weight, ranges, partition_by, order_by
    )

    sort_cols = _sort_column_names(partition_by, order_by)
    at_lower = ranges.at_lower_bound(sort_cols)
    at_upper = ranges.at_upper_bound(sort_cols)
    offset = F.when(
        ranges.at_lower_bound(partition_by), inclusive[range_id - 1]
    ).otherwise(0)
    window = _range_window(partition_by, order_by)
    local_sum = F.sum("_weight").over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if not include_ties:
        local_sum -= F.sum("_weight").over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )

    bound_sums = inclusive if include_ties else exclusive
    total = (
        F.when(at_upper, bound_sums[range_id])
        .when(at_lower, bound_sums[range_id - 1])
        .otherwise(offset + local_sum)
    )
    assigned_df = ranges.assign(salted_df).withColumn(
        "_weight", F.when(at_lower, 0).otherwise(weight)
    )
    return assigned_df.select(*df.columns, total.alias(output_col))


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of strictly preceding rows, as in SQL ``RANK``."""
    preceding_counts = running_sum_range(
        df, output_col, F.lit(1), order_by, partition_by, include_ties=False
    )
    return preceding_counts.withColumn(output_col, F.col(output_col) + 1)


def _sort_column_names(partition_by: Sequence[str], order_by: SortOrder) -> list[str]:
    return [*partition_by, *(key.name for key in to_sort_keys(order_by))]


def _range_window(partition_by: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return Window.partitionBy(RANGE_COLUMN, *partition_by).orderBy(
        *(key.column for key in to_sort_keys(order_by))
    )


def _cumulative_sums_at_bounds(
    df: DataFrame,
    weight: Column,
    ranges: SortRanges,
    partition_by: Sequence[str],
    order_by: SortOrder,
) -> tuple[Column, Column]:
    """Return two arrays of each bound's cumulative sum within its group, excluding and including its tied rows.

    Partial aggregation reduces each task's rows to two sums per range, so only those are shuffled and collected.
    """
    sort_cols = _sort_column_names(partition_by, order_by)
    in_group = ranges.at_upper_bound(partition_by)
    is_tied = ranges.at_upper_bound(sort_cols)
    range_sums_df = (
        ranges.assign(df.where(weight != 0))
        .groupBy(RANGE_COLUMN)
        .agg(
            F.sum(F.when(in_group & ~is_tied, weight).otherwise(0)).alias("earlier"),
            F.sum(F.when(is_tied, weight).otherwise(0)).alias("tied"),
        )
    )
    range_sums = {
        range_id: (preceding_sum, tied_sum)
        for range_id, preceding_sum, tied_sum in range_sums_df.collect()
    }

    def matches_previous_bound(index: int, columns: Sequence[str]) -> bool:
        return index > 0 and all(
            ranges.bounds[index][name] == ranges.bounds[index - 1][name]
            for name in columns
        )

    exclusive, inclusive = [], []
    for range_id in range(len(ranges.bounds)):
        preceding_sum, tied_sum = range_sums.get(range_id, (0, 0))
        offset = inclusive[-1] if matches_previous_bound(range_id, partition_by) else 0
        exclusive.append(
            exclusive[-1]
            if matches_previous_bound(range_id, sort_cols)
            else offset + preceding_sum
        )
        inclusive.append(offset + preceding_sum + tied_sum)
    _, sum_type = range_sums_df.dtypes[1]
    return constant_array(exclusive, sum_type), constant_array(inclusive, sum_type)
