"""Skew-resistant equi-joins.

The join strategy depends on the right side. It is broadcast if its files are within Spark's broadcast threshold and
their footers confirm a low row count. If the files are small but the row count is unknown, Spark chooses at runtime. If
the input size per partition is within the threshold, a shuffle hash join avoids sorting the left side. Otherwise, Spark
uses a sort-merge join and spills as needed.

For shuffle joins, hot keys are detected by sampling and then salted: their rows are spread across several partitions,
and the matching rows on the other side are replicated to each. Unlike AQE skew handling, this also works when one side
comes directly from an aggregation or a bucketed table.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.operators.merge import first_per_key
from starlathe.operators.rows import row_salt, union_by_name
from starlathe.operators.sampling import (
    fits_broadcast,
    has_small_input,
    get_max_row_count,
    sample_rows,
)
from starlathe.schemas import quoted
from starlathe.session import get_shuffle_partitions

_SAMPLE_ROWS_PER_TASK = 100
_MIN_SAMPLE_ROWS = 5_000
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = dict[int, int]


class _JoinStrategy(Enum):
    """A join strategy: its optional Spark hint and whether both sides are expected to shuffle."""

    BROADCAST = "broadcast", False
    ADAPTIVE = None, False
    HASH = "shuffle_hash", True
    SORT = None, True
    FORCED_SORT = "merge", True

    def __init__(self, hint: str | None, shuffles: bool):
        self.hint, self.shuffles = hint, shuffles


@dataclass(frozen=True)
class Dimension:
    """A dimension table with at most one row per key. Unmatched fact rows are dropped unless it is ``optional``.

    Set ``selective`` if it has been filtered. ``base`` is a persisted table whose row count is an upper bound, such as
    the store table for a dimension of stores joined to addresses. It shows when a join of large tables is small.
    """

    rows: DataFrame
    key: str
    optional: bool = False
    selective: bool = False
    base: DataFrame | None = None

    @property
    def join_type(self) -> str:
        return "left" if self.optional else "inner"

    def in_role(self, prefix: str, optional: bool = False) -> "Dimension":
        """Return a role-playing dimension with all columns prefixed, so a fact table can join it more than once."""
        prefixed = self.rows.toDF(*(prefix + name for name in self.rows.columns))
        return replace(self, rows=prefixed, key=prefix + self.key, optional=optional)


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
) -> DataFrame:
    """Equivalent to ``left.join(right, on, how)``, but salts hot keys to spread them across partitions.

    Hot keys are detected on the left side. Set ``many_to_many`` if the right side may also be skewed.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"Join type must be one of {_JOIN_TYPES}, not {how!r}.")
    if many_to_many and how in ("left_semi", "left_anti"):
        return join_skewed(left, right.select(*on).distinct(), on, how)

    strategy = _choose_join_strategy(right)
    if not strategy.shuffles:
        return _join_with_salting(left, right, on, how, strategy)
    left_hot_keys = _find_hot_keys(left, [on])[0]
    right_hot_keys = _find_hot_keys(right, [on])[0] if many_to_many else {}
    if right_hot_keys and how == "left":
        # A left join would emit a replicated left row as unmatched for every salt bucket that has no match for it.
        unmatched = _join_with_salting(
            left, right.select(*on).distinct(), on, "left_anti", strategy, left_hot_keys
        )
        return union_by_name(
            [
                _join_with_salting(
                    left,
                    right,
                    on,
                    "inner",
                    _JoinStrategy.SORT,
                    left_hot_keys,
                    right_hot_keys,
                ),
                unmatched,
            ]
        )
    return _join_with_salting(
        left,
        right,
        on,
        how,
        _JoinStrategy.SORT if right_hot_keys else strategy,
        left_hot_keys,
        right_hot_keys,
    )


def join_dimensions(facts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Join a fact table to each dimension in order. A join key may come from the fact table or an earlier dimension.

    A selective or large child dimension is pre-joined to its parent, so the fact table joins against fewer rows and is
    shuffled less often. Hot keys for all joins are detected from a single sample of the fact table.
    """
    join_plan, pending = [], []
    for dimension in reversed(dimensions):
        children = [child for child in pending if child.key in dimension.rows.columns]
        pending = [
            child for child in pending if child.key not in dimension.rows.columns
        ]
        prejoined = _prejoin_dimensions(dimension, children) if children else dimension
        strategy = _choose_join_strategy(prejoined.rows, prejoined.base)
        if prejoined.key not in facts.columns and (
            prejoined.selective or strategy.shuffles
        ):
            pending.insert(0, prejoined)
        else:
            join_plan.insert(0, (prejoined, strategy))
    if pending:
        raise KeyError(
            f"Neither the facts nor an earlier dimension has the key {pending[0].key}."
        )

    shuffle_keys = [
        dimension.key for dimension, strategy in join_plan if strategy.shuffles
    ]
    hot_keys = (
        dict(zip(shuffle_keys, _find_hot_keys(facts, [[key] for key in shuffle_keys])))
        if shuffle_keys
        else {}
    )
    for dimension, strategy in join_plan:
        facts = _join_with_salting(
            facts,
            dimension.rows,
            [dimension.key],
            dimension.join_type,
            strategy,
            hot_keys.get(dimension.key),
        )
    return facts


def lookup_first(
    df: DataFrame, candidates: DataFrame, on: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Left join each row to its first matching candidate. No rows are dropped or duplicated."""
    return join_skewed(df, first_per_key(candidates, on, order_by), on, "left")


def has_hot_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate for rows whose ``key`` is frequent enough to overload a task, based on a sample of ``df``."""
    return (
        _salt_count(key, hot_keys) > 1
        if (hot_keys := _find_hot_keys(df, [key])[0])
        else F.lit(False)
    )


def _choose_join_strategy(
    right: DataFrame, base: DataFrame | None = None
) -> _JoinStrategy:
    sizing_df = right if base is None else base
    if not has_small_input(sizing_df):
        return (
            _JoinStrategy.HASH
            if has_small_input(right, get_shuffle_partitions(right.sparkSession))
            else _JoinStrategy.SORT
        )
    if (max_row_count := get_max_row_count(sizing_df)) is None:
        return _JoinStrategy.ADAPTIVE
    # Highly compressed files can look small enough for Spark to auto-broadcast even when their rows do not fit.
    return (
        _JoinStrategy.BROADCAST
        if fits_broadcast(right, max_row_count)
        else _JoinStrategy.FORCED_SORT
    )


def _prejoin_dimensions(parent: Dimension, children: Sequence[Dimension]) -> Dimension:
    dimensions = [parent, *children]
    return Dimension(
        join_dimensions(parent.rows, children),
        parent.key,
        optional=all(dimension.optional for dimension in dimensions),
        selective=any(dimension.selective for dimension in dimensions),
        base=parent.rows if parent.base is None else parent.base,
    )


def _join_with_salting(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    strategy: _JoinStrategy,
    left_hot_keys: HotKeys | None = None,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [
        name for name in on if left_types[name] != right_types[name]
    ]:
        raise TypeError(
            f"Join keys must have the same type on both sides: {', '.join(mismatched_keys)}"
        )

    salt_columns = []
    if left_hot_keys:
        left, right = _salt(left, right, _salt_count(on, left_hot_keys), "_left_salt")
        salt_columns.append("_left_salt")
    if right_hot_keys:
        right, left = _salt(right, left, _salt_count(on, right_hot_keys), "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(
        right.hint(strategy.hint) if strategy.hint else right, [*on, *salt_columns], how
    ).drop(*salt_columns)


def _find_hot_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> list[HotKeys]:
    """Find the hot values of each key from one sample. A value is hot if it exceeds half the average partition size.

    This yields fewer than two hot values per partition. Each gets enough salt buckets to reduce it to a quarter of the
    average partition size per bucket, rounded up to a power of two.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    keys_df = df.select(*{name: None for key in keys for name in key})
    sample = sample_rows(
        keys_df, max(_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_TASK * num_partitions)
    )
    # Append a constant key whose count gives the sample size.
    hashes = F.array(*(F.xxhash64(*key) for key in keys), F.lit(0))
    counts = (
        sample.select(F.posexplode(hashes).alias("key", "value"))
        .groupBy("key", "value")
        .count()
    )
    top_counts = counts.orderBy(F.desc("count"), F.desc("key")).take(
        2 * num_partitions * len(keys) + 1
    )

    hot_keys: list[HotKeys] = [{} for _ in keys]
    for key_index, key_hash, count in top_counts[1:]:
        avg_partition_size = top_counts[0]["count"] / num_partitions
        if count > max(1, avg_partition_size / 2):
            hot_keys[key_index][key_hash] = 2 ** math.ceil(
                math.log2(4 * count / avg_partition_size)
            )
    return hot_keys


def _salt_count(on: Sequence[str], hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key. A hash collision salts an extra key, which is harmless."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, salt_count in hot_keys.items():
        hashes_by_salt_count[salt_count].append(f"{key_hash}L")
    hash_expr = f"xxhash64({', '.join(map(quoted, on))})"
    cases = " ".join(
        f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return F.expr(f"CASE {cases} ELSE 1 END")


def _salt(
    skewed_df: DataFrame, other_df: DataFrame, salt_count: Column, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    salted = skewed_df.withColumn(
        salt_column,
        F.when(salt_count > 1, row_salt(skewed_df, salt_count)).otherwise(0),
    )
    replicated = other_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted, replicated
