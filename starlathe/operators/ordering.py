"""Sort order definitions and range partitioning for parallel processing of ordered data."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.operators.rows import with_materialized_column
from starlathe.operators.sampling import sample_rows
from starlathe.schemas import quoted
from starlathe.session import get_shuffle_partitions

RANGE_COLUMN = "_range"

_RANGES_PER_TASK = 4
_MAX_DEPTH = 16
_SAMPLE_ROWS_PER_RANGE = 16

# Range bounds are embedded in the query plan as strings, so their types must round-trip through a string cast.
_BOUND_TYPES = "boolean tinyint smallint int bigint float double decimal string date timestamp_ntz".split()


@dataclass(frozen=True)
class SortKey:
    """A sort column and its direction. Null is the lowest value, and strings sort by code point."""

    name: str
    descending: bool = False

    @property
    def column(self) -> Column:
        return F.desc(self.name) if self.descending else F.asc(self.name)


# A plain column name sorts ascending.
SortOrder = Sequence[str | SortKey]


def descending(name: str) -> SortKey:
    return SortKey(name, descending=True)


def to_sort_keys(order_by: SortOrder) -> list[SortKey]:
    return [SortKey(key) if isinstance(key, str) else key for key in order_by]


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal from a single SQL expression, avoiding one JVM call per element."""
    return F.expr(_array_sql(values, element_type))


class SortRanges:
    """Range partitioner that splits a sort order into roughly equal ranges, a few per shuffle partition.

    Range ``r`` holds the rows after ``bounds[r - 1]``, up to and including ``bounds[r]``. The bounds are computed
    once from a bounded sample, so unlike ``repartitionByRange``, range assignment is deterministic across jobs and
    retries. Per-range totals from one pass can therefore be reused in another without persisting the sorted rows.
    """

    def __init__(self, rows: DataFrame, order_by: SortOrder):
        self.keys = to_sort_keys(order_by)
        self._types = dict(rows.select(*(key.name for key in self.keys)).dtypes)
        if unsupported := [
            name
            for name, dtype in self._types.items()
            if dtype.partition("(")[0] not in _BOUND_TYPES
        ]:
            raise TypeError(
                f"Cannot cut ranges on {', '.join(unsupported)}; use one of {', '.join(_BOUND_TYPES)}."
            )

        depth = min(
            _MAX_DEPTH,
            math.ceil(
                math.log2(_RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession))
            ),
        )
        sample = sample_rows(
            rows.select(*self._types), _SAMPLE_ROWS_PER_RANGE * 2**depth
        )
        ordered = (
            sample.orderBy(*(key.column for key in self.keys))
            .select(*map(self._as_text, self._types))
            .collect()
        )
        self._depth = depth if ordered else 0
        self.bounds = [
            ordered[len(ordered) * i // 2**depth].asDict()
            for i in range(1, 2**self._depth)
        ]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's range ID as ``RANGE_COLUMN``, using a binary search over the bounds.

        Each search step is materialized separately. Otherwise code generation would fuse the steps into one method
        too large for the JVM to JIT-compile, which is several times slower.
        """
        rows = rows.withColumn(RANGE_COLUMN, F.lit(0))
        for level in range(self._depth):
            stride = 2 ** (self._depth - level)
            is_after = self._is_after(self.bounds[stride // 2 - 1 :: stride])
            rows = with_materialized_column(
                rows,
                RANGE_COLUMN,
                F.expr(f"2 * {RANGE_COLUMN} + CAST({is_after} AS int)"),
            )
        return rows

    def at_lower_bound(self, columns: Sequence[str]) -> Column:
        """Return whether a row equals its range's exclusive lower bound on the given columns."""
        return self._equals_bound(f"{RANGE_COLUMN} - 1", columns)

    def at_upper_bound(self, columns: Sequence[str]) -> Column:
        """Return whether a row equals its range's inclusive upper bound on the given columns."""
        return self._equals_bound(RANGE_COLUMN, columns)

    def _equals_bound(self, index: str, columns: Sequence[str]) -> Column:
        conditions = (
            f"{quoted(name)} <=> {self._value(self.bounds, index, name)}"
            for name in columns
        )
        return F.expr(
            " AND ".join(
                [f"{index} >= 0 AND {index} < {len(self.bounds)}", *conditions]
            )
        )

    def _is_after(self, bounds: Sequence[dict]) -> str:
        """Build a SQL predicate for whether a row sorts after its bound, comparing the keys lexicographically."""
        cases = []
        for key in self.keys:
            column = quoted(key.name)
            bound = self._value(bounds, RANGE_COLUMN, key.name)
            high, low = (bound, column) if key.descending else (column, bound)
            cases.append(
                f"WHEN NOT {high} <=> {low} THEN coalesce({high} > {low}, {low} IS NULL)"
            )
        return f"CASE {' '.join(cases)} ELSE false END"

    def _value(self, bounds: Sequence[dict], index: str, name: str) -> str:
        return f"get({_array_sql([bound[name] for bound in bounds], self._types[name])}, {index})"

    def _as_text(self, name: str) -> Column:
        """Cast a column to string. Adding zero normalizes -0.0 to 0.0, so equal values give equal strings."""
        value = (
            F.col(name) + 0 if self._types[name] in ("float", "double") else F.col(name)
        )
        return value.cast("string").alias(name)


def _array_sql(values: Sequence[object], element_type: str) -> str:
    """Build a SQL array expression, encoding the values as JSON in a binary literal to avoid escaping."""
    json_str = json.dumps([None if value is None else str(value) for value in values])
    return f"CAST(from_json(CAST(X'{json_str.encode().hex()}' AS string), 'array<string>') AS array<{element_type}>)"
