"""Star schema queries and OLAP operations: slice, dice, roll-up, drill-down and subtotals."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.operators.joins import Dimension, join_dimensions
from starlathe.operators.rows import union_by_name

Grouping = Sequence[str]


@dataclass(frozen=True)
class Star:
    """A fact table with named dimensions, queried by attribute name.

    Apart from join keys, each attribute belongs to one table. A dimension's key is a column of the fact table or, as
    in a snowflake schema, of another dimension. The same query therefore works on a materialized star schema and on
    its source tables. ``required`` lists the dimensions that a fact row must match even when none of their attributes
    are selected, and ``filtered`` lists those with a filter applied.
    """

    facts: DataFrame
    dimensions: Mapping[str, Dimension]
    required: tuple[str, ...] = ()
    filtered: tuple[str, ...] = ()

    def require(self, *dimensions: str) -> "Star":
        """Keep only the fact rows that have a match in each of the named dimensions."""
        return replace(self, required=(*self.required, *dimensions))

    def where(self, attribute: str, condition: Column) -> "Star":
        """Filter the fact rows by a condition on the table that contains ``attribute``."""
        name = self._dimension_of(attribute)
        if name is None:
            return replace(self, facts=self.facts.where(condition))
        dimension = self.dimensions[name]
        filtered_dim = replace(
            dimension,
            rows=dimension.rows.where(condition),
            optional=False,
            selective=True,
        )
        return replace(
            self,
            dimensions={**self.dimensions, name: filtered_dim},
            filtered=(*self.filtered, name),
        )

    def slice(self, attribute: str, member: object) -> "Star":
        """Filter one attribute to a single value."""
        return self.where(attribute, F.col(attribute) == member)

    def dice(self, members: Mapping[str, Collection[object]]) -> "Star":
        """Filter each of the given attributes to a set of values."""
        star = self
        for attribute, values in members.items():
            star = star.where(attribute, F.col(attribute).isin(*values))
        return star

    def select(self, *attributes: str) -> DataFrame:
        """Return one row per fact with the given attributes, reading only the dimensions and columns needed.

        Filtered dimensions are joined first, in the order they were filtered, since they reduce the fact row count.
        """
        dim_names = [
            *self.filtered,
            *self.required,
            *map(self._dimension_of, attributes),
        ]
        dims_to_join = {
            name: self.dimensions[name]
            for target in dim_names
            for name in self._path(target)
        }
        required_cols = {
            *attributes,
            *(dimension.key for dimension in dims_to_join.values()),
        }

        def prune_columns(df: DataFrame) -> DataFrame:
            return df.select(
                *(column for column in df.columns if column in required_cols)
            )

        dimensions = [
            replace(dimension, rows=prune_columns(dimension.rows))
            for dimension in dims_to_join.values()
        ]
        return join_dimensions(prune_columns(self.facts), dimensions).select(
            *attributes
        )

    def _dimension_of(self, attribute: str) -> str | None:
        if attribute in self.facts.columns:
            return None
        for name, dimension in self.dimensions.items():
            if attribute != dimension.key and attribute in dimension.rows.columns:
                return name
        raise KeyError(f"The star has no attribute {attribute!r}.")

    def _path(self, name: str | None) -> list[str]:
        """Return the dimensions on the join path from the fact table, ending with the named one."""
        return (
            []
            if name is None
            else [*self._path(self._dimension_of(self.dimensions[name].key)), name]
        )


def get_cube_groupings(levels: Sequence[str]) -> list[Grouping]:
    """Return the grouping sets of a full cube: every subset of ``levels``."""
    return [
        grouping
        for size in range(len(levels) + 1)
        for grouping in combinations(levels, size)
    ]


def subtotals(
    cells: DataFrame,
    levels: Sequence[str],
    measures: str | Sequence[str],
    groupings: Sequence[Grouping],
) -> DataFrame:
    """Sum one or more additive measures for each grouping set in a single pass.

    Rolled-up levels are null. ``grouping_level`` is a bitmask of the rolled-up levels, with the first level as the
    most significant bit; it distinguishes a subtotal from a real null. Pre-aggregate ``cells`` by all levels, since
    Spark replicates each input row once per grouping set.
    """
    sets = _deduplicate_groupings(levels, groupings)
    measure_cols = [measures] if isinstance(measures, str) else measures
    totals = (
        F.sum(name).cast(cells.schema[name].dataType).alias(name)
        for name in measure_cols
    )
    aggregated = cells.groupingSets(sets, *levels).agg(
        F.grouping_id().cast("int").alias("grouping_level"), *totals
    )
    return aggregated.select("grouping_level", *levels, *measure_cols)


def stacked_subtotals(
    cells: DataFrame, levels: Sequence[str], measure: str, groupings: Sequence[Grouping]
) -> DataFrame:
    """Return the same rows as :func:`subtotals`, computed as a union of one aggregation per grouping set."""
    total = F.sum(measure).cast(cells.schema[measure].dataType).alias(measure)

    def aggregate_grouping(grouping: Grouping) -> DataFrame:
        grouping_id = sum(
            2**bit
            for bit, level in enumerate(reversed(levels))
            if level not in grouping
        )
        return cells.groupBy(F.lit(grouping_id).alias("grouping_level"), *grouping).agg(
            total
        )

    empty_df = cells.limit(0)
    aggregated = union_by_name(
        [empty_df, *map(aggregate_grouping, _deduplicate_groupings(levels, groupings))]
    )
    return aggregated.select("grouping_level", *levels, measure)


def _deduplicate_groupings(
    levels: Sequence[str], groupings: Sequence[Grouping]
) -> list[Grouping]:
    if unknown_levels := {level for grouping in groupings for level in grouping} - set(
        levels
    ):
        raise ValueError(
            f"Groupings name unknown levels: {', '.join(sorted(unknown_levels))}"
        )
    return list(
        dict.fromkeys(
            tuple(level for level in levels if level in grouping)
            for grouping in groupings
        )
    )
