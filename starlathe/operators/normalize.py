"""Lossless normalization: extract list columns and repeated column groups into separate tables, and restore them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.operators.joins import join_skewed
from starlathe.operators.keys import with_dense_key

POSITION_COLUMN = "list_position"


def unnest(rows: DataFrame, list_column: str, element: str) -> DataFrame:
    """Explode a list column into one row per element (1NF), with a 1-based ``list_position`` and all other columns."""
    other_columns = [name for name in rows.columns if name != list_column]
    elements = rows.select(
        *other_columns, F.posexplode(list_column).alias(POSITION_COLUMN, element)
    )
    return elements.withColumn(POSITION_COLUMN, F.col(POSITION_COLUMN) + 1)


def extract_list_table(
    rows: DataFrame, key: str, list_column: str, element: str, length: str
) -> tuple[DataFrame, DataFrame]:
    """Extract a list column into a child table and return the parent and child tables. ``key`` must be unique.

    The parent table keeps each list's ``length`` to distinguish empty lists from nulls.
    """
    size = F.when(F.col(list_column).isNotNull(), F.size(list_column))
    return rows.withColumn(length, size).drop(list_column), unnest(
        rows.select(key, list_column), list_column, element
    )


def restore_list_column(
    rows: DataFrame,
    elements: DataFrame,
    key: str,
    list_column: str,
    element: str,
    length: str,
) -> DataFrame:
    """Reverse :func:`extract_list_table`. Collecting per key is safe because each list originally fit in one row."""
    sorted_elements = F.sort_array(F.collect_list(F.struct(POSITION_COLUMN, element)))[
        element
    ]
    lists = elements.groupBy(key).agg(sorted_elements.alias(list_column))
    restored = F.when(F.col(length) == 0, F.array()).otherwise(F.col(list_column))
    return rows.join(lists, key, "left").withColumn(list_column, restored).drop(length)


def extract_lookup_table(
    rows: DataFrame, columns: Sequence[str], key: str
) -> tuple[DataFrame, DataFrame]:
    """Extract a repeated column group into a lookup table (2NF and 3NF) and return the main and lookup tables.

    The lookup has one row per distinct combination, with a surrogate ``key`` starting at 1 that replaces the columns in
    the main table. The columns are compared as a struct, which is null-safe. Joining on ``key`` restores the input.
    """
    packed = rows.withColumn("_group", F.struct(*columns)).drop(*columns)
    lookup = with_dense_key(packed.select("_group").distinct(), key)
    return join_skewed(packed, lookup, ["_group"]).drop("_group"), lookup.select(
        key, "_group.*"
    )
