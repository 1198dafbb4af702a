"""Data quality checks for constraints that Parquet doesn't enforce. Reports return results; quality gates raise."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.operators.rows import union_with_label


class EmptyTableError(ValueError):
    """Raised when one or more tables are empty after a load."""

    def __init__(self, tables: Sequence[str]):
        super().__init__(f"Tables without rows: {', '.join(tables)}")
        self.tables = list(tables)


def check_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and a ``passed`` flag that is true if the table is non-empty."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name").withColumn(
        "passed", F.col("row_count") > 0
    )


def require_rows(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`EmptyTableError` listing any empty tables. Reads only up to each table's first row."""
    if empty_tables := [name for name, df in tables.items() if df.isEmpty()]:
        raise EmptyTableError(empty_tables)


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key as a '/'-joined ``key_value`` with its ``occurrences``. Skips keys containing null."""
    counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("occurrences"))
    )
    key_value = F.concat_ws("/", *(F.col(name).cast("string") for name in key_cols))
    return counts.where(F.col("occurrences") > 1).select(
        key_value.alias("key_value"), "occurrences"
    )


def count_column_violations(
    df: DataFrame,
    required_cols: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Count not-null and maximum length violations per column in a single scan. Lengths are in code points."""
    rules = [(name, "required", F.col(name).isNull()) for name in required_cols]
    rules += [
        (name, "width", F.length(name) > limit)
        for name, limit in (max_lengths or {}).items()
    ]
    results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(is_violation).alias("violations"),
        )
        for name, rule, is_violation in rules
    ]
    report = df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))
    return report.withColumn("passed", F.col("violations") == 0)


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key value with no parent row, as ``missing_id`` with its ``orphan_rows`` count.

    Child rows are aggregated by key before the join, so a hot key doesn't cause skew.
    """
    grouped = child_df.where(F.col(foreign_key).isNotNull()).groupBy(
        F.col(foreign_key).alias("missing_id")
    )
    parent_keys = parent_df.select(F.col(parent_key).alias("missing_id"))
    return grouped.agg(F.count("*").alias("orphan_rows")).join(
        parent_keys, "missing_id", "left_anti"
    )


def find_orphans_by_parent(
    child_df: DataFrame, parents: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Like :func:`find_orphans`, but check several integer foreign keys in a single scan of the child table.

    Each parent DataFrame holds only its key column, which must have the same name in ``child_df``. The output column
    ``label_col`` holds the parent's name.
    """
    keys = (
        F.struct(F.lit(name), F.col(parent.columns[0]).cast("bigint"))
        for name, parent in parents.items()
    )
    child_keys = child_df.select(
        F.inline(F.array(*keys)).alias(label_col, "missing_id")
    ).dropna()
    parent_keys = union_with_label(
        {name: parent.toDF("missing_id") for name, parent in parents.items()}, label_col
    )
    counts = child_keys.groupBy(label_col, "missing_id").agg(
        F.count("*").alias("orphan_rows")
    )
    return counts.join(parent_keys, [label_col, "missing_id"], "left_anti")
