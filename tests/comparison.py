"""Helpers for comparing results, ignoring row order and floating-point error caused by summation order."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    mismatch = next(
        (
            (one, other)
            for one, other in zip(actual_rows, expected_rows)
            if not _is_close(one, other)
        ),
        None,
    )
    assert mismatch is None, f"found {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, surrogate_keys: Sequence[str] = ()
) -> None:
    """Assert that schema and rows match a DuckDB query. Compare ``surrogate_keys``, assigned in any order, as sets."""
    with connect_duckdb(data_dir) as connection:
        expected_relation = connection.sql(sql)
        assert actual_df.columns == expected_relation.columns
        for (name, actual), expected in zip(
            actual_df.dtypes, map(str, expected_relation.types)
        ):
            assert actual == _SPARK_TYPES.get(
                expected, expected.lower()
            ) or expected.startswith("STRUCT"), name
        result_sets = actual_df.collect(), expected_relation.fetchall()

    for index in map(actual_df.columns.index, surrogate_keys):
        actual, expected = ({row[index] for row in rows} for rows in result_sets)
        assert actual == expected
    deterministic_indices = [
        index
        for index, name in enumerate(actual_df.columns)
        if name not in surrogate_keys
    ]
    assert_rows_equal(
        *(
            [[row[index] for index in deterministic_indices] for row in rows]
            for rows in result_sets
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def _collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with doubles last, so that floating-point error doesn't change which rows are paired."""
    exact_values = [None if isinstance(value, float) else repr(value) for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(one: object, other: object) -> bool:
    if one == other:
        return True
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return (
        isinstance(one, float)
        and isinstance(other, float)
        and math.isclose(one, other, rel_tol=1e-9)
    )
