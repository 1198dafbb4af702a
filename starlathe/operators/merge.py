"""Upserts and other key conflict handling, implemented as set operations.

Spark has no arrival order, so each operator orders rows by explicit columns. Nulls sort first, and the remaining
columns break ties, which makes results deterministic. Rows are partially aggregated before the shuffle, so a hot key
contributes only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row for each key. Nulls are never filled from other rows."""
    return _select_one_per_key(df, key, order_by, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the last row for each key. Nulls are never filled from other rows."""
    return _select_one_per_key(df, key, order_by, F.max)


def get_rows_to_insert(
    target: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the batch's first row for each key not already in ``target``, as in ``ON CONFLICT DO NOTHING``."""
    return (
        first_per_key(batch, key, order_by)
        .join(target, list(key), "left_anti")
        .select(*target.columns)
    )


def upsert_rows(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``changes`` upserted: matching rows are replaced and new keys are inserted.

    ``changes`` must have one row per key and no null keys. Deduplicate a batch with :func:`last_per_key` first.
    """
    unchanged = target.join(changes.select(*key), list(key), "left_anti")
    return unchanged.select(*target.columns).unionByName(
        changes.select(*target.columns)
    )


def upsert_columns(
    target: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    keep_columns: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return ``target`` with new keys inserted and only ``update_columns`` updated for existing keys.

    See :func:`first_and_last_per_key`. Because the table retains the ordering columns, the upsert is idempotent and
    independent of batch boundaries.
    """
    return first_and_last_per_key(
        target.unionByName(batch), key, keep_columns, update_columns
    ).select(*target.columns)


def first_and_last_per_key(
    df: DataFrame,
    key: Sequence[str],
    first_columns: Sequence[str],
    last_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key with the minimum ``first_columns`` and maximum ``last_columns``, each compared as a struct.

    Start each list with its ordering column, such as an event time.
    """
    aggregated = df.groupBy(*key).agg(
        F.min(F.struct(*first_columns)).alias("_first"),
        F.max(F.struct(*last_columns)).alias("_last"),
    )
    return aggregated.select(*key, "_first.*", "_last.*")


def _select_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in key
    ]
    aggregated = df.groupBy(*key).agg(agg_fn(F.struct(*value_columns)).alias("_row"))
    return aggregated.select(*key, "_row.*").select(*df.columns)
