"""DataFrame helpers for the corpus operators: prepare input columns, materialize steps and attach results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.folders import materialize, temporary_folder
from starlathe.schemas import quoted
from starlathe.session import sql_settings

Materializer = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Once a step's result is materialized, its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_UNIFORM_RESOLUTION = 2**53


def column(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def row_key(id_col: str, content_col: str) -> Column:
    """Build a key that identifies and orders rows: by id, nulls last, then by content hash.

    The key itself is never null, so it is a safe join key and distributes rows evenly even if most ids are null.
    """
    row_id = column(id_col)
    content_hash = F.xxhash64(column(content_col))
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        content_hash.alias("version"),
    )


def stash_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns, and rename the input columns to numbered placeholders to avoid name collisions."""
    return rows.select("*", *working_cols.values()).toDF(
        *_placeholder_names(len(rows.columns)), *working_cols
    )


def restore_columns(
    stashed_df: DataFrame, names: Sequence[str], results: Mapping[str, Column]
) -> DataFrame:
    """Undo :func:`stash_columns` for ``names``, and add ``results``, replacing any columns of the same name."""
    result_cols = {name.lower(): value.alias(name) for name, value in results.items()}
    restored_cols = [
        result_cols.pop(name.lower(), F.col(placeholder).alias(name))
        for name, placeholder in zip(names, _placeholder_names(len(names)))
    ]
    return stashed_df.select(*restored_cols, *result_cols.values())


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row regardless of downstream use."""
    stashed_df = stash_columns(rows, result=F.explode(F.array(struct_expr)))
    field_names = stashed_df.schema["result"].dataType.names
    return restore_columns(
        stashed_df, rows.columns, {name: F.col("result")[name] for name in field_names}
    )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared folder until the ``with`` block exits.

    Materializing also helps with hot keys. Spark cannot split a skewed join partition if the other side comes directly
    from an aggregation, but it can if that side was materialized. Operators therefore pre-aggregate a hot key in each
    task, materialize the totals, and then join them back.
    """
    with temporary_folder(spark, label) as scratch, sql_settings(spark, _STEP_SETTINGS):
        yield partial(materialize, scratch=scratch)


def deterministic_uniform(*key_cols: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the key, so task retries produce the same value."""
    return (
        F.pmod(F.xxhash64(*key_cols), F.lit(_UNIFORM_RESOLUTION)) / _UNIFORM_RESOLUTION
    )


def bounded_sample(rows: DataFrame, max_rows: int, key: Column) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``. Only the hashes are sorted; the rows are not shuffled."""
    row_count = rows.count()
    if row_count <= max_rows:
        return rows
    random_value = deterministic_uniform(F.lit("sample"), key)
    candidates_df = rows.select(random_value.alias("draw")).where(
        F.col("draw") < 2 * (max_rows + 10) / row_count
    )
    (cutoff,) = (
        candidates_df.orderBy("draw").limit(max_rows + 1).agg(F.max("draw")).first()
    )
    return rows.where(random_value < F.lit(cutoff))


def _placeholder_names(count: int) -> list[str]:
    return [f"_{index}" for index in range(count)]
