"""Summary statistics for tables and groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starlathe.operators.rows import union_by_name
from starlathe.schemas import create_empty_df

PROFILE_COLUMNS = {
    "column_name": "string",
    "value_count": "bigint",
    "mean": "double",
    "stddev": "double",
    "min_number": "double",
    "max_number": "double",
    "min_text": "string",
    "max_text": "string",
}


def compute_group_stats(df: DataFrame, group_col: str, measure: str) -> DataFrame:
    """Return ``max_<measure>``, ``min_<measure>`` and the unrounded ``average_<measure>`` for each group."""
    return df.groupBy(group_col).agg(
        F.max(measure).alias(f"max_{measure}"),
        F.min(measure).alias(f"min_{measure}"),
        F.try_divide(F.sum(measure).cast("double"), F.count(measure)).alias(
            f"average_{measure}"
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute summary statistics for every column, ignoring nulls. Each column is read once.

    All columns get a count, minimum and maximum. Numeric columns also get a mean and sample standard deviation.
    """

    def describe_numeric(name: str) -> list[Column]:
        agg_funcs = {
            "mean": F.avg,
            "stddev": F.stddev_samp,
            "min_number": F.min,
            "max_number": F.max,
        }
        return [
            agg_func(name).cast("double").alias(label)
            for label, agg_func in agg_funcs.items()
        ]

    def describe_other(name: str) -> list[Column]:
        return [
            F.min(name).cast("string").alias("min_text"),
            F.max(name).cast("string").alias("max_text"),
        ]

    def profile(
        columns: Sequence[str], describe: Callable[[str], list[Column]]
    ) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("value_count"),
                *describe(name),
            )
            for name in columns
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    # Aggregate numeric columns separately, since strings in the aggregation buffer prevent code generation.
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    other_cols = [name for name in df.columns if name not in numeric_cols]
    profiles = [
        profile(*spec)
        for spec in ((numeric_cols, describe_numeric), (other_cols, describe_other))
        if spec[0]
    ]
    return union_by_name([create_empty_df(df.sparkSession, PROFILE_COLUMNS), *profiles])
