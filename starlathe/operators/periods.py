"""Build versioned validity periods (SCD Type 2) from observations of a changing value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_validity_periods(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into one row with ``version``, ``valid_from`` and ``valid_to``.

    Versions start at 1. ``valid_to`` is the start of the next period, or null for the current one. Input columns must
    be non-null, with at most one observation per key and timestamp. To limit skew, changes are detected within each
    hour and then merged across hours, so a task gets at most one hour of a hot key's rows, or one row per hour.
    """
    in_hour = Window.partitionBy(key, "hour").orderBy(time_col)
    over_hours = Window.partitionBy(key).orderBy("hour")
    full_hour = in_hour.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hour = F.timestamp_diff(
        "HOUR", F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), F.col(time_col)
    ).alias("hour")
    lagged = observations.select(key, time_col, value_col, hour).withColumns(
        {
            "previous": F.lag(value_col).over(in_hour),
            "closing": F.last(value_col).over(full_hour),
        }
    )
    hour_starts = lagged.where(F.col("previous").isNull()).withColumn(
        "previous", F.lag("closing").over(over_hours)
    )
    changes = (
        lagged.dropna(subset="previous")
        .union(hour_starts)
        .where(~F.col("previous").eqNullSafe(F.col(value_col)))
    )

    hourly_stats = changes.groupBy(key, "hour").agg(
        F.count("*").alias("starts"), F.min(time_col).alias("first")
    )
    version_offset = F.sum("starts").over(over_hours) - F.col("starts")
    next_start = F.lead("first").over(over_hours)
    hourly_offsets = hourly_stats.select(
        key, "hour", version_offset.alias("earlier"), next_start.alias("following")
    )
    return changes.join(hourly_offsets, [key, "hour"]).select(
        key,
        (F.col("earlier") + F.row_number().over(in_hour)).cast("int").alias("version"),
        value_col,
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(in_hour), "following").alias("valid_to"),
    )
