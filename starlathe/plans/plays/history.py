"""SCD Type 2 user dimension, so that a level change neither overwrites history nor duplicates rows in a join.

A late-arriving play can split an existing validity period, and only the plays within that period determine where its
second half starts. The timestamp and level of every play are therefore stored in a separate narrow table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialize, temporary_folder
from starlathe.functions.times import from_epoch_millis
from starlathe.operators.joins import join_skewed
from starlathe.operators.periods import build_validity_periods
from starlathe.plans.plays import model
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse

OBSERVED_LEVELS = Table(
    "observed_levels", {"user_id": "bigint", "time": "timestamp_ntz", "level": "string"}
)
LEVEL_HISTORY = Table(
    "user_level_history",
    {
        "user_id": "bigint",
        "version": "int",
        "level": "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    key=["user_id", "version"],
)


def merge_level_history(events: DataFrame, warehouse: Warehouse) -> None:
    """Merge a batch of events into the level history in event-time order. The merge is idempotent.

    Plays with a null user, level or timestamp are ignored. If a user's plays share a timestamp, the maximum level is
    used. Only users in the batch are recomputed, from its earliest play onward, and only changed periods are written.
    After a failure, the previous dimension remains readable and the batch can be retried.
    """
    warehouse.create(OBSERVED_LEVELS, LEVEL_HISTORY)
    plays = model.with_numeric_user_id(model.filter_plays(events)).withColumn(
        "time", from_epoch_millis(F.col("ts"))
    )
    with temporary_folder(warehouse.spark, "history") as scratch:
        batch = materialize(plays.select(*OBSERVED_LEVELS.columns).dropna(), scratch)
        batch_users = materialize(
            batch.groupBy("user_id").agg(F.min("time").alias("earliest")), scratch
        )
        (min_event_time,) = batch_users.agg(F.min("earliest").cast("string")).first()
        if min_event_time is None:
            return
        cutoff = F.lit(min_event_time).cast("timestamp_ntz")

        existing_periods = join_skewed(
            warehouse.read(LEVEL_HISTORY), batch_users, ["user_id"], "left_semi"
        )
        prior_levels = existing_periods.where(F.col("valid_from") < cutoff).select(
            "user_id", "valid_from", "level"
        )
        recent_levels = warehouse.read(OBSERVED_LEVELS).where(F.col("time") >= cutoff)
        all_levels = batch.union(
            join_skewed(recent_levels, batch_users, ["user_id"], "left_semi")
        ).union(prior_levels)
        observations = all_levels.groupBy("user_id", "time").agg(
            F.max("level").alias("level")
        )
        periods = materialize(
            build_validity_periods(observations, "user_id", "time", "level"), scratch
        )

        warehouse.append(OBSERVED_LEVELS, batch)
        obsolete_periods = existing_periods.join(
            periods, list(LEVEL_HISTORY.key), "left_anti"
        )
        warehouse.upsert(
            LEVEL_HISTORY, periods.subtract(existing_periods), deleted=obsolete_periods
        )
