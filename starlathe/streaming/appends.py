"""Append-only tables loaded from a stream of event files.

Tables are partitioned by ``batch_id``, so a retried batch overwrites only its own rows. Each batch lists and registers
only the partition directories that it touches, so its cost doesn't grow with the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialized
from starlathe.functions.times import date_key, from_epoch_millis
from starlathe.operators.copies import get_new_rows
from starlathe.operators.rejects import accepted, rejected
from starlathe.operators.rows import union_by_name
from starlathe.plans.plays import refresh
from starlathe.plans.plays.inputs import parse_events, validate_event_lines
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import EVENT_COLUMNS
from starlathe.streaming.files import FileStream

LIVE_SONGPLAYS = Table(
    "live_songplays",
    {**refresh.SONGPLAYS.columns, "batch_id": "bigint"},
    partition_by=["batch_id"],
    screened=True,
)
# Clean events are partitioned by event date, as yyyyMMdd.
CLEAN_EVENTS = Table(
    "clean_events",
    {**EVENT_COLUMNS, "fingerprint": "binary", "day": "int", "batch_id": "bigint"},
    partition_by=["day", "batch_id"],
    screened=True,
)
_UNKNOWN_DAY = 0
# The fingerprint alone uniquely identifies an event. The leading columns cluster events by day and user.
_EVENT_KEY = ("day", "user_id", "ts", "fingerprint")


def keep_songplays(
    events: FileStream, catalog: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Incrementally load the songplays fact table. It matches a full refresh as long as the catalog is unchanged.

    Malformed lines and plays that are missing a required value are quarantined as rejects.
    """
    with materialized(
        catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    ) as songs_df:

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            with materialized(batch_df) as validated_df:
                combined_df = union_by_name(
                    [
                        refresh.songplays(accepted(validated_df), songs_df),
                        rejected(validated_df),
                    ]
                )
                output_df = combined_df.withColumn("batch_id", F.lit(batch_id))
                warehouse.replace_partitions(
                    LIVE_SONGPLAYS, output_df, [{"batch_id": batch_id}]
                )

        parsed_df = parse_events(events.lines(warehouse.spark))
        return events.run(parsed_df, warehouse, LIVE_SONGPLAYS, append_batch).drop(
            "batch_id"
        )


def keep_clean_events(events: FileStream, warehouse: Warehouse) -> DataFrame:
    """Maintain a deduplicated events table, however late a duplicate arrives. Malformed lines are quarantined.

    Spark's built-in deduplication either keeps unbounded state or evicts events after a watermark. This deduplicates
    against the target table instead: duplicates share a timestamp, so a batch is compared only with the day partitions
    in which it has events, and only on a narrow key that ends in the SHA-256 of all fields. A single shuffle removes
    duplicates within the batch, drops events that are already stored, and clusters the rest by day.
    """
    # Adding zero normalizes -0.0 to 0.0. The two are numerically equal but serialize differently.
    normalized_doubles = {
        name: F.col(name) + 0.0
        for name, data_type in EVENT_COLUMNS.items()
        if data_type == "double"
    }
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*EVENT_COLUMNS)), 256))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as validated_df:
            days = [
                day
                for (day,) in accepted(validated_df).select("day").distinct().collect()
            ]
            existing_df = warehouse.read_partitions(
                CLEAN_EVENTS, ({"day": day} for day in days)
            )
            incoming_df = (
                accepted(validated_df)
                .withColumns(normalized_doubles)
                .withColumn("fingerprint", fingerprint)
            )
            new_events_df = get_new_rows(
                incoming_df, existing_df.where(F.col("batch_id") < batch_id), _EVENT_KEY
            )
            combined_df = union_by_name(
                [
                    new_events_df,
                    rejected(validated_df).withColumn("day", F.lit(_UNKNOWN_DAY)),
                ]
            )
            partitions = [
                {"day": day, "batch_id": batch_id} for day in {*days, _UNKNOWN_DAY}
            ]
            warehouse.replace_partitions(
                CLEAN_EVENTS,
                combined_df.withColumn("batch_id", F.lit(batch_id)),
                partitions,
            )

    event_day = F.coalesce(
        date_key(from_epoch_millis(F.col("ts"))), F.lit(_UNKNOWN_DAY)
    )
    parsed_df = (
        validate_event_lines(events.lines(warehouse.spark))
        .drop("file_path")
        .withColumn("day", event_day)
    )
    return events.run(parsed_df, warehouse, CLEAN_EVENTS, append_batch).select(
        *EVENT_COLUMNS
    )
