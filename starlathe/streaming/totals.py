"""Running totals per user, hour and station.

There is no watermark, so late data is always counted and results don't depend on file order or batch boundaries. The
state store holds one row per key, and rows are partially aggregated in each task before the shuffle. Malformed lines
pass through the same aggregation under their own grouping keys, so that the files are parsed only once. They are
written to ``<table>_rejects``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialized
from starlathe.functions.times import (
    MILLIS_PER_HOUR,
    from_epoch_millis,
    is_epoch_millis,
)
from starlathe.operators.rejects import (
    REJECT_COLUMNS,
    accepted,
    is_rejected,
    is_reportable_reject,
)
from starlathe.plans.plays.inputs import validate_event_lines
from starlathe.plans.plays.model import PLAY_PAGE, with_numeric_user_id
from starlathe.plans.trips.jobs import TRIPS
from starlathe.plans.trips.reports import (
    traffic_count_aggregates,
    explode_trip_endpoints,
)
from starlathe.session import get_storage_partitions
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.delimited import CsvFormat
from starlathe.streaming.files import FileStream

USER_LEVELS = Table(
    "user_levels",
    {
        "user_id": "bigint",
        "level": "string",
        "last_play_time": "timestamp_ntz",
        "plays": "bigint",
    },
    key=["user_id"],
)
HOURLY_PLAYS = Table(
    "hourly_plays",
    {"hour_start": "timestamp_ntz", "plays": "bigint", "paid_plays": "bigint"},
    key=["hour_start"],
)
STATION_TOTALS = Table(
    "station_totals",
    {"station_id": "bigint", "num_departures": "bigint", "num_arrivals": "bigint"},
    key=["station_id"],
)

# This setting fixes the number of state store partitions when a stream first starts.
_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State grows with the number of keys and malformed lines, so it is kept on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Hours and stations have low cardinality. A state store per shuffle task would write mostly empty files every batch.
_SMALL_STATE_PARTITIONS = 4


def keep_user_levels(events: FileStream, warehouse: Warehouse) -> DataFrame:
    """Maintain each user's play count and latest level. An out-of-order play is counted but doesn't change the level."""
    plays_df = with_numeric_user_id(_screen_timestamped_plays(events, warehouse)).where(
        F.col("user_id").isNotNull() | is_rejected()
    )
    latest_play = F.max(F.struct("ts", "level"))
    aggregates = (
        latest_play["level"].alias("level"),
        from_epoch_millis(latest_play["ts"]).alias("last_play_time"),
        _count_plays(),
    )
    return _upsert_running_totals(
        plays_df,
        aggregates,
        events,
        warehouse,
        USER_LEVELS,
        get_storage_partitions(warehouse.spark),
    )


def keep_hourly_plays(events: FileStream, warehouse: Warehouse) -> DataFrame:
    """Maintain play counts per clock hour, updating past hours when late events arrive."""
    plays_df = _screen_timestamped_plays(events, warehouse).withColumn(
        "hour_start", from_epoch_millis(F.col("ts"), MILLIS_PER_HOUR)
    )
    aggregates = _count_plays(), F.count_if(F.col("level") == "paid").alias(
        "paid_plays"
    )
    return _upsert_running_totals(
        plays_df, aggregates, events, warehouse, HOURLY_PLAYS, _SMALL_STATE_PARTITIONS
    )


def keep_station_totals(
    trips: FileStream, warehouse: Warehouse, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Maintain departure and arrival counts per station, without reprocessing earlier trip files."""
    endpoints_df = explode_trip_endpoints(
        trips.csv(warehouse.spark, TRIPS.columns, csv_format)
    )
    deduplicated_df = endpoints_df.where(~is_rejected() | F.col("is_departure"))
    return _upsert_running_totals(
        deduplicated_df,
        traffic_count_aggregates(),
        trips,
        warehouse,
        STATION_TOTALS,
        _SMALL_STATE_PARTITIONS,
    )


def get_rejects_table(table: Table) -> Table:
    """Return the definition of the rejects table for a running-totals table."""
    return Table(
        f"{table.name}_rejects",
        {**REJECT_COLUMNS, "batch_id": "bigint"},
        partition_by=["batch_id"],
    )


def _upsert_running_totals(
    validated_df: DataFrame,
    aggregates: tuple[Column, ...],
    stream: FileStream,
    warehouse: Warehouse,
    table: Table,
    state_partitions: int,
) -> DataFrame:
    """Aggregate the stream and upsert the totals of the keys updated in each batch. The write is idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as updates_df:
            warehouse.upsert(table, accepted(updates_df))
            if not (rejects_df := updates_df.where(is_rejected())).isEmpty():
                exploded_df = rejects_df.withColumn(
                    "copy", F.explode(F.sequence(F.lit(1), "copies"))
                )
                output_df = exploded_df.withColumn("batch_id", F.lit(batch_id))
                warehouse.replace_partitions(
                    get_rejects_table(table), output_df, [{"batch_id": batch_id}]
                )

    warehouse.create(get_rejects_table(table))
    totals_df = validated_df.groupBy(*table.key, *REJECT_COLUMNS).agg(
        *aggregates, F.count("*").alias("copies")
    )
    return stream.run(
        totals_df,
        warehouse,
        table,
        upsert_batch,
        {**_ROCKSDB_STATE_SETTINGS, _STATE_PARTITIONS_KEY: str(state_partitions)},
    )


def _screen_timestamped_plays(events: FileStream, warehouse: Warehouse) -> DataFrame:
    """Return the play events that have a valid timestamp, along with the reportable rejects."""
    validated_df = validate_event_lines(
        events.lines(warehouse.spark), names=["user_id", "ts", "page", "level"]
    )
    return validated_df.where(
        ((F.col("page") == PLAY_PAGE) & is_epoch_millis(F.col("ts")))
        | is_reportable_reject()
    )


def _count_plays() -> Column:
    return F.count("*").alias("plays")
