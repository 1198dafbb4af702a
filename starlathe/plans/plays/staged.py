"""Bulk load: copy both inputs to staging tables, then populate a star schema bucketed for joins on ``song_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.folders import temporary_folder
from starlathe.functions.times import WeekdayNumbering
from starlathe.operators.joins import join_skewed
from starlathe.operators.keys import with_dense_key
from starlathe.plans.plays import model
from starlathe.plans.plays.inputs import stage_inputs
from starlathe.session import run_concurrently
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.json_lines import TextCleaningOptions
from starlathe.sources.lines import Source

SONGPLAYS = Table(
    "songplays",
    {"songplay_id": "bigint", **model.SONGPLAY_COLUMNS},
    key=["songplay_id"],
    required=["start_time", "session_id"],
    bucket_by=["song_id"],
    sort_by=["start_time"],
)
USERS = Table("users", model.USER_COLUMNS)
SONGS = Table(
    "songs",
    {**model.SONG_COLUMNS, "duration": model.INTEGER_DECIMAL_TYPE},
    required=["song_id", "artist_id"],
    bucket_by=["song_id"],
    sort_by=["artist_id"],
)
ARTISTS = Table(
    "artists", model.ARTIST_COLUMNS, required=["artist_id"], sort_by=["artist_id"]
)
TIME = Table("time", model.TIME_COLUMNS, key=["start_time"], sort_by=["start_time"])


def users(events: DataFrame) -> DataFrame:
    """Return distinct users from all events. A user whose level changed has one row per level."""
    return model.select_user_columns(events).dropna(subset="user_id").distinct()


def songs(catalog: DataFrame) -> DataFrame:
    """Return distinct songs, with durations rounded to seconds."""
    return model.round_to_integers(
        model.select_song_columns(catalog), "duration"
    ).distinct()


def artists(catalog: DataFrame) -> DataFrame:
    return model.select_artist_columns(catalog).distinct()


def time(events: DataFrame) -> DataFrame:
    """Build the time dimension from the distinct timestamps of all events, including non-play events."""
    return model.build_time_dimension(
        events.select(F.col("ts").alias("start_time")).dropna().distinct(),
        WeekdayNumbering.SUNDAY_0,
    )


def songplays(
    events: DataFrame, catalog: DataFrame, scratch: str | None = None
) -> DataFrame:
    """Join plays with a non-null user ID to the catalog on title and artist, producing one fact row per match.

    Surrogate keys start at 0. Rows that the table will reject are not numbered, so the stored keys have no gaps.
    """
    join_keys = ["song", "artist"]
    plays = (
        model.filter_plays(events)
        .dropna(subset="user_id")
        .withColumnRenamed("ts", "start_time")
    )
    has_required_fields = (
        F.col("start_time").isNotNull() & F.col("session_id").isNotNull()
    )
    reject_file_path = F.when(~has_required_fields, F.col("file_path")).alias(
        "file_path"
    )
    plays = plays.select(
        "start_time", *model.PLAY_DETAILS, *join_keys, reject_file_path
    )
    song_lookup = (
        model.rename_catalog_join_keys(catalog)
        .select(*join_keys, "song_id", "artist_id")
        .dropna()
    )
    joined = join_skewed(plays, song_lookup, join_keys, many_to_many=True).drop(
        *join_keys
    )
    return with_dense_key(
        joined, "songplay_id", start=0, scratch=scratch, only=has_required_fields
    )


def load(
    events_folder: Source, songs_folder: Source, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the two staging and five star schema tables from JSON files and return the stored fact table."""
    events, catalog = stage_inputs(
        events_folder, songs_folder, warehouse, TextCleaningOptions()
    )
    dimensions = {
        USERS: users(events),
        SONGS: songs(catalog),
        ARTISTS: artists(catalog),
        TIME: time(events),
    }
    with temporary_folder(warehouse.spark, "load") as scratch:
        fact_draft, dimension_drafts = run_concurrently(
            warehouse.spark,
            lambda: warehouse.draft(SONGPLAYS, songplays(events, catalog, scratch)),
            lambda: warehouse.draft_all(dimensions),
        )
    warehouse.publish(fact_draft, *dimension_drafts)
    return warehouse.read(SONGPLAYS)
