"""Scheduled full refresh: stage and clean the inputs, reload the fact and dimension tables, then validate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.functions.numbers import round_half_up
from starlathe.functions.text import hash_key
from starlathe.functions.times import WeekdayNumbering, floor_to_second
from starlathe.operators.joins import join_skewed
from starlathe.operators.rejects import (
    REJECT_COLUMNS,
    is_rejected,
    flag_missing_required,
)
from starlathe.plans.plays import model, staged
from starlathe.plans.plays.inputs import EVENT_CLEANING, stage_inputs
from starlathe.session import run_concurrently
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.lines import Source

SONGPLAYS = Table(
    "songplays", {"playid": "string", **model.SONGPLAY_COLUMNS}, screened=True
)
USERS = Table("users", model.USER_COLUMNS)
SONGS = Table("songs", {**model.SONG_COLUMNS, "duration": model.INTEGER_DECIMAL_TYPE})
ARTISTS = Table(
    "artists",
    {
        **model.ARTIST_COLUMNS,
        "latitude": model.INTEGER_DECIMAL_TYPE,
        "longitude": model.INTEGER_DECIMAL_TYPE,
    },
)
TIME = Table("time", model.TIME_COLUMNS, key=["start_time"])

_REQUIRED_COLUMNS = ["ts", "session_id", "user_id"]


def songplays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table from staged events, rejecting plays with a null timestamp, session or user.

    Each valid play yields one row per catalog record matched on title, artist and duration rounded to seconds, or one
    row with null IDs if unmatched. ``playid`` hashes the session ID and start time in seconds, so it may not be unique.
    """
    rounded_duration = round_half_up(F.col("length")).alias("seconds")
    plays = flag_missing_required(model.filter_plays(events), _REQUIRED_COLUMNS).select(
        floor_to_second(F.col("ts")).alias("start_time"),
        *model.PLAY_DETAILS,
        # Null out the join key of rejected plays so they are not reported once per match.
        F.when(~is_rejected(), F.col("song")).alias("song"),
        "artist",
        rounded_duration,
        *REJECT_COLUMNS,
    )
    song_records = model.rename_catalog_join_keys(catalog).select(
        "song", "artist", rounded_duration, "song_id", "artist_id"
    )
    song_lookup = song_records.dropna(subset=["song", "artist", "seconds"])
    joined = join_skewed(
        plays, song_lookup, ["song", "artist", "seconds"], "left", many_to_many=True
    )
    play_id = hash_key(F.col("session_id"), F.col("start_time")).alias("playid")
    return joined.select(play_id, *model.SONGPLAY_COLUMNS, *REJECT_COLUMNS)


def users(events: DataFrame) -> DataFrame:
    """Return distinct users from play events. A user whose level changed has one row per level."""
    return staged.users(model.filter_plays(events))


def artists(catalog: DataFrame) -> DataFrame:
    """Return distinct artists, with coordinates rounded to whole degrees."""
    return model.round_to_integers(
        model.select_artist_columns(catalog), "latitude", "longitude"
    ).distinct()


def time(events: DataFrame) -> DataFrame:
    """Build the time dimension for the fact table. Every valid play has a fact row, so no catalog join is needed."""
    start_times = (
        model.filter_plays(events)
        .dropna(subset=_REQUIRED_COLUMNS)
        .select(floor_to_second(F.col("ts")).alias("start_time"))
    )
    return model.build_time_dimension(start_times.distinct(), WeekdayNumbering.SUNDAY_0)


def load(
    events_folder: Source, songs_folder: Source, warehouse: Warehouse
) -> DataFrame:
    """Run a full refresh and return the stored fact table.

    All five tables are written and validated before any is published. If one is empty or cannot be written, the run
    raises and leaves the previous tables in place, so it is safe to retry.
    """
    events, catalog = stage_inputs(
        events_folder, songs_folder, warehouse, EVENT_CLEANING
    )
    dimensions = {
        TIME: time(events),
        USERS: users(events),
        SONGS: staged.songs(catalog),
        ARTISTS: artists(catalog),
    }
    fact_draft, dimension_drafts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft(SONGPLAYS, songplays(events, catalog)),
        lambda: warehouse.draft_all(dimensions),
    )
    warehouse.publish(fact_draft, *dimension_drafts, checked=True)
    return warehouse.read(SONGPLAYS)
