"""Idempotent, incremental batch merges into keyed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialized
from starlathe.functions.text import full_name
from starlathe.operators.merge import (
    first_and_last_per_key,
    last_per_key,
    get_rows_to_insert,
    upsert_columns,
)
from starlathe.plans.plays import model
from starlathe.plans.plays.upsert import ARTISTS
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse

# The timestamps track which plays supplied a row's values, so a late-arriving play cannot overwrite a newer level.
CURRENT_USERS = Table(
    "current_users",
    {**model.USER_COLUMNS, "first_play_ts": "bigint", "last_play_ts": "bigint"},
    key=["user_id"],
)
SESSION_PLAYLISTS = Table(
    "session_playlists",
    {
        "user_id": "bigint",
        "session_id": "bigint",
        "item_in_session": "int",
        "artist": "string",
        "song": "string",
        "user_name": "string",
    },
    key=["user_id", "session_id", "item_in_session"],
    bucket_by=["user_id", "session_id"],
    sort_by=["user_id", "session_id", "item_in_session"],
)


def merge_users(events: DataFrame, warehouse: Warehouse) -> None:
    """Upsert users from a batch of events, updating existing users to their latest level.

    Plays are ordered by event time, not arrival: name and gender come from the earliest, and level from the latest.
    Only rows for users in the batch are written.
    """
    plays = model.with_numeric_user_id(model.filter_plays(events)).dropna(
        subset=["user_id", "ts"]
    )
    batch = plays.select(
        *model.USER_COLUMNS,
        F.col("ts").alias("first_play_ts"),
        F.col("ts").alias("last_play_ts")
    )
    first_columns = ["first_play_ts", "first_name", "last_name", "gender"]
    last_columns = ["last_play_ts", "level"]
    warehouse.create(CURRENT_USERS)
    with materialized(
        first_and_last_per_key(batch, CURRENT_USERS.key, first_columns, last_columns)
    ) as incoming:
        existing = warehouse.read(CURRENT_USERS).join(incoming, "user_id", "left_semi")
        warehouse.upsert(
            CURRENT_USERS,
            upsert_columns(
                existing, incoming, CURRENT_USERS.key, first_columns, last_columns
            ),
        )


def insert_artists(catalog: DataFrame, warehouse: Warehouse) -> None:
    """Insert new artists from a batch of catalog records. Existing rows are never updated."""
    batch = model.select_artist_columns(catalog, "file_path").dropna(subset="artist_id")
    warehouse.create(ARTISTS)
    warehouse.append(
        ARTISTS,
        get_rows_to_insert(warehouse.read(ARTISTS), batch, ARTISTS.key, ["file_path"]),
    )


def merge_playlists(events: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of plays into the session playlists. The latest play per key replaces the entire row."""
    key = SESSION_PLAYLISTS.key
    order_by = ["file_date", "ts", "artist", "song", "first_name", "last_name"]
    plays = (
        model.with_numeric_user_id(model.filter_plays(events))
        .select(*key, *order_by)
        .dropna(subset=key)
    )
    latest_plays = last_per_key(plays, key, order_by)
    warehouse.upsert(
        SESSION_PLAYLISTS,
        latest_plays.withColumn("user_name", full_name("first_name", "last_name")),
    )
