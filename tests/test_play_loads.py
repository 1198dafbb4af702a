"""Test the four songplay star schema loads on one small dataset that gives a different result for each."""

import hashlib
import json
import random
import re
import shutil
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest

from starlathe.operators.quality import EmptyTableError
from starlathe.plans.plays import history, inputs, lake, merges, refresh, staged
from starlathe.schemas import to_ddl
from starlathe.sources.datasets import SOURCE_TABLES
from starlathe.sources.json_lines import TextCleaningOptions
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.samples import DAY, NOON, make_event, record

SUNDAY = datetime(2018, 12, 30, 12, 0, 0, 250_000)
STAR_SCHEMA_TABLES = ("songplays", "users", "songs", "artists", "time")


@pytest.fixture
def events(land):
    lines = [
        make_event(),
        make_event(),
        make_event(
            ts=NOON + DAY, sessionId=2, length=200.1, level="paid", lastName="Changed"
        ),
        make_event(ts=NOON + 1, sessionId=3, song="Unlisted", location="  "),
        make_event(sessionId=4, userId=""),
        make_event(sessionId=5, ts=None, userId="8"),
        make_event(sessionId=6, page="Home", userId="9", ts=NOON + 2),
    ]
    # The last line is intentionally truncated.
    return land(
        "log_data",
        {
            "2018/12/30.json": lines[:3],
            "2018/12/31.json": [*lines[3:], make_event()[:30]],
        },
    )


@pytest.fixture
def songs(land):
    files = {
        "A/1.json": [record(artist_latitude=10.5)],
        "A/B/2.json": [record(artist_latitude=10.5)],
        "B/3.json": [record(song_id="S0", duration=200.5, artist_location="Quay")],
        "C/4.json": [
            record(song_id="S2", title="Other", artist_name="Renamed", year=None)
        ],
    }
    return land("song_data", files)


def test_staged_load_fans_out_matches_and_joins_without_shuffle(
    events, songs, warehouse, no_broadcast
):
    fact_df = staged.load(events, songs, warehouse)
    assert_rows_equal(fact_df.select("songplay_id"), [(i,) for i in range(9)])
    assert_rows_equal(
        fact_df.groupBy("session_id", "song_id").count(),
        [(1, "S1", 4), (1, "S0", 2), (2, "S1", 2), (2, "S0", 1)],
    )
    rejects_df = warehouse.rejects(staged.SONGPLAYS).selectExpr(
        "reject_reason", "right(reject_file, 7)"
    )
    assert_rows_equal(rejects_df, [("missing:start_time", "31.json")] * 3)
    assert_rows_equal(
        warehouse.read(staged.USERS).select("user_id"), [(7,), (7,), (8,), (9,)]
    )
    assert_rows_equal(
        warehouse.read(staged.SONGS).select("song_id", "duration"),
        [("S1", 200), ("S0", 201), ("S2", 200)],
    )
    assert_rows_equal(
        warehouse.read(staged.TIME).select("weekday"), [(0,), (0,), (0,), (1,)]
    )
    assert "Exchange" not in get_physical_plan(
        fact_df.join(warehouse.read(staged.SONGS), "song_id")
    )


def test_lake_load_drops_exact_duplicates(spark, events, songs, tmp_path):
    for _ in range(2):
        fact_df = lake.load(spark, events, songs, str(tmp_path / "lake"))
    expected = [(1, "7", 12, 2), (2, "7", 12, 2), (4, "", 12, 2), (5, "8", None, 2)]
    assert_rows_equal(
        fact_df.groupBy("session_id", "user_id", "month").count(), expected
    )
    assert (tmp_path / "lake/songplays/year=2018/month=12").is_dir()
    dimensions = {
        name: spark.read.parquet(str(tmp_path / "lake" / name))
        for name in ("songs", "artists", "users", "time")
    }
    assert [df.count() for df in dimensions.values()] == [3, 3, 5, 5]
    assert_rows_equal(
        dimensions["time"].select("weekday"), [(1,), (1,), (1,), (2,), (None,)]
    )


def test_lake_load_does_not_buffer_plays_before_shuffle(
    spark, events, songs, tmp_path, monkeypatch
):
    plans, materialize = [], lake.materialize

    def capture_plan(df, scratch_dir):
        if "user_agent" in df.columns:
            plans.append(get_physical_plan(df))
        return materialize(df, scratch_dir)

    monkeypatch.setattr(lake, "materialize", capture_plan)
    assert lake.load(spark, events, songs, str(tmp_path / "lake")).count() == 8
    operators = re.findall(
        r"^\(\d+\) \w*(Exchange|Aggregate|Sort)\b", "".join(plans), re.MULTILINE
    )
    assert operators == ["Exchange", "Aggregate", "Aggregate"]


def test_lake_songs_can_be_partitioned_by_artist(spark, songs, tmp_path):
    catalog_df = lake.deduplicate_catalog(inputs.read_catalog(spark, songs))
    songs_df = lake.write_songs(
        catalog_df, str(tmp_path / "songs"), folder_per_artist=True
    )
    assert_rows_equal(
        songs_df.select("song_id", "artist_id", "year"),
        [("S0", "A1", 0), ("S1", "A1", 0), ("S2", "A1", None)],
    )
    assert (tmp_path / "songs/year=0/artist_id=A1").is_dir()


def test_refresh_matches_on_whole_seconds_and_keeps_unmatched_plays(
    events, songs, warehouse
):
    for _ in range(2):
        fact_df = refresh.load(events, songs, warehouse)
    assert_rows_equal(
        fact_df.groupBy("session_id", "song_id").count(),
        [(1, "S1", 4), (2, "S1", 2), (3, None, 1)],
    )
    unmatched_df = fact_df.where("song_id IS NULL").select(
        "playid", "start_time", "location"
    )
    assert_rows_equal(
        unmatched_df,
        [
            (
                hashlib.md5(b"32018-12-30 12:00:00").hexdigest(),
                SUNDAY.replace(microsecond=0),
                None,
            )
        ],
    )

    rejects = warehouse.rejects(refresh.SONGPLAYS).collect()
    rejected_sessions = [
        (row.reject_reason, json.loads(row.reject_record)["session_id"])
        for row in rejects
    ]
    assert_rows_equal(rejected_sessions, [("missing:user_id", 4), ("missing:ts", 5)])
    assert all(row.reject_file.endswith("2018/12/31.json") for row in rejects)
    assert_rows_equal(
        warehouse.read(refresh.USERS).select("user_id"), [(7,), (7,), (8,)]
    )
    assert_rows_equal(
        warehouse.read(refresh.ARTISTS).select("latitude"),
        [(Decimal(11),), (None,), (None,)],
    )
    assert_rows_equal(warehouse.read(refresh.TIME).select("weekday"), [(0,), (1,)])


def test_zipped_and_plain_inputs_produce_same_lake_tables(
    spark, events, songs, tmp_path
):
    lake.load(spark, events, songs, f"{tmp_path}/plain")
    Path(songs, ".DS_Store").write_bytes(b"\0\xff")
    archives = (
        shutil.make_archive(f"{input_dir}_zipped/all", "zip", input_dir)
        for input_dir in (events, songs)
    )
    lake.load_archives(spark, *archives, f"{tmp_path}/zipped")
    for name in (*STAR_SCHEMA_TABLES, "rejects"):
        zipped_df, plain_df = (
            spark.read.parquet(f"{tmp_path}/{variant}/{name}")
            for variant in ("zipped", "plain")
        )
        assert_rows_equal(zipped_df.drop("reject_file"), plain_df.drop("reject_file"))


def test_staging_cleans_and_casts_values_and_supports_custom_json_paths(
    land, warehouse
):
    line = make_event(
        song="é" * 300,
        auth=" ",
        status="n/a",
        registration=1540919166796.0,
        client={"page": "Help"},
    )
    input_dir = land("log_data", {"a/day.json": [line, "", "upstream timed out"]})
    columns = ["song", "auth", "status", "registration", "ts", "user_id", "page"]

    cleaned_df = inputs.stage_events(input_dir, warehouse)
    assert_rows_equal(
        cleaned_df.select(*columns),
        [("é" * 256, None, None, 1540919166796, SUNDAY, 7, "NextSong")],
    )
    assert_rows_equal(
        warehouse.rejects(inputs.STAGING_EVENTS).select("reject_record"),
        [("upstream timed out",)],
    )
    raw_df = inputs.stage_events(
        input_dir, warehouse, {"page": "$.client.page"}, TextCleaningOptions()
    )
    assert_rows_equal(raw_df.select("song", "auth", "page"), [("é" * 300, " ", "Help")])


def test_every_line_of_a_song_file_is_staged(land, warehouse):
    input_dir = land(
        "songs", {"A/B/two.json": [record(), record(year="unknown", title="")]}
    )
    staged_songs_df = inputs.stage_songs(input_dir, warehouse).select(
        "file_path", "title", "year"
    )
    assert_rows_equal(
        staged_songs_df, [("A/B/two.json", "Tide", 0), ("A/B/two.json", "", None)]
    )


def test_zipped_catalog_detects_records_by_content(spark, tmp_path):
    record_files = {
        "A/B/é.json": record(),
        "A/.dot.json": record(),
        "pretty": json.dumps(json.loads(record()), indent=2),
    }
    other_files = {
        "two.json": f"{{cut\n{record()}\n{record()}",
        ".DS_Store": b"\0\xff",
        "README": "hello",
    }
    with zipfile.ZipFile(tmp_path / "songs.zip", "w") as archive:
        for name, content in (record_files | other_files).items():
            archive.writestr(name, content)
    expected = [
        (name, "S1")
        for name in ("é.json", ".dot.json", "pretty", "two.json", "two.json")
    ]
    assert_rows_equal(
        inputs.read_zipped_catalog(spark, str(tmp_path)).select("file_name", "song_id"),
        expected,
    )


@pytest.fixture
def plays(spark):
    def make_plays_df(*overrides):
        defaults = {
            "user_id": "7",
            "session_id": 1,
            "item_in_session": 0,
            "page": "NextSong",
            "file_date": SUNDAY.date(),
        }
        return spark.createDataFrame(
            [defaults | override for override in overrides],
            to_ddl(SOURCE_TABLES["listen_events"]),
        )

    return make_plays_df


def test_late_arriving_play_updates_name_but_not_level(plays, warehouse):
    recent_df = plays({"ts": 20, "level": "paid", "first_name": "New"})
    late_df = plays(
        {"ts": 10, "level": "free", "first_name": "Old"}, {"ts": None, "user_id": "8"}
    )
    for batch_df in (recent_df, late_df, recent_df):
        merges.merge_users(batch_df, warehouse)
    assert_rows_equal(
        warehouse.read(merges.CURRENT_USERS).select("user_id", "first_name", "level"),
        [(7, "Old", "paid")],
    )


def test_playlist_upsert_replaces_entire_row(plays, warehouse):
    first_df = plays(
        {"song": "A", "artist": "X"},
        {"item_in_session": 1, "first_name": "Z", "last_name": "M"},
    )
    second_df = plays({"ts": 2, "song": "B"}, {"ts": 1, "song": "C", "artist": "Y"})
    for batch_df in (first_df, second_df, second_df):
        merges.merge_playlists(batch_df, warehouse)
    playlist_df = warehouse.lookup(merges.SESSION_PLAYLISTS, user_id=7, session_id=1)
    assert_rows_equal(
        playlist_df, [(7, 1, 0, None, "B", None), (7, 1, 1, None, None, "Z M")]
    )


def test_single_row_upsert_writes_only_one_row(spark, plays, warehouse):
    merges.merge_users(
        plays(*({"user_id": str(i), "ts": 1, "level": "free"} for i in range(500))),
        warehouse,
    )
    merges.merge_users(plays({"ts": 2, "level": "paid"}), warehouse)
    assert (
        spark.read.schema("user_id bigint")
        .parquet(f"{warehouse.root}/current_users/v*")
        .count()
        == 501
    )
    assert_rows_equal(
        warehouse.read(merges.CURRENT_USERS).groupBy("level").count(),
        [("free", 499), ("paid", 1)],
    )


def test_late_arriving_plays_split_and_merge_validity_periods(plays, warehouse):
    """Use 25-minute steps so periods cross hour boundaries. The last batch overrides every level for one user."""
    rng, step_ms = random.Random(5), 25 * 60_000
    timestamps = [step_ms * rng.randrange(-9, 30) for _ in range(90)]
    base_plays = [
        (rng.choice("778"), ts, rng.choice(["free", "free", "paid"]))
        for ts in timestamps
    ]
    overriding_plays = [
        (user_id, ts, "top") for user_id, ts, _ in base_plays if user_id == "8"
    ]
    batches = [
        base_plays[:40],
        [play for play in base_plays if play[1] > 20 * step_ms],
        base_plays,
        overriding_plays,
    ]
    invalid_plays = [("7", None, "x"), ("7", 2**62, "x"), ("7", 0, None), ("", 0, "x")]

    levels = {}
    for batch in batches:
        events_df = plays(
            *(
                dict(zip(["user_id", "ts", "level"], play))
                for play in batch + invalid_plays
            )
        )
        history.merge_level_history(events_df, warehouse)
        for user_id, ts, level in batch:
            levels[user_id, ts] = max(level, levels.get((user_id, ts), ""))
        expected = []
        for user_id, user_keys in groupby(sorted(levels), key=lambda key: key[0]):
            starts = [
                (level, next(group)[1])
                for level, group in groupby(user_keys, levels.get)
            ]
            periods = [
                (level, datetime(1970, 1, 1) + timedelta(milliseconds=ts))
                for level, ts in starts
            ]
            ends = [start for _, start in periods[1:]] + [None]
            expected += [
                (int(user_id), version, *period, end)
                for version, (period, end) in enumerate(zip(periods, ends), 1)
            ]
        assert_rows_equal(warehouse.read(history.LEVEL_HISTORY), expected)
