"""Test stream recovery: crash after a batch is written but before it is committed, then restart with late files."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from starlathe.plans.plays import refresh
from starlathe.plans.plays.inputs import read_catalog
from starlathe.sinks.warehouse import Warehouse
from starlathe.streaming import appends, totals
from starlathe.streaming.files import FileStream
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.samples import DAY, HOUR, NOON, TRIP_HEADER, make_event, record, make_trip


class CrashingStream(FileStream):
    def run(self, df, warehouse, table, write_batch, settings=None):
        def write_batch_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        return super().run(df, warehouse, table, write_batch_and_crash, settings)


@pytest.fixture
def survive(spark, land, warehouse):
    def crash_and_restart(run_stream, initial_lines, late_lines):
        input_dir = land("arrivals", {"2018/first.json": initial_lines})
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_stream(CrashingStream(input_dir), warehouse=warehouse)

        land("arrivals", {"2017/late.json": late_lines})
        os.utime(f"{input_dir}/2017/late.json", (DAY, 1))
        warehouse.drop()
        reopened_warehouse = Warehouse(spark, warehouse.name, warehouse.root)
        run_stream(FileStream(input_dir), warehouse=reopened_warehouse)
        return run_stream(FileStream(input_dir), warehouse=reopened_warehouse)

    return crash_and_restart


def test_streamed_songplays_match_full_refresh(spark, survive, land, warehouse):
    songs_dir = land(
        "songs", {"all.json": [record(), record(song_id="S2", duration=199.5)]}
    )
    initial_lines = [make_event(), make_event(), make_event(userId="")]
    late_lines = [make_event(ts=NOON - 90 * DAY, song="Unlisted"), "cut sho"]
    fact_df = survive(
        partial(appends.keep_songplays, catalog=read_catalog(spark, songs_dir)),
        initial_lines,
        late_lines,
    )

    assert fact_df.count() == 5
    assert_rows_equal(fact_df, refresh.load(land("arrivals", {}), songs_dir, warehouse))
    reasons_df = warehouse.rejects(appends.LIVE_SONGPLAYS).select("reject_reason")
    assert_rows_equal(reasons_df, [("missing:user_id",), ("bad_json",)])


def test_events_are_deduplicated_without_data_loss(survive):
    initial_lines = [
        make_event(),
        make_event(),
        make_event(ts=None),
        make_event(ts=NOON + 400 * DAY),
    ]
    late_lines = [
        make_event(),
        make_event(ts=None),
        make_event(ts=None, song=None),
        make_event(location=""),
        make_event(ts=-1),
    ]
    expected = [
        (NOON, "Tide", None),
        (None, "Tide", None),
        (NOON + 400 * DAY, "Tide", None),
    ]
    expected += [(None, None, None), (NOON, "Tide", ""), (-1, "Tide", None)]
    assert_rows_equal(
        survive(appends.keep_clean_events, initial_lines, late_lines).select(
            "ts", "song", "location"
        ),
        expected,
    )


def test_each_event_batch_is_shuffled_once(land, warehouse, no_broadcast, monkeypatch):
    plans = []
    replace_partitions = warehouse.replace_partitions

    def capture_plan(table, df, partitions):
        plans.append(get_physical_plan(df))
        replace_partitions(table, df, partitions)

    monkeypatch.setattr(warehouse, "replace_partitions", capture_plan)
    input_dir = land(
        "arrivals",
        {
            f"{i}.json": [make_event(), make_event(), make_event(sessionId=i)]
            for i in (2, 3)
        },
    )
    deduplicated_df = appends.keep_clean_events(
        FileStream(input_dir, files_per_batch=1), warehouse
    )
    assert_rows_equal(deduplicated_df.select("session_id"), [(1,), (2,), (3,)])
    assert [len(re.findall(r"\(\d+\) Exchange", plan)) for plan in plans] == [1, 1]


def test_deduplication_handles_null_user_id_and_signed_zero(survive):
    initial_lines = [
        make_event(length=-0.0),
        make_event(length=0.0),
        make_event(userId=None, registration=0.0),
    ]
    late_lines = [make_event(length=-0.0), make_event(userId=None, registration=-0.0)]
    assert_rows_equal(
        survive(appends.keep_clean_events, initial_lines, late_lines).select("user_id"),
        [("7",), (None,)],
    )


def test_late_arriving_play_updates_count_but_not_level(survive):
    initial_lines = [
        make_event(level="free"),
        make_event(level="paid"),
        make_event(userId="8", level="paid", ts=NOON - 1),
        make_event(userId=""),
    ]
    late_lines = [
        make_event(level="trial", ts=NOON - DAY),
        make_event(userId="8", level=None),
        make_event(ts=None),
    ]
    noon = datetime(2018, 12, 30, 12, 0, 0, 250_000)
    assert_rows_equal(
        survive(totals.keep_user_levels, initial_lines, late_lines),
        [(7, "paid", noon, 3), (8, None, noon, 2)],
    )


def test_hourly_totals_include_late_plays_and_reject_malformed_lines(
    survive, warehouse
):
    initial_lines = [
        make_event(),
        make_event(ts=NOON + 30 * DAY),
        make_event(page="Home"),
        make_event(ts=NOON * 10**6),
        "",
        *[make_event() * 2] * 2,
    ]
    late_lines = [
        make_event(level="paid", userId=""),
        make_event(ts=NOON - 250 + HOUR, level=None),
        make_event() * 2,
    ]
    expected = [(datetime(2018, 12, 30, 12), 2, 1), (datetime(2018, 12, 30, 13), 1, 0)]
    expected += [(datetime(2019, 1, 29, 12), 1, 0)]
    assert_rows_equal(
        survive(totals.keep_hourly_plays, initial_lines, late_lines), expected
    )
    rejects_df = warehouse.spark.table(f"{warehouse.name}.hourly_plays_rejects")
    assert_rows_equal(rejects_df.select("reject_record"), [(make_event() * 2,)] * 3)


def test_station_totals_count_each_record_once_and_reject_truncated_line(
    survive, warehouse
):
    truncated_line = make_trip(4).rsplit(",", 3)[0]
    initial_lines = [TRIP_HEADER, make_trip(1), truncated_line, make_trip(1)]
    late_lines = [
        TRIP_HEADER,
        make_trip(2, origin=3, to=3),
        make_trip(3, origin=2, to=3),
    ]
    assert_rows_equal(
        survive(totals.keep_station_totals, initial_lines, late_lines),
        [(1, 2, 0), (2, 1, 2), (3, 1, 2)],
    )
    assert_rows_equal(
        warehouse.read(totals.get_rejects_table(totals.STATION_TOTALS)).select(
            "reject_record"
        ),
        [(truncated_line,)],
    )


def test_batch_accesses_only_affected_day_partitions(
    spark, land, warehouse, monkeypatch
):
    input_dir = land("arrivals", {"old.json": [make_event(ts=NOON - DAY)]})
    (old_file,) = appends.keep_clean_events(
        FileStream(input_dir), warehouse
    ).inputFiles()
    Path(urlsplit(old_file).path).write_text(
        "made-up damage that fails any reader of this file"
    )

    recovered_tables = []
    monkeypatch.setattr(
        type(spark.catalog),
        "recoverPartitions",
        lambda _, name: recovered_tables.append(name),
    )
    land(
        "arrivals",
        {f"{i}.json": [make_event(), make_event(sessionId=i)] for i in range(3)},
    )
    appends.keep_clean_events(FileStream(input_dir, files_per_batch=1), warehouse)
    assert len(recovered_tables) == len(set(recovered_tables))
    assert (
        spark.table(f"{warehouse.name}.clean_events").where("day = 20181230").count()
        == 3
    )


def test_stream_without_files_returns_empty_table(land, warehouse):
    assert totals.keep_hourly_plays(
        FileStream(land("nothing", {})), warehouse
    ).isEmpty()


def test_polling_stream_runs_until_stopped(spark, land, warehouse):
    input_dir = land("arrivals", {"first.json": [make_event()]})
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            totals.keep_hourly_plays,
            FileStream(input_dir, poll_every="100 milliseconds"),
            warehouse,
        )
        while not (future.done() or spark.streams.active):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            os.rename(
                land("elsewhere", {"second": [make_event()]}) + "/second",
                f"{input_dir}/second.json",
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result().select("plays"), [(2,)])
