"""Tests for loading and converting raw feeds. The malformed lines are synthetic test data."""

import json
from datetime import date, datetime

from starlathe.plans.landing import event_csv, inventory, json_export, tickets
from starlathe.plans.plays import inputs
from starlathe.plans.reviews import jobs as review_jobs
from starlathe.plans.weblogs.parsing import read_access_log
from starlathe.session import sql_settings
from starlathe.sources.lines import Files
from tests.comparison import assert_rows_equal

EVENT_HEADER = ",".join(event_csv.EVENT_LAYOUT.columns)


def make_event_csv_line(**overrides):
    values = {
        "artist": "Anvils",
        "song": "Tide",
        "user_id": 10,
        "session_id": 1,
        "item_in_session": 0,
    } | overrides
    return ",".join(
        str(values.get(name, "")) for name in event_csv.EVENT_LAYOUT.columns
    )


def test_consolidation_preserves_text_and_rejects_malformed_lines(
    spark, land, tmp_path
):
    quoted_line = make_event_csv_line(song='" The ""Tide"", Live"')
    files = {
        "1.csv": [
            EVENT_HEADER,
            quoted_line,
            quoted_line,
            make_event_csv_line(artist=""),
            "cut,short",
            "",
        ],
        "2.csv": [EVENT_HEADER],
    }
    listens = event_csv.consolidate_daily_files(
        spark, land("events", files), str(tmp_path / "out")
    )

    assert_rows_equal(
        listens.select("song", "level", "user_id"),
        [(' The "Tide", Live', None, "10")] * 2,
    )
    assert any(
        '"Anvils","","","0"' in file.read_text()
        for file in (tmp_path / "out/listens").glob("*.csv")
    )
    rejects = spark.read.parquet(str(tmp_path / "out/rejects")).drop("reject_feed")
    assert_rows_equal(
        rejects,
        [("field_count", "1.csv", "cut,short", 5), ("field_count", "1.csv", "", 6)],
    )


def test_query_tables_keep_last_record_per_key(land, warehouse):
    files = {
        "1.csv": [
            EVENT_HEADER,
            make_event_csv_line(item_in_session=1),
            make_event_csv_line(song="First", first_name="Z", last_name="M"),
        ],
        "2.csv": [
            EVENT_HEADER,
            make_event_csv_line(song="Second"),
            make_event_csv_line(song="", length="n/a"),
            make_event_csv_line(user_id="guest"),
        ],
    }
    event_csv.load_query_tables(land("events", files), warehouse)
    assert_rows_equal(
        event_csv.get_song_in_session(warehouse, 1, 0), [(1, 0, "Anvils", None, None)]
    )
    assert_rows_equal(
        event_csv.get_song_listeners(warehouse, "First"), [("First", 1, 0, "Z M")]
    )

    event_csv.load_query_tables(
        land(
            "later",
            {"0.csv": [EVENT_HEADER, make_event_csv_line(song="Third", length=1.5)]},
        ),
        warehouse,
    )
    playlist = event_csv.get_session_playlist(warehouse, 10, 1)
    assert_rows_equal(
        playlist.select("item_in_session", "song"), [(0, "Third"), (1, "Tide")]
    )


def test_json_export_keeps_keys_that_differ_only_in_case(spark, land, tmp_path):
    lines = [
        '{"page":" a,\\"b\\"\\n🎵 ","PAGE":"upper","a.b":{"x":[1]},"ts":1.5e12}',
        '{"page":"","ts":1541071658746.0}',
        "{}",
        "no json",
    ]
    output_dir = str(tmp_path / "csv")
    header = json_export.json_to_csv(
        spark, land("logs", {"a/1.json": lines}), output_dir
    )
    assert header == ["PAGE", "a.b", "page", "ts"]
    expected = [
        (' a,"b"\n🎵 ', "upper", '{"x":[1]}', "1500000000000", None),
        (None, None, None, "1541071658746", None),
    ]
    exported = json_export.read_exported_csv(
        spark, output_dir, header, ["page", "PAGE", "a.b", "ts", "absent"]
    )
    assert_rows_equal(exported, [*expected, (None,) * 5])


def test_json_export_keeps_rows_whose_only_column_is_null(spark, land, tmp_path):
    header = json_export.json_to_csv(
        spark, land("logs", {"1.json": ['{"a":null}', "{}"]}), str(tmp_path / "csv")
    )
    assert_rows_equal(
        json_export.read_exported_csv(spark, str(tmp_path / "csv"), header, ["a"]),
        [(None,), (None,)],
    )


def test_tickets_load_identically_from_split_and_single_files(land, warehouse):
    valid_lines = ['1;2;3;4; "A;B;C;;9.995', "1.5;2;3;0;A;B;C;7;1"]
    invalid_lines = [
        "1;2;3;04;A;B;C;;1",
        "1;;3;4;A;B;C;;1",
        "1;2;3;4;A;B;C;;1000000",
        f"1;2;3;4;{'A' * 16};B;C;;1",
        "1;2",
        "",
    ]
    files = {
        "split/part-0.gz": valid_lines,
        "split/part-1.gz": invalid_lines,
        "split/other.gz": valid_lines,
        "full.gz": valid_lines + invalid_lines,
    }
    landing_dir = land("tickets", files)
    expected = [
        (1.0, 2.0, 3.0, 4, ' "A', "B", "C", None, 10),
        (1.5, 2.0, 3.0, 0, "A", "B", "C", 7.0, 1),
    ]

    assert_rows_equal(
        tickets.load_tickets(f"{landing_dir}/split/part-", warehouse), expected
    )
    assert_rows_equal(
        tickets.load_tickets(f"{landing_dir}/full.gz", warehouse, "tickets_full"),
        expected,
    )
    assert_rows_equal(
        warehouse.rejects(tickets.TICKETS).select("reject_record"),
        [(line,) for line in invalid_lines],
    )


def test_every_review_line_is_stored_or_rejected(land, warehouse):
    valid_lines = [
        'C1,1998-02-28,5,,,P1,"Dune, ""II""",,,,,"{a,b,a}"',
        ",,,,,,,,,,,{}",
        ",,,,,,,,,,,",
    ]
    invalid_lines = [
        "C1,1998-02-30,5,,,,,,,,,",
        "C1,,five,,,,,,,,,",
        ",,,,,,,,,,,a",
        ',,,,,,,,,,,"{a,b',
        "",
    ]
    stored = review_jobs.load_reviews(
        land("reviews", {"1998.csv": valid_lines + invalid_lines}), warehouse
    )
    expected = [
        (date(1998, 2, 28), 'Dune, "II"', ["a", "b", "a"]),
        (None, None, []),
        (None, None, None),
    ]
    assert_rows_equal(
        stored.select("review_date", "product_title", "similar_product_ids"), expected
    )
    assert warehouse.rejects(review_jobs.PRODUCT_REVIEWS).count() == len(invalid_lines)
    assert all(file.endswith(".zstd.parquet") for file in stored.inputFiles())


def test_access_log_keeps_and_flags_every_line(spark, land):
    requests = [
        'a.example - bo [31/Oct/2018:22:00:00 -0430] "GET /$1?q=\\ HTTP/1.0" 200 3000000000 "extra"',
        'b.example - - [31/Nov/2018:10:00:00 +0000] "GET /é" 404 -',
        'c.example - - [01/Jan/2019:00:00:00 +0100] "PUT /" 500 n/a',
    ]
    malformed = [
        "",
        " " + requests[0],
        'd.example - - [01/Jan/2019:00:00:00 +0100] "GET /a b HTTP/1.0" 200 1',
    ]
    expected = [
        (
            True,
            "a.example",
            "-",
            "bo",
            datetime(2018, 11, 1, 2, 30),
            "GET",
            "/$1?q=\\",
            "HTTP/1.0",
            200,
            3_000_000_000,
        ),
        (True, "b.example", "-", "-", None, "GET", "/é", "", 404, 0),
        (
            True,
            "c.example",
            "-",
            "-",
            datetime(2018, 12, 31, 23),
            "PUT",
            "/",
            "",
            500,
            None,
        ),
    ]
    log = read_access_log(
        spark, land("access", {"web0/1.log": requests, "web1/1.log.gz": malformed})
    )
    assert_rows_equal(log, expected + [(False, *[None] * 9)] * len(malformed))


def test_inventory_of_landing_directory_on_disk(spark, land):
    files = {
        "event_data/1.csv": ["short,header", make_event_csv_line(), '"open'],
        "log_data/2018/1.json": ["{}", "", "{"],
        "tickets/a.gz": ["é"],
        "tickets/b.csv": [";" * 8],
        "notes/any.txt": ["free text"],
    }
    landing_dir = land("landing", files)
    lines = inventory.read_landing_lines(spark, landing_dir)

    expected = [
        ("event_data/1.csv", 3, "open_quote"),
        ("log_data/2018/1.json", 3, "bad_json"),
    ]
    expected += [("tickets/a.gz", 1, "field_count")]
    assert_rows_equal(
        inventory.find_malformed_lines(lines).select("file_path", "line_no", "reason"),
        expected,
    )
    ticket_files = (
        inventory.build_manifest(lines).where("feed = 'tickets'").drop("feed")
    )
    assert_rows_equal(
        ticket_files, [("tickets/a.gz", 1, 3, 2), ("tickets/b.csv", 1, 9, 2)]
    )
    assert_rows_equal(
        inventory.list_landing_files(spark, landing_dir).where("feed = 'notes'"),
        [("notes", "notes/any.txt", 10)],
    )


def test_json_export_handles_very_wide_schema(spark, land, tmp_path):
    lines = [
        json.dumps({f"key{index:05d}": index for index in range(start, 21_000, 100)})
        for start in range(100)
    ]
    header = json_export.json_to_csv(
        spark, land("logs", {"1.json": lines}), str(tmp_path / "csv")
    )
    exported = json_export.read_exported_csv(
        spark, str(tmp_path / "csv"), header, ["key00099", "key20999"]
    )
    assert len(header) == 21_000
    assert_rows_equal(exported, [("99", "20999"), *[(None, None)] * 99])


def test_only_files_matching_glob_patterns_are_indexed(spark, land):
    paths = ["a/x.json", "a/b/y.log", "a/x.json.bak", "a/X.JSON", "a/.hidden.json"]
    landing_dir = land(
        "landing", {path: ["one\rtwo\r", ""] for path in paths} | {"a/empty.json": []}
    )
    expected = [
        (path, line_no, "a", line)
        for path in paths[:2]
        for line_no, line in enumerate(["one", "two", ""], 1)
    ]
    assert_rows_equal(
        inventory.read_landing_lines(spark, Files(landing_dir, ["*.json", "*.log"])),
        expected,
    )


def test_rejects_keep_line_numbers_across_splits_and_are_replaced_on_rerun(
    spark, land, warehouse
):
    log_lines = [
        "cut" if line_no % 70 == 0 else "" if line_no % 3 else "{}"
        for line_no in range(1, 300)
    ]
    invalid_tickets = ["x;2;3;4;A;B;C;;", "x;2;3;4;A;B;C;;1"]
    landing_dir = land(
        "landing",
        {
            "log data/a/1.json": log_lines,
            "tickets/1.gz": ["1;2;3;4;A;B;C;;1", *invalid_tickets],
        },
    )
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        for _ in range(2):
            inputs.stage_events(
                Files(f"{landing_dir}/log data", root=landing_dir), warehouse
            )
    tickets.load_tickets(Files(f"{landing_dir}/tickets/1", root=landing_dir), warehouse)

    expected = [
        ("log data/a/1.json", line_no, "log data", "bad_json", "cut")
        for line_no in range(70, 300, 70)
    ]
    expected += zip(
        ["tickets/1.gz"] * 2,
        [2, 3],
        ["tickets"] * 2,
        ["missing_value", "bad_value"],
        invalid_tickets,
    )
    assert_rows_equal(
        inventory.build_reject_report(
            map(warehouse.rejects, [inputs.STAGING_EVENTS, tickets.TICKETS])
        ),
        expected,
    )
