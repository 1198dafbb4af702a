import shlex
import zipfile

import pytest

from starlathe import cli
from starlathe.operators.quality import EmptyTableError
from starlathe.sources.datasets import read_table
from tests.comparison import assert_rows_equal
from tests.samples import (
    ORDER_FILES,
    STATION_FILE,
    TRIP_HEADER,
    make_event,
    record,
    make_trip,
)

# One valid record per source type.
LANDING_FILES = {
    "events/1.json": [make_event()],
    "songs/1.json": [record()],
    "trips/2018/6/1.csv": [TRIP_HEADER, make_trip(1, to=1)],
    "stations/1.csv": STATION_FILE,
    "reviews/1.csv": ["," * 11],
    "tickets/1.gz": ["1;2;3;4;A;B;C;;9"],
    "daily/1.csv": ["header", "Anvils,,,,0,,,,,,,,1,Tide,,,7"],
    "access/1.log": ['a.example - - [01/Jan/2019:00:00:00 +0000] "GET /" 200 1'],
}


@pytest.fixture
def starlathe(spark, land, data_dir, tmp_path):
    """Return a CLI runner that expands <in>, <data> and <out> to the landing, source table and new output directories."""
    placeholder_paths = {
        "<in>": land("landing", LANDING_FILES),
        "<data>": data_dir,
        "<out>": str(tmp_path / "out"),
    }

    def run_command(command):
        for placeholder, path in placeholder_paths.items():
            command = command.replace(placeholder, path)
        cli.run(spark, cli.parse_arguments(shlex.split(command)))
        return placeholder_paths["<out>"]

    return run_command


def test_parameterized_query_matches_sql(spark, starlathe):
    statement = "SELECT ts, page FROM listen_events WHERE user_id = '10'"
    starlathe("query user_activity user_id=10 --data <data> --save <out>/named")
    output_dir = starlathe(f'sql "{statement}" --data <data> --save <out>/sql')
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/named").select("ts", "page"),
        spark.read.parquet(f"{output_dir}/sql"),
    )


def test_parameters_are_parsed_by_type(spark, starlathe):
    output_dir = starlathe(
        "query dim_store load_date=2020-02-29 --data <data> --save <out>"
    )
    assert str(spark.read.parquet(output_dir).first().start_date) == "2020-02-29"
    starlathe(
        """query olap_dice k=2 'members={"rating": ["G"]}' --data <data> --save <out>"""
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("place", "rating"), [(1, "G"), (2, "G")]
    )


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("query top_hosts size=3 --data <data>", "it has k"),
        ("query lifetime_rides --data <data>", "store command"),
        ("store top_hosts --data <data> --warehouse <out>", "query command"),
    ],
)
def test_invalid_usage_exits_with_error_message(starlathe, line, message):
    with pytest.raises(SystemExit, match=message):
        starlathe(line)


def test_require_rows_fails_on_empty_table(spark, starlathe, data_dir, tmp_path):
    read_table(spark, data_dir, "films").limit(0).write.parquet(
        f"{tmp_path}/films.parquet"
    )
    with pytest.raises(EmptyTableError, match="films"):
        starlathe(f"require-rows --data {tmp_path} --tables films")


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("store lifetime_rides --data <data>", ".lifetime_rides"),
        ("build-rental-star --data <data>", ".fact_sales"),
        ("load-plays upsert --events <in>/events --songs <in>/songs", ".songplays"),
        ("stage-events --events <in>/events", ".staging_events"),
        ("stage-songs --songs <in>/songs", ".staging_songs"),
        ("load-order-star --input <in>/orders --buckets 2", "_tuned.lineorder"),
        (
            "load-station-traffic --trips <in>/trips --stations <in>/stations",
            ".station_traffic",
        ),
        ("load-trip-facts --trips <in>/trips", ".trip_facts"),
        (
            "load-trip-month --template <in>/trips/{year}/{month} --month 2018-06-17",
            ".monthly_trips",
        ),
        (
            "backfill-trips --template <in>/trips/{year}/{month} --stations <in>/stations "
            "--first-month 2018-01 --last-month 2018-12",
            ".monthly_trips",
        ),
        ("load-reviews --input <in>/reviews", ".product_reviews"),
        ("load-tickets --input <in>/tickets", ".tickets"),
        ("load-listen-tables --input <in>/daily", ".listens_by_song"),
        ("stream-songplays --events <in>/events --songs <in>/songs", ".live_songplays"),
        (
            "stream-events hourly-plays --events <in>/events --files-per-batch 1",
            ".hourly_plays",
        ),
        ("stream-trips --trips <in>/trips", ".station_totals"),
    ],
)
def test_jobs_populate_catalog_tables(spark, starlathe, land, warehouse, line, table):
    land("landing/orders", ORDER_FILES)
    starlathe(f"{line} --warehouse {warehouse.root} --database {warehouse.name}")
    assert not spark.table(warehouse.name + table).isEmpty()


@pytest.mark.parametrize(
    ("line", "folder", "file_format"),
    [
        (
            "load-play-lake --events <in>/events --songs <in>/songs --output <out>",
            "songplays",
            "parquet",
        ),
        ("consolidate-events --input <in>/daily --output <out>", "listens", "csv"),
        ("json-to-csv --input <in>/events --output <out>", "", "csv"),
        ("parse-access-log --input <in>/access --save <out>", "", "parquet"),
        ("read-song-archives --input <in> --save <out>", "", "parquet"),
        ("list-landing --input <in>/access --save <out>", "", "parquet"),
        ("index-landing --input <in>/access --save <out>", "", "parquet"),
    ],
)
def test_jobs_write_output_files(spark, starlathe, tmp_path, line, folder, file_format):
    with zipfile.ZipFile(tmp_path / "landing/songs.zip", "w") as archive:
        archive.writestr("1.json", record())
    assert (
        spark.read.load(f"{starlathe(line)}/{folder}", file_format, header=True).count()
        == 1
    )


def test_persisted_warehouse_is_queryable_by_path_alone(spark, starlathe, land):
    land(
        "landing",
        {
            "daily/2.csv": ["header", "Anvils,,,,1,,,,,,,,1,Ebb,,,7"],
            "daily/2.csv.bak": ["header", "cut"],
        },
    )
    for pattern in ("2.csv", "1.csv"):
        starlathe(
            f"load-listen-tables --input <in>/daily --pattern {pattern} --warehouse <out>/w --database lookups"
        )
    for _ in range(2):
        output_dir = starlathe(
            "lookup listens_by_user 7 1 --warehouse <out>/w --save <out>/found"
        )
        assert [
            row.song for row in spark.read.parquet(f"{output_dir}/found").collect()
        ] == ["Tide", "Ebb"]
        starlathe("compact listens_by_user --warehouse <out>/w")
    starlathe(
        "sql 'SELECT count(*) AS n FROM listens_rejects' --warehouse <out>/w --save <out>/found"
    )
    assert_rows_equal(spark.read.parquet(f"{output_dir}/found"), [(0,)])


def test_reports_from_persisted_star_schema_match_source(spark, starlathe):
    starlathe(
        "build-rental-star --data <data> --warehouse <out>/star --database reported"
    )
    starlathe("query revenue_by_country --data <data> --save <out>/source")
    starlathe("query revenue_by_country --star <out>/star --save <out>/stored")
    output_dir = starlathe(
        "report-sales country --warehouse <out>/star --save <out>/asked"
    )
    for name in ("stored", "asked"):
        assert_rows_equal(
            spark.read.parquet(f"{output_dir}/{name}").drop("sales"),
            spark.read.parquet(f"{output_dir}/source"),
        )
