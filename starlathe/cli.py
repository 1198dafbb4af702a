"""Command-line interface with one subcommand per job, for ``python -m starlathe``, ``spark-submit`` or a scheduler."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starlathe.plans import discover_queries
from starlathe.plans.audits.queries import LOADED_TABLES, check_tables_have_rows
from starlathe.plans.landing import event_csv, inventory, json_export, tickets
from starlathe.plans.orders import jobs as order_jobs
from starlathe.plans.plays import inputs, lake, refresh, staged, upsert
from starlathe.plans.rentals import jobs as rental_jobs
from starlathe.plans.rentals.model import RentalTables, read_stored_sales
from starlathe.plans.rentals.reports import sales_report
from starlathe.plans.reviews import jobs as review_jobs
from starlathe.plans.trips import jobs as trip_jobs
from starlathe.plans.trips import monthly
from starlathe.plans.weblogs.parsing import read_access_log
from starlathe.session import build_session
from starlathe.sinks.lake import write_parquet
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import read_table, register_views
from starlathe.sources.delimited import CsvFormat
from starlathe.sources.jdbc import Database
from starlathe.sources.lines import Files, Source
from starlathe.streaming import appends, totals
from starlathe.streaming.files import FileStream

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], DataFrame | None]

PLAY_LOADERS = {"upsert": upsert.load, "staged": staged.load, "refresh": refresh.load}
EVENT_STREAMS = {
    "clean-events": appends.keep_clean_events,
    "user-levels": totals.keep_user_levels,
    "hourly-plays": totals.keep_hourly_plays,
}


def month(text: str) -> date:
    """Parse a month given as yyyy-MM, or as any yyyy-MM-dd date within it."""
    return date.fromisoformat(f"{text}-01"[:10])


# Query parameter parsers, keyed by type annotation. All other types are parsed as JSON.
_PARAMETER_PARSERS = {
    str: str,
    str | None: str,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in json.loads(text)],
}

_OPTIONS = {
    "load": {"choices": PLAY_LOADERS, "help": "which kind of load"},
    "table": {"choices": EVENT_STREAMS, "help": "which table to keep current"},
    "name": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "parameters": {
        "nargs": "*",
        "metavar": "PARAMETER=VALUE",
        "help": "lists and mappings are written as JSON",
    },
    "statement": {"help": "a Spark SQL query"},
    "stored_table": {"metavar": "TABLE", "help": "the name of a stored table"},
    "key": {"nargs": "*", "help": "the values of the table's leading key columns"},
    "levels": {
        "nargs": "*",
        "help": "attributes of the star, such as year, rating or store_country",
    },
    "--data": {"required": True, "help": "the folder of source tables"},
    "--star": {"help": "the folder of a stored star"},
    "--pattern": {
        "action": "append",
        "help": "read only files with such a name, like '*.json'; may be repeated",
    },
    "--zipped": {
        "action": "store_true",
        "help": "both folders hold zip archives of the files",
    },
    "--members": {
        "type": json.loads,
        "help": 'the values that attributes must have, like {"rating": ["G", "PG"]}',
    },
    "--subtotals": {
        "action": "store_true",
        "help": "add every subtotal and the grand total",
    },
    "--limit": {"type": int, "help": "keep only so many rows, those with most revenue"},
    "--expire": {
        "action": "store_true",
        "help": "remove the table versions that this run wrote and has replaced",
    },
    "--input": {"required": True, "help": "the raw files"},
    "--events": {"required": True, "help": "the folder of JSON event files"},
    "--songs": {"required": True, "help": "the folder of JSON song files"},
    "--trips": {"required": True, "help": "the folder of trip CSV files"},
    "--stations": {"required": True, "help": "the folder of station CSV files"},
    "--template": {
        "required": True,
        "help": "a month's folder of trip files, such as trips/{year}/{month:02d}",
    },
    "--output": {"required": True, "help": "the folder to overwrite"},
    "--save": {
        "help": "overwrite this Parquet folder with the result instead of showing its first rows"
    },
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--database": {
        "default": "starlathe",
        "help": "the warehouse's name in SQL (default: %(default)s)",
    },
    "--buckets": {
        "type": int,
        "help": "buckets per bucketed table (on a cluster, by default one per shuffle task)",
    },
    "--load-date": {"type": date.fromisoformat, "help": "yyyy-MM-dd (default: today)"},
    "--month": {
        "type": month,
        "required": True,
        "help": "yyyy-MM, or any day of the month",
    },
    "--first-month": {"type": month, "required": True, "help": "yyyy-MM"},
    "--last-month": {"type": month, "required": True, "help": "yyyy-MM"},
    "--delimiter": {"default": ",", "help": "the CSV delimiter (default: %(default)s)"},
    "--header-lines": {
        "type": int,
        "default": 1,
        "help": "lines to skip in each CSV file (default: %(default)s)",
    },
    "--files-per-batch": {
        "type": int,
        "help": "limit batches by files instead of bytes",
    },
    "--poll-every": {
        "help": "keep running, and look for new files at an interval such as '1 minute'"
    },
    "--tables": {
        "nargs": "+",
        "default": LOADED_TABLES,
        "help": "the source tables to check",
    },
    "--url": {"required": True, "help": "the JDBC address"},
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--database", "--buckets")
_CSV_OPTIONS = ("--delimiter", "--header-lines")
_STREAM_OPTIONS = ("--files-per-batch", "--poll-every", "--expire", *_WAREHOUSE_OPTIONS)
_RAW_PATH_ARGS = ("input", "events", "songs", "trips", "stations", "template")

# A tuple defines a required, mutually exclusive group of options.
Option = str | tuple[str, ...]
_COMMANDS: dict[CommandHandler, Sequence[Option]] = {}


def command(*options: Option) -> Callable[[CommandHandler], CommandHandler]:
    """Register the decorated function as a subcommand of the same name, with the given options."""

    def register(handler: CommandHandler) -> CommandHandler:
        reads_files = any(f"--{name}" in options for name in _RAW_PATH_ARGS)
        _COMMANDS[handler] = (*options, "--pattern") if reads_files else options
        return handler

    return register


@command("name", "parameters", ("--data", "--star"), "--save")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on the source tables or a stored star schema."""
    query_fn = discover_queries()[args.name]
    if args.star:
        return query_fn(
            spark,
            "",
            **_parse_parameters(query_fn, [*args.parameters, f"star={args.star}"]),
        )
    if "warehouse" in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{args.name} stores tables; run it with the store command.")
    return query_fn(spark, args.data, **_parse_parameters(query_fn, args.parameters))


@command("name", "parameters", "--data", *_WAREHOUSE_OPTIONS)
def store(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query that writes tables to a warehouse."""
    query_fn = discover_queries()[args.name]
    if "warehouse" not in inspect.signature(query_fn).parameters:
        raise SystemExit(
            f"{args.name} stores no tables; run it with the query command."
        )
    return query_fn(
        spark,
        args.data,
        warehouse=_build_warehouse(spark, args),
        **_parse_parameters(query_fn, args.parameters),
    )


@command("statement", ("--data", "--warehouse"), "--save")
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL on the source tables, or query the tables of an existing warehouse."""
    if args.warehouse:
        return Warehouse.open(spark, args.warehouse).sql(args.statement)
    register_views(spark, args.data)
    return spark.sql(args.statement)


@command("stored_table", "key", "--warehouse", "--save")
def lookup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Look up rows in a warehouse table by its leading key columns, in key order."""
    warehouse, table = _resolve_table(spark, args)
    if len(args.key) > len(table.key):
        raise SystemExit(f"The key of {table.name} is ({', '.join(table.key)}).")
    key = dict(zip(table.key, args.key))
    has_bucket_key = key.keys() >= set(table.bucket_by)
    return (
        warehouse.lookup(table, **key)
        if has_bucket_key
        else table.with_values(warehouse.read(table), key)
    )


@command("stored_table", "--warehouse")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the deltas from earlier merges into the base table."""
    warehouse, table = _resolve_table(spark, args)
    warehouse.compact(table)


@command("levels", "--warehouse", "--members", "--subtotals", "--limit", "--save")
def report_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report sales and revenue from a stored rental star schema, grouped by the given dimension levels."""
    star = read_stored_sales(Warehouse.open(spark, args.warehouse))
    return sales_report(star, args.levels, args.members, args.subtotals, args.limit)


@command("--data", "--tables")
def require_rows(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fail if any of the source tables is empty."""
    return check_tables_have_rows(
        spark, args.data, args.tables, trip_months=(), gate=True
    )


@command("load", "--events", "--songs", *_WAREHOUSE_OPTIONS)
def load_plays(spark: SparkSession, args: Arguments) -> None:
    """Load the song-play star schema into a warehouse."""
    PLAY_LOADERS[args.load](args.events, args.songs, _build_warehouse(spark, args))


@command("--events", "--songs", "--output", "--zipped")
def load_play_lake(spark: SparkSession, args: Arguments) -> None:
    """Write the song-play star schema as partitioned Parquet datasets."""
    (lake.load_archives if args.zipped else lake.load)(
        spark, args.events, args.songs, args.output
    )


@command("--events", *_WAREHOUSE_OPTIONS)
def stage_events(spark: SparkSession, args: Arguments) -> None:
    """Load raw JSON events into a typed staging table."""
    inputs.stage_events(args.events, _build_warehouse(spark, args))


@command("--songs", *_WAREHOUSE_OPTIONS)
def stage_songs(spark: SparkSession, args: Arguments) -> None:
    """Load a directory tree of JSON song files into a typed staging table."""
    inputs.stage_songs(args.songs, _build_warehouse(spark, args))


@command("--input", "--save")
def read_song_archives(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read song records from a directory of zip archives."""
    return inputs.read_zipped_catalog(spark, args.input)


@command("--data", "--load-date", *_WAREHOUSE_OPTIONS)
def build_rental_star(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the rental star schema and report fact table foreign keys with no matching dimension row."""
    warehouse = _build_warehouse(spark, args)
    rental_jobs.build_star(
        RentalTables.read(spark, args.data), warehouse, args.load_date
    )
    return rental_jobs.report_missing_keys(warehouse)


@command("--data", "--url")
def copy_payments(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the payments table in a relational database."""
    rental_jobs.copy_payments(
        read_table(spark, args.data, "film_payments"), Database(spark, args.url)
    )


@command("--input", *_WAREHOUSE_OPTIONS)
def load_order_star(spark: SparkSession, args: Arguments) -> None:
    """Load the order star schema from gzip files in two layouts: plain and tuned (bucketed and sorted)."""
    warehouses = (
        Warehouse(
            spark,
            f"{args.database}_{layout}",
            f"{args.warehouse}/{layout}",
            args.buckets,
        )
        for layout in ("plain", "tuned")
    )
    order_jobs.load_star(args.input, *warehouses)


@command("--trips", "--stations", *_CSV_OPTIONS, *_WAREHOUSE_OPTIONS)
def load_station_traffic(spark: SparkSession, args: Arguments) -> None:
    """Load and validate trips and stations, then recompute traffic per station."""
    trip_jobs.load_station_traffic(
        args.trips,
        args.stations,
        _build_warehouse(spark, args),
        _build_csv_format(args),
    )


@command("--trips", *_CSV_OPTIONS, *_WAREHOUSE_OPTIONS)
def load_trip_facts(spark: SparkSession, args: Arguments) -> None:
    """Load and validate trips, then write trip duration statistics per bike."""
    trip_jobs.load_trip_facts(
        args.trips, _build_warehouse(spark, args), _build_csv_format(args)
    )


@command("--template", "--month", *_CSV_OPTIONS, *_WAREHOUSE_OPTIONS)
def load_trip_month(spark: SparkSession, args: Arguments) -> None:
    """Overwrite one month of trips."""
    monthly.load_month(
        args.template,
        args.month,
        _build_warehouse(spark, args),
        _build_csv_format(args),
    )


@command(
    "--template",
    "--stations",
    "--first-month",
    "--last-month",
    *_CSV_OPTIONS,
    *_WAREHOUSE_OPTIONS,
)
def backfill_trips(spark: SparkSession, args: Arguments) -> None:
    """Load stations and backfill trips for a range of months."""
    month_range = args.first_month, args.last_month
    monthly.backfill(
        args.template,
        args.stations,
        *month_range,
        _build_warehouse(spark, args),
        _build_csv_format(args),
    )


@command("--input", *_WAREHOUSE_OPTIONS)
def load_reviews(spark: SparkSession, args: Arguments) -> None:
    """Load review CSV files into a compressed columnar table."""
    review_jobs.load_reviews(args.input, _build_warehouse(spark, args))


@command("--input", *_WAREHOUSE_OPTIONS)
def load_tickets(spark: SparkSession, args: Arguments) -> None:
    """Load the gzip ticket files that match a path prefix."""
    tickets.load_tickets(args.input, _build_warehouse(spark, args))


@command("--input", *_WAREHOUSE_OPTIONS)
def load_listen_tables(spark: SparkSession, args: Arguments) -> None:
    """Load daily event CSV files into one keyed table per query pattern."""
    event_csv.load_query_tables(args.input, _build_warehouse(spark, args))


@command("--input", "--output")
def consolidate_events(spark: SparkSession, args: Arguments) -> None:
    """Consolidate daily event CSV files into a single dataset of listen events."""
    event_csv.consolidate_daily_files(spark, args.input, args.output)


@command("--input", "--output")
def json_to_csv(spark: SparkSession, args: Arguments) -> None:
    """Convert JSON Lines files with an unknown schema to CSV."""
    json_export.json_to_csv(spark, args.input, args.output)


@command("--input", "--save")
def parse_access_log(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse web server access logs."""
    return read_access_log(spark, args.input)


@command("--input", "--save")
def list_landing(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the files in a landing directory without opening them."""
    return inventory.list_landing_files(spark, args.input)


@command("--input", "--save")
def index_landing(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the landing_lines source table from a landing directory."""
    return inventory.read_landing_lines(spark, args.input)


@command("--events", "--songs", *_STREAM_OPTIONS)
def stream_songplays(spark: SparkSession, args: Arguments) -> None:
    """Append song plays from new event files to the fact table."""
    appends.keep_songplays(
        _build_file_stream(args.events, args),
        inputs.read_catalog(spark, args.songs),
        _build_warehouse(spark, args),
    )


@command("table", "--events", *_STREAM_OPTIONS)
def stream_events(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from new event files."""
    EVENT_STREAMS[args.table](
        _build_file_stream(args.events, args), _build_warehouse(spark, args)
    )


@command("--trips", *_STREAM_OPTIONS)
def stream_trips(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update departure and arrival counts per station from new trip files."""
    totals.keep_station_totals(
        _build_file_stream(args.trips, args), _build_warehouse(spark, args)
    )


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    parser = argparse.ArgumentParser(
        "starlathe", description="Build, load and query dimensional warehouses."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, save=None, pattern=None, expire=False)
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **_OPTIONS[option])
                continue
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for flag in option:
                exclusive_group.add_argument(
                    flag, **_OPTIONS[flag] | {"required": False}
                )

    args = parser.parse_args(argv)
    for name in _RAW_PATH_ARGS:
        if args.pattern and name in args:
            setattr(args, name, Files(getattr(args, name), args.pattern))
    return args


def run(spark: SparkSession, args: Arguments) -> None:
    result_df = args.command(spark, args)
    if args.save:
        write_parquet(result_df, args.save)
    elif result_df is not None:
        result_df.show(50, truncate=60)


def main() -> None:
    args = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starlathe").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)


def _parse_parameters(
    query_fn: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    parsers = {
        name: _PARAMETER_PARSERS.get(parameter.annotation, json.loads)
        for name, parameter in inspect.signature(query_fn).parameters.items()
        if parameter.default is not parameter.empty and name != "warehouse"
    }
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise SystemExit(
                f"{query_fn.__name__} has no parameter {name}; it has {', '.join(parsers) or 'none'}."
            )
        kwargs[name] = parsers[name](raw_value)
    return kwargs


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse, args.buckets, args.expire)


def _resolve_table(spark: SparkSession, args: Arguments) -> tuple[Warehouse, Table]:
    warehouse = Warehouse.open(spark, args.warehouse)
    if args.stored_table not in (tables := warehouse.tables()):
        raise SystemExit(
            f"The warehouse has no table {args.stored_table}; it has {', '.join(tables) or 'none'}."
        )
    return warehouse, tables[args.stored_table]


def _build_csv_format(args: Arguments) -> CsvFormat:
    return CsvFormat(args.delimiter, args.header_lines)


def _build_file_stream(source: Source, args: Arguments) -> FileStream:
    return FileStream(source, args.files_per_batch, poll_every=args.poll_every)
