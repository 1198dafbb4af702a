"""Monthly incremental trip loads. Each load overwrites only its own partitions, so it is idempotent and restartable.

Source files are located through a path template such as ``/landing/trips/{year}/{month:02d}``.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe import folders
from starlathe.functions.times import calendar_fields
from starlathe.operators.quality import require_rows
from starlathe.operators.rows import union_by_name
from starlathe.plans.trips.jobs import STATIONS, TRIPS, load_csv
from starlathe.session import run_concurrently
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.delimited import CsvFormat, read_csv
from starlathe.sources.lines import Files, Source

log = logging.getLogger(__name__)

MONTHLY_TRIPS = Table(
    "monthly_trips",
    {"year": "int", "month": "int", **TRIPS.columns},
    partition_by=["year", "month"],
)

# Number of months a backfill writes per job. Completed batches persist if the backfill is interrupted.
_MONTHS_PER_WRITE = 12


def month_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from the month of ``start_date`` to that of ``end_date``, inclusive."""
    month_indices = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def with_year_and_month(trips: DataFrame) -> DataFrame:
    """Prepend ``year`` and ``month`` columns derived from each trip's start time."""
    return trips.select(*calendar_fields(F.col("start_time"), "year", "month"), "*")


def load_month(
    path_template: Source,
    logical_date: date,
    warehouse: Warehouse,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Overwrite the month partition for ``logical_date`` and return the full table. The source path must exist."""
    warehouse.create(MONTHLY_TRIPS)
    _overwrite_month_partitions(path_template, [logical_date], warehouse, csv_format)
    return warehouse.read(MONTHLY_TRIPS)


def backfill(
    path_template: Source,
    stations_source: Source,
    first_month: date,
    last_month: date,
    warehouse: Warehouse,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Load stations and every available month in a range, and return the trip table. Raise if either table is empty."""
    months = month_range(first_month, last_month)
    available_months = [
        month
        for month in months
        if folders.exists(warehouse.spark, _get_month_files(path_template, month).path)
    ]
    if missing_months := [
        f"{month:%Y-%m}" for month in months if month not in available_months
    ]:
        log.warning(
            "No trips were delivered for %s; these months stay as they are.",
            ", ".join(missing_months),
        )

    load_csv(stations_source, STATIONS, warehouse, csv_format)
    warehouse.create(MONTHLY_TRIPS)
    for batch_start in range(0, len(available_months), _MONTHS_PER_WRITE):
        _overwrite_month_partitions(
            path_template,
            available_months[batch_start : batch_start + _MONTHS_PER_WRITE],
            warehouse,
            csv_format,
        )

    trips = warehouse.read(MONTHLY_TRIPS)
    require_rows({MONTHLY_TRIPS.name: trips})
    return trips


def _overwrite_month_partitions(
    path_template: Source,
    months: Sequence[date],
    warehouse: Warehouse,
    csv_format: CsvFormat,
) -> None:
    def read_month(month: date) -> DataFrame | None:
        trips = read_csv(
            warehouse.spark,
            _get_month_files(path_template, month),
            TRIPS.columns,
            csv_format,
        )
        return (
            None
            if trips.isEmpty()
            else _assert_trips_in_month(with_year_and_month(trips), month)
        )

    monthly_dfs = run_concurrently(
        warehouse.spark, *(partial(read_month, month) for month in months)
    )
    if non_empty_dfs := [trips for trips in monthly_dfs if trips is not None]:
        warehouse.replace_partitions(MONTHLY_TRIPS, union_by_name(non_empty_dfs))
    for month, trips in zip(months, monthly_dfs):
        if trips is None:
            warehouse.truncate_partition(
                MONTHLY_TRIPS, year=month.year, month=month.month
            )


def _assert_trips_in_month(trips: DataFrame, month: date) -> DataFrame:
    """Fail on any trip that starts outside ``month``, as writing it would overwrite another month's partition."""
    is_in_month = (F.col("year") == month.year) & (F.col("month") == month.month)
    error_message = F.format_string(
        f"Trip %s was delivered for {month:%Y-%m} but doesn't start in that month.",
        "trip_id",
    )
    return trips.withColumn(
        "month",
        F.when(is_in_month, F.col("month")).otherwise(F.raise_error(error_message)),
    )


def _get_month_files(path_template: Source, month: date) -> Files:
    files = Files.of(path_template)
    return replace(files, path=files.path.format(year=month.year, month=month.month))
