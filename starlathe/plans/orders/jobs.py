"""Jobs that load the orders star schema."""

from functools import partial

from pyspark.sql import DataFrame

from starlathe.operators.star import Star
from starlathe.plans.orders.model import PLAIN_LAYOUT, TUNED_LAYOUT, read_stored_star
from starlathe.session import run_concurrently
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.delimited import CsvFormat, read_csv
from starlathe.sources.lines import Files, Source

SOURCE_CSV_FORMAT = CsvFormat(delimiter="|", header_lines=0)


def load_star(
    folder: Source,
    plain_warehouse: Warehouse,
    tuned_warehouse: Warehouse,
    csv_format: CsvFormat = SOURCE_CSV_FORMAT,
) -> Star:
    """Fully reload the five tables into two warehouses, to compare queries with and without a tuned layout.

    ``folder`` has a subfolder of delimited gzip files per table. They are decompressed and parsed once: the tuned
    copy is built from the plain copy's splittable Parquet files. Returns the tuned star schema.
    """

    def load_table(name: str) -> None:
        source_df = read_csv(
            plain_warehouse.spark,
            Files.of(folder).extended(f"/{name}"),
            PLAIN_LAYOUT[name].columns,
            csv_format,
        )
        tuned_warehouse.replace(
            TUNED_LAYOUT[name], plain_warehouse.replace(PLAIN_LAYOUT[name], source_df)
        )

    run_concurrently(
        plain_warehouse.spark, *(partial(load_table, name) for name in PLAIN_LAYOUT)
    )
    return read_stored_star(tuned_warehouse, TUNED_LAYOUT)


def colocate_with_parts(
    source_star: Star, parts: DataFrame, warehouse: Warehouse
) -> Star:
    """Write only ``lineorder`` and ``part``, both bucketed by part key, and return them as a star schema."""
    lineorder = TUNED_LAYOUT["lineorder"]
    part = TUNED_LAYOUT["part"]
    warehouse.replace_all(
        {lineorder: source_star.select(*lineorder.columns), part: parts}
    )
    return read_stored_star(warehouse, {"lineorder": lineorder, "part": part})
