"""Bulk loads of event tickets from semicolon-separated gzip files."""

from dataclasses import replace

from pyspark.sql import DataFrame

from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.delimited import Field, RecordLayout, parse_records
from starlathe.sources.lines import Files, Source, read_lines_balanced

# Record layout of a ticket file. ticketholder_id is empty for unsold tickets.
TICKET_LAYOUT = RecordLayout(
    [
        Field("id", "double", required=True),
        Field("sporting_event_id", "double", required=True),
        Field("sport_location_id", "double", required=True),
        Field("seat_level", "decimal(1,0)", required=True, written_form="[0-9]"),
        Field("seat_section", required=True, width=15),
        Field("seat_row", required=True, width=10),
        Field("seat", required=True, width=10),
        Field("ticketholder_id", "double"),
        Field("ticket_price", "decimal(8,2)", required=True),
    ],
    delimiter=";",
    quoting=False,
)

TICKETS = Table("tickets", TICKET_LAYOUT.columns, from_lines=True)


def load_tickets(
    prefix: Source, warehouse: Warehouse, table_name: str = TICKETS.name
) -> DataFrame:
    """Overwrite a ticket table from all files whose path starts with ``prefix``, storing invalid lines as rejects.

    Multiple part files and one large file produce the same rows, but only part files are decompressed in parallel.
    """
    files = Files.of(prefix).extended("*")
    parsed_records = parse_records(
        read_lines_balanced(warehouse.spark, files), TICKET_LAYOUT
    )
    return warehouse.replace(replace(TICKETS, name=table_name), parsed_records, files)
