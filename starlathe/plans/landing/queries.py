"""Reports on the ``landing_lines`` table in a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starlathe.plans.landing import inventory
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import read_feed, read_table
from starlathe.sources.json_lines import describe_json_keys


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files with their line counts and sizes, and the number of files per feed."""
    return inventory.build_manifest(read_table(spark, data_dir, "landing_lines"))


def rejected_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each malformed line that would fail a bulk load, with its file, line number and reason."""
    warehouse = warehouse or Warehouse.scratch(spark, "landing")
    malformed_lines = inventory.find_malformed_lines(
        read_table(spark, data_dir, "landing_lines")
    )
    return warehouse.replace(inventory.LOAD_ERRORS, malformed_lines)


def infer_json_schema(
    spark: SparkSession, data_dir: str, feed: str = "log_data"
) -> DataFrame:
    """Infer the field names and types of a schemaless JSON feed."""
    return describe_json_keys(read_feed(spark, data_dir, feed))
