"""Helpers for schemas declared as an ordered mapping from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]


def quoted(name: str) -> str:
    """Quote a Spark SQL identifier so that dots, spaces and keywords are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def select_columns(schema: Columns, *names: str) -> dict[str, str]:
    """Return a schema with only the named columns, in the order given."""
    return {name: schema[name] for name in names}


def create_empty_df(spark: SparkSession, schema: Columns) -> DataFrame:
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        )
    )


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in schema.items()
        )
    )
