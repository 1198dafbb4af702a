"""Run analyst-defined Python rules as Arrow UDFs. Only a rule's declared input columns are sent to Python."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starlathe.operators.rows import with_materialized_column

LineParser = Callable[[str], Mapping[str, object] | None]


@dataclass(frozen=True)
class RowRule:
    """A row-level function that receives the ``inputs`` columns as plain Python values, with null as ``None``.

    ``result_type`` can be any Spark SQL type. With the default, string, non-null results are converted with ``str``.
    """

    name: str
    function: Callable[..., object]
    inputs: Sequence[str]
    result_type: str = "string"

    def as_udf(self) -> Callable[..., Column]:
        function = self.function
        data_type = DataType.fromDDL(self.result_type)
        arrow_type = to_arrow_type(data_type)

        def evaluate(*columns: pa.Array) -> pa.Array:
            results = map(function, *map(_python_values, columns))
            return pa.array(
                map(_as_text, results) if arrow_type == pa.string() else results,
                arrow_type,
            )

        evaluate.__name__ = self.name
        return F.arrow_udf(evaluate, data_type)


def apply_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Add one column per rule, named after the rule. All rules run in a single round trip to the Python worker."""
    return df.withColumns({rule.name: rule.as_udf()(*rule.inputs) for rule in rules})


def register_rules(spark: SparkSession, rules: Sequence[RowRule]) -> None:
    """Register each rule under its name as a SQL function in the session."""
    for rule in rules:
        spark.udf.register(rule.name, rule.as_udf())


def parse_with(
    lines: DataFrame, parser: LineParser, fields: Sequence[str]
) -> DataFrame:
    """Parse each ``line`` once and add the requested fields as string columns. Missing fields are null."""

    def extract_fields(line: str | None) -> dict[str, str | None] | None:
        record = None if line is None else parser(line)
        return (
            {name: _as_text(record[name]) for name in fields if name in record}
            if record
            else None
        )

    rule = RowRule("parse_line", extract_fields, ["line"], "map<string,string>")
    parsed = with_materialized_column(lines, "_fields", rule.as_udf()("line"))
    return parsed.withColumns({name: F.col("_fields")[name] for name in fields}).drop(
        "_fields"
    )


def _python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, several times faster than ``to_pylist()`` for strings and integers."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type):
        return column.to_pandas(integer_object_nulls=True).tolist()
    return column.to_pylist()


def _as_text(value: object) -> str | None:
    return None if value is None else str(value)
