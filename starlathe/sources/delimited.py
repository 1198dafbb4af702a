"""Readers for delimited text: a fail-fast CSV reader and a validating parser that flags bad lines as rejects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.text import empty_to_null, parse_value
from starlathe.operators.rejects import reject_columns
from starlathe.operators.rows import with_materialized_column
from starlathe.schemas import Columns, to_ddl
from starlathe.sources.lines import Files, Source, read_numbered_lines

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_DEFAULT_MAX_COLUMNS = 20_480


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect settings. Files with multiline fields (``line_breaks``) cannot be split across tasks."""

    delimiter: str = ","
    header_lines: int = 1
    line_breaks: bool = False

    @property
    def options(self) -> dict[str, str]:
        """Spark reader options. A sentinel ``nullValue`` distinguishes ``""`` from an empty field, which is null."""
        return {
            "sep": self.delimiter,
            "escape": '"',
            "nullValue": "\0",
            "mode": "FAILFAST",
            "header": str(self.header_lines == 1),
            "multiLine": str(self.line_breaks),
        }


@dataclass(frozen=True)
class Field:
    """A record field. ``width`` is its maximum length in characters, and ``written_form`` a pattern it must match."""

    name: str
    data_type: str = "string"
    required: bool = False
    width: int | None = None
    written_form: str | None = None


@dataclass(frozen=True)
class RecordLayout:
    """The schema of a delimited line. With ``quoting``, double-quoted fields may contain delimiters and doubled quotes."""

    fields: Sequence[Field]
    delimiter: str = ","
    quoting: bool = True

    @property
    def columns(self) -> Columns:
        return {field.name: field.data_type for field in self.fields}

    def split(self, line: Column) -> Column:
        """Split a line into an array of unquoted strings. The last field is null if it has an unclosed quote."""
        delimiter = rf"\x{{{ord(self.delimiter):x}}}"
        if not self.quoting:
            return F.split(line, delimiter)

        def unquote(raw: Column) -> Column:
            quoted_text, suffix = (
                F.regexp_extract(raw, rf'(?s)"({_QUOTED_TEXT_PATTERN})"(.*)', group)
                for group in (1, 2)
            )
            text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
            return F.when(~raw.startswith('"'), raw).when(
                ~raw.endswith(self.delimiter), text
            )

        # Append a delimiter so that every field is followed by one. A field with an unclosed quote consumes it instead.
        field_pattern = (
            f'"{_QUOTED_TEXT_PATTERN}(?:"[^{delimiter}]*+)?+|[^{delimiter}]*+'
        )
        pattern = F.lit(rf"\G(?!\z)({field_pattern})(?:{delimiter}|\z)")
        return F.transform(
            F.regexp_extract_all(F.concat(line, F.lit(self.delimiter)), pattern, 1),
            unquote,
        )

    def shape_problem(self, raw_values: Column) -> Column:
        """Return the reject reason 'open_quote' or 'field_count' if the split line is malformed, otherwise null."""
        has_unclosed_quote = F.element_at(raw_values, -1).isNull()
        return F.when(has_unclosed_quote, "open_quote").when(
            F.size(raw_values) != len(self.fields), "field_count"
        )


def read_csv(
    spark: SparkSession,
    source: Source,
    columns: Columns,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read all CSV files under a path, mapping fields to ``columns`` by position. A malformed row fails the job."""
    if csv_format.header_lines <= 1:
        files = Files.of(source)
        max_columns = max(2 * len(columns), _DEFAULT_MAX_COLUMNS)
        reader = spark.read.options(**csv_format.options, **files.options)
        return reader.csv(files.path, to_ddl(columns), maxColumns=max_columns)

    if csv_format.line_breaks:
        raise ValueError(
            "Several header lines cannot be combined with line breaks inside fields."
        )
    lines_df = read_numbered_lines(spark, source)
    records_df = lines_df.where(
        (F.col("line_no") > csv_format.header_lines) & (F.trim("line") != "")
    )
    return records_df.select(
        F.from_csv("line", to_ddl(columns), csv_format.options).alias("record")
    ).select("record.*")


def read_csv_as_text(
    spark: SparkSession,
    source: Source,
    column_names: Sequence[str],
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Like :func:`read_csv`, but read every column as a string and empty fields, quoted or not, as null."""
    df = read_csv(spark, source, dict.fromkeys(column_names, "string"), csv_format)
    return df.replace("", None)


def parse_records(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse each ``line`` into typed, validated columns, keeping the other input columns. Empty fields become null.

    The reject reason is the first that applies: a malformed line, ``missing:<field>`` for an empty required field, or
    ``bad_value:<field>`` for an invalid value. Spark's CSV reader isn't used because it accepts unclosed quotes
    and drops empty lines.
    """
    split_df = with_materialized_column(lines_df, "_texts", layout.split(F.col("line")))

    values, required_checks, value_checks = {}, [], []
    for index, field in enumerate(layout.fields):
        raw_value = F.get("_texts", index)
        value = parse_value(
            empty_to_null(raw_value), field.data_type, field.written_form
        )
        values[field.name] = (
            value
            if field.width is None
            else F.when(F.length(raw_value) <= field.width, value)
        )
        if field.required:
            required_checks.append(F.when(raw_value == "", f"missing:{field.name}"))
        if field.data_type != "string" or field.width is not None or field.written_form:
            value_checks.append(
                F.when(
                    (raw_value != "") & F.col(field.name).isNull(),
                    f"bad_value:{field.name}",
                )
            )

    reject_reason = F.coalesce(
        layout.shape_problem(F.col("_texts")), *required_checks, *value_checks
    )
    validated_df = with_materialized_column(
        split_df.withColumns(values), "_problem", reject_reason
    )
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    return validated_df.select(
        *passthrough_columns,
        *values,
        *reject_columns(F.col("_problem"), F.col("line"), F.col("file_path")),
    )
