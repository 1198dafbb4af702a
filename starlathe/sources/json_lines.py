"""Readers for JSON Lines files using a declared schema, JSON paths, or no schema."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.operators.ordering import constant_array
from starlathe.operators.rejects import BLANK_REASON, reject_columns
from starlathe.operators.rows import with_materialized_column
from starlathe.schemas import Columns, to_ddl
from starlathe.sources.lines import Files, Source

JSON_FILE_GLOBS = ("*.json", "*.jsonl", "*.json.gz", "*.jsonl.gz")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "starlathe end of line"
_PATH_STEP_REGEX = re.compile(
    r"\.(?P<key>[^.\[\]]+)|\[(['\"])(?P<quoted_key>.*?)\2\]|\[(?P<index>\d+)\]"
)

# Spark can read any JSON value as a string, making 7 and "7" indistinguishable. Where that matters, every string in
# the line is prefixed with this letter before parsing, since no other JSON value starts with it.
_STRING_PREFIX = "s"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+")'
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_NO_STRING = '[^"n]'
_NO_PLAIN_INTEGER = r"(?!null|-?\d++[^.eE])"

PathSteps = Sequence[str | int]


@dataclass(frozen=True)
class TextCleaningOptions:
    """Options for cleaning strings on load: convert blanks to null and truncate to ``width`` code points.

    Non-string JSON values are kept as JSON text, or become null with ``only_strings``.
    """

    blanks_as_null: bool = False
    width: int | None = None
    only_strings: bool = False

    def apply(self, text: Column) -> Column:
        cleaned = text
        if self.width is not None:
            cleaned = F.when(
                F.octet_length(text) > self.width, F.substring(text, 1, self.width)
            ).otherwise(text)
        return F.when(F.trim(text) != "", cleaned) if self.blanks_as_null else cleaned


def read_json(
    spark: SparkSession, source: Source, columns: Columns | None = None
) -> DataFrame:
    """Read all JSON files under a path with Spark's built-in reader, the fastest option for machine-generated files.

    Keys are matched to column names case-sensitively. A type mismatch yields null, and a malformed line yields an
    all-null row. Without ``columns``, the schema is inferred in an extra pass over the files.
    """
    files = Files.of(source, JSON_FILE_GLOBS)
    return spark.read.options(**files.options).json(
        files.path, to_ddl(columns) if columns else None
    )


def parse_json_lines(
    lines_df: DataFrame,
    columns: Columns,
    paths: Mapping[str, str] | None = None,
    cleaning: TextCleaningOptions = TextCleaningOptions(),
) -> DataFrame:
    """Parse each ``line`` into typed, validated columns, keeping the other input columns.

    Each column is read from its JSON path in ``paths``, such as ``$.client.build`` or ``$['flags'][0]``, or else from
    the key of the same name. Missing or invalid values become null, 200.0 is accepted as an integer, and duplicate keys
    keep their last value. Empty lines are skipped, and lines that are not exactly one JSON object are rejected.
    """
    path_steps = {
        name: _parse_json_path(paths[name]) if name in (paths or {}) else [name]
        for name in columns
    }
    field_types = _infer_field_types(
        [(path_steps[name], data_type) for name, data_type in columns.items()]
    )
    parsed_df = _with_parsed_record(
        lines_df,
        F.col("line"),
        f"struct<{to_ddl({**field_types, _SENTINEL_KEY: 'boolean'})}>",
    )
    values = {
        name: _extract_path(F.col("_record"), path_steps[name]) for name in columns
    }

    ambiguous_paths = {
        name: path_steps[name]
        for name, data_type in columns.items()
        if data_type in _INTEGER_TYPES
        or (data_type == "string" and cleaning.only_strings)
    }
    if ambiguous_paths:
        parsed_df = with_materialized_column(
            parsed_df,
            "_marked",
            _reparse_ambiguous_lines(F.col("line"), ambiguous_paths, columns),
        )
    for name in ambiguous_paths:
        prefixed = _extract_path(F.col("_marked"), _prefix_path_keys(path_steps[name]))
        corrected = (
            F.when(prefixed.startswith(_STRING_PREFIX), values[name])
            if columns[name] == "string"
            else _parse_integer(prefixed)
        )
        values[name] = F.when(F.col("_marked").isNull(), values[name]).otherwise(
            corrected.try_cast(columns[name])
        )

    is_object = F.col("_record").isNotNull()
    typed_columns = (
        F.when(
            is_object, cleaning.apply(value) if columns[name] == "string" else value
        ).alias(name)
        for name, value in values.items()
    )
    reject_reason = F.when(F.col("line") == "", BLANK_REASON).when(
        ~is_object, "bad_json"
    )
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    return parsed_df.select(
        *passthrough_columns,
        *typed_columns,
        *reject_columns(reject_reason, F.col("line"), F.col("file_path")),
    )


def is_json_object(line: Column) -> Column:
    """Return whether a line is exactly one complete JSON object."""
    parsed = _parse_with_sentinel(line, f"struct<{to_ddl({_SENTINEL_KEY: 'boolean'})}>")
    # Bind the result to a lambda argument so the line is parsed once, not once per reference.
    return F.exists(
        F.array(parsed), lambda records: _extract_single_record(records).isNotNull()
    )


def describe_json_keys(lines_df: DataFrame) -> DataFrame:
    """Return one row per top-level JSON key with its inferred type, occurrence count (``present``) and null count.

    The type is long, double, boolean, array or struct if all non-null values share it, and otherwise string. This is
    a plain aggregation, so unlike Spark's schema inference it scales to any number of distinct keys.
    """
    entries_df = _parse_json_objects(lines_df).select(
        F.explode("_record").alias("key", "value")
    )
    value, type_col = F.col("value"), F.col("kind")
    value_type = (
        F.when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "struct")
        .when(value.isin("true", "false"), "boolean")
        .when(value.contains("."), "double")
        .when(value.try_cast("bigint").isNotNull(), "long")
        .when(value.isNotNull(), "double")
    )
    type_counts_df = entries_df.groupBy("key", value_type.alias("kind")).count()
    inferred_type = (
        F.when(F.min(type_col) == F.max(type_col), F.min(type_col))
        .when(F.every(type_col.isin("long", "double")), "double")
        .otherwise("string")
    )
    return type_counts_df.groupBy(_strip_prefix(F.col("key")).alias("field_name")).agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("present"),
        F.sum(F.when(type_col.isNull(), F.col("count")).otherwise(0)).alias(
            "null_values"
        ),
    )


def flatten_json_lines(lines_df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the sorted top-level keys and a DataFrame with each object's values as a ``texts`` array in key order.

    Nested values remain JSON text, and integers are formatted as plain digits. Unlike separate columns, an array
    supports any number of keys, including keys that differ only in case.
    """
    objects_df = _parse_json_objects(lines_df)
    keys = sorted(
        key
        for (key,) in objects_df.select(F.explode(F.map_keys("_record")))
        .distinct()
        .collect()
    )
    texts_df = with_materialized_column(
        objects_df,
        "_texts",
        F.transform_values("_record", lambda _, value: _as_text(value)),
    )
    ordered_values = F.transform(
        constant_array(keys, "string"), lambda key: F.col("_texts")[key]
    )
    return [key.removeprefix(_STRING_PREFIX) for key in keys], texts_df.select(
        ordered_values.alias("texts")
    )


def _parse_with_sentinel(line: Column, record_type: str) -> Column:
    """Parse a line as the first element of a JSON array that ends with a sentinel.

    Spark's parsers ignore everything after the first value, which would silently drop a second record on the same
    line. Inside an array, trailing content either fails the parse or shifts the sentinel's position.
    """
    json_array = F.concat(F.lit("["), line, F.lit(f',{{"{_SENTINEL_KEY}":true}}]'))
    return F.from_json(json_array, f"array<{record_type}>", _STRICT_JSON_OPTIONS)


def _extract_single_record(parsed: Column) -> Column:
    return F.when(
        (F.size(parsed) == 2) & F.get(parsed, 1)[_SENTINEL_KEY].isNotNull(),
        F.get(parsed, 0),
    )


def _with_parsed_record(
    lines_df: DataFrame, line: Column, record_type: str
) -> DataFrame:
    parsed_df = with_materialized_column(
        lines_df, "_parsed", _parse_with_sentinel(line, record_type)
    )
    return parsed_df.withColumn("_record", _extract_single_record(F.col("_parsed")))


def _marked(line: Column) -> Column:
    return F.regexp_replace(line, f'"{_STRING_BODY_PATTERN}', f'"{_STRING_PREFIX}$1')


def _strip_prefix(string: Column) -> Column:
    return F.substr(string, F.lit(len(_STRING_PREFIX) + 1))


def _prefix_path_keys(steps: PathSteps) -> PathSteps:
    return [_STRING_PREFIX + step if isinstance(step, str) else step for step in steps]


def _reparse_ambiguous_lines(
    line: Column, paths: Mapping[str, PathSteps], columns: Columns
) -> Column:
    """Reparse ``paths`` with prefixed strings on the few lines whose typed parse may be wrong; otherwise return null.

    Spark's typed parsing rejects 200.0 as an integer and accepts any value as a string.
    """
    string_paths = [steps for name, steps in paths.items() if columns[name] == "string"]
    integer_paths = [
        steps for name, steps in paths.items() if columns[name] != "string"
    ]
    patterns = [
        _build_key_value_pattern(path_group, value_pattern)
        for path_group, value_pattern in (
            (string_paths, _NO_STRING),
            (integer_paths, _NO_PLAIN_INTEGER),
        )
        if path_group
    ]
    may_have_escaped_key = line.contains("\\u00") & line.rlike(r"\\u00[3-7]")
    field_types = _infer_field_types(
        [(_prefix_path_keys(steps), "string") for steps in paths.values()]
    )
    return F.when(
        reduce(or_, map(line.rlike, patterns), may_have_escaped_key),
        F.from_json(_marked(line), to_ddl(field_types)),
    )


def _build_key_value_pattern(paths: Sequence[PathSteps], value_pattern: str) -> str:
    """Build a regex matching lines where the value at any of ``paths`` starts with ``value_pattern``.

    The regex assumes that keys are unescaped and may produce false positives.
    """
    keys = [steps[-1] for steps in paths]
    if not all(
        isinstance(key, str) and key.isascii() and key.isidentifier() for key in keys
    ):
        return rf"[:,\[]\s*+{value_pattern}"
    # Matching the value first and the key with a lookbehind is several times faster than searching for every key.
    return rf'"(?=\s*+:\s*+{value_pattern})(?<="(?:{"|".join(keys)})")'


def _extract_path(value: Column, steps: PathSteps) -> Column:
    for step in steps:
        value = F.get(value, step) if isinstance(step, int) else value[step]
    return value


def _parse_json_objects(lines_df: DataFrame) -> DataFrame:
    """Parse each JSON object into a ``_record`` map with prefixed strings, dropping all other lines.

    Duplicate keys keep their last value.
    """
    record = F.col("_record")
    keys = F.map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    deduplicated = F.when(
        has_duplicate_keys,
        F.map_from_entries(F.filter(F.map_entries(record), is_last_occurrence)),
    ).otherwise(record)
    parsed_df = _with_parsed_record(
        lines_df, _marked(F.col("line")), "map<string,string>"
    )
    return parsed_df.where(record.isNotNull()).select(deduplicated.alias("_record"))


def _parse_integer(value: Column) -> Column:
    """Parse an integer in any numeric notation. Return null for other values, including prefixed strings."""
    number = value.try_cast("double")
    return F.when(number == F.rint(number), value.try_cast("decimal(38,0)"))


def _as_text(value: Column) -> Column:
    is_nested = value.startswith("{") | value.startswith("[")
    return (
        F.when(value.startswith(_STRING_PREFIX), _strip_prefix(value))
        .when(
            is_nested,
            F.regexp_replace(value, f'"{_STRING_PREFIX}{_STRING_BODY_PATTERN}', '"$1'),
        )
        .when(
            value.rlike("[.eE]"),
            F.coalesce(_parse_integer(value).cast("string"), value),
        )
        .otherwise(value)
    )


def _parse_json_path(path: str) -> PathSteps:
    matches = list(_PATH_STEP_REGEX.finditer(path))
    if (
        not matches
        or matches[0]["index"]
        or "$" + "".join(step[0] for step in matches) != path
    ):
        raise ValueError(f"Not a JSON path into an object: {path!r}")
    return [
        int(step["index"]) if step["index"] else step["key"] or step["quoted_key"]
        for step in matches
    ]


def _infer_field_types(typed_paths: Sequence[tuple[PathSteps, str]]) -> dict[str, str]:
    """Infer the struct fields needed for every path to resolve to a value of its declared type."""
    subpaths_by_key = defaultdict(list)
    for (key, *subpath), data_type in typed_paths:
        subpaths_by_key[key].append((subpath, data_type))
    return {
        key: _infer_value_type(subpaths) for key, subpaths in subpaths_by_key.items()
    }


def _infer_value_type(typed_paths: Sequence[tuple[PathSteps, str]]) -> str:
    node_types = {
        type(steps[0]) if steps else data_type for steps, data_type in typed_paths
    }
    if len(node_types) > 1:
        raise ValueError(
            "The JSON paths ask for one value in different shapes or types."
        )
    if node_types == {int}:
        return f"array<{_infer_value_type([(steps[1:], data_type) for steps, data_type in typed_paths])}>"
    return (
        f"struct<{to_ddl(_infer_field_types(typed_paths))}>"
        if node_types == {str}
        else node_types.pop()
    )
