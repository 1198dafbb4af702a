"""Test the raw file and database readers. All malformed lines are synthetic."""

import csv
import io
import random
import uuid
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starlathe.folders import materialize
from starlathe.operators.rejects import accepted, rejected
from starlathe.schemas import to_ddl
from starlathe.session import sql_settings
from starlathe.sinks.lake import write_csv
from starlathe.sources import json_lines
from starlathe.sources.archives import read_zipped_lines
from starlathe.sources.delimited import (
    CsvFormat,
    Field,
    RecordLayout,
    parse_records,
    read_csv,
)
from starlathe.sources.lines import (
    read_lines,
    read_lines_balanced,
    read_numbered_lines,
    read_small_files,
    uri_to_relative_path,
    drop_headers,
)
from tests.comparison import assert_rows_equal, get_physical_plan

INVALID_JSON_OBJECTS = [
    '{"a":1',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1},{}]',
    "{'a':1}",
    '{"a":NaN}',
]
INVALID_JSON_OBJECTS += [
    '{"a":1,}',
    '[{"a":1}]',
    "null",
    "7",
    " ",
    "timed out",
    '{"a":{"b":tru},"c":1}',
    '{"a":[1,,2]}',
]


@pytest.fixture
def as_lines(spark):
    return lambda lines: spark.createDataFrame(
        [("file", line) for line in lines], "file_path string, line string"
    )


def test_lines_are_numbered_across_file_splits(spark, land, no_broadcast):
    files = {
        "a b+c%/é.log": [f"line {n}" if n % 9 else "" for n in range(400)],
        "deep/er/z.gz": ["one", "two"],
    }
    input_dir = land("in put%20", files)
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_numbered_lines(spark, input_dir)
    expected = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        lines_df.withColumn(
            "file_path", uri_to_relative_path(spark, F.col("file_path"), input_dir)
        ),
        expected,
    )


def test_header_is_dropped_by_position_in_multi_split_files(spark, land):
    lines = ["a,b", "", *map(str, range(200))]
    input_dir = land(
        "input",
        {
            "one.csv": ["a,b", *lines],
            "blank-header.csv": ["", "kept"],
            "header-only.csv": ["a,b"],
        },
    )
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        lines_df = materialize(read_lines(spark, input_dir))
    assert [
        row.line
        for row in drop_headers(lines_df).orderBy("file_path", "position").collect()
    ] == ["kept", *lines]


def test_small_file_reader_matches_text_reader(spark, land):
    files = {"a/1": ["\ufeffmarked", "", "é\r", "x\ry", ""], "a/b/2": [""], "3": []}
    input_dir = land("input", files | {"4.gz": ["zipped"], "5": ["long"] * 20_000})
    assert_rows_equal(
        read_small_files(spark, input_dir).drop("position"),
        read_lines(spark, input_dir).drop("position"),
    )


def test_only_oversized_gzip_file_is_repartitioned(spark, land):
    multi_file_dir = land("split", {f"part-{i}.gz": ["x"] for i in range(8)})
    single_file_dir = land("single", {"all.gz": ["x"] * 8})
    assert "Exchange" not in get_physical_plan(
        read_lines_balanced(spark, multi_file_dir)
    )
    assert "Exchange" in get_physical_plan(read_lines_balanced(spark, single_file_dir))


def test_json_reader_uses_inferred_or_explicit_schema(spark, land):
    input_dir = land(
        "input", {"a/1.json": ['{"id":1,"Name":"x"}'], "a/b/2.json": ['{"id":2.5}']}
    )
    assert json_lines.read_json(spark, input_dir).dtypes == [
        ("Name", "string"),
        ("id", "double"),
    ]
    assert_rows_equal(
        json_lines.read_json(spark, input_dir, {"id": "int", "name": "string"}),
        [(1, None), (None, None)],
    )


def test_line_must_be_exactly_one_json_object(as_lines):
    lines_df = as_lines(
        [
            *INVALID_JSON_OBJECTS,
            "",
            " {} ",
            '{"a":1,"a":2}',
            '{"a":"1"}',
            '{"A":1,"b":{"a":1}}',
            '{"a":3000000000}',
        ]
    )
    parsed_df = json_lines.parse_json_lines(lines_df, {"a": "int"})
    assert_rows_equal(
        accepted(parsed_df).select("a"), [(None,), (2,), (None,), (None,), (None,)]
    )
    assert_rows_equal(
        rejected(parsed_df),
        [("bad_json", "file", line) for line in INVALID_JSON_OBJECTS],
    )
    assert {
        row.line
        for row in lines_df.where(~json_lines.is_json_object(F.col("line"))).collect()
    } == {*INVALID_JSON_OBJECTS, ""}


def test_json_integer_and_string_type_coercion(as_lines):
    lines = [
        '{"n":200.0,"s":"7"}',
        '{"n":2e2,"s":7}',
        '{"n":2.5,"s":{"x":"y"}}',
        '{"\\u006e":1.0,"s":1,"s":"last"}',
    ]
    lines += [
        '{"n":9007199254740993,"s":true,"other":{"n":1.5}}',
        '{"n":1,"n" : "3.0","s":[]}',
    ]
    schema = {"n": "bigint", "s": "string"}
    expected_numbers = [200, 200, None, 1, 9007199254740993, None]
    lenient_df = json_lines.parse_json_lines(as_lines(lines), schema)
    assert_rows_equal(
        lenient_df.select(*schema),
        zip(expected_numbers, ["7", "7", '{"x":"y"}', "last", "true", "[]"]),
    )
    strict_df = json_lines.parse_json_lines(
        as_lines(lines),
        schema,
        cleaning=json_lines.TextCleaningOptions(only_strings=True),
    )
    assert_rows_equal(
        strict_df.select(*schema),
        zip(expected_numbers, ["7", None, None, "last", None, None]),
    )


def test_line_with_duplicate_nested_key_is_preserved(as_lines):
    lines_df = as_lines(['{"userId":"1","client":{"x":1,"x":"s\\""}}'])
    assert_rows_equal(
        json_lines.describe_json_keys(lines_df),
        [("userId", "string", 1, 0), ("client", "struct", 1, 0)],
    )
    keys, flattened_df = json_lines.flatten_json_lines(lines_df)
    assert dict(zip(keys, flattened_df.first().texts)) == {
        "userId": "1",
        "client": '{"x":1,"x":"s\\""}',
    }


def test_json_paths_and_cleaning(as_lines):
    line = '{"client":{"build":7,"a.b":"  "},"flags":[{"name":"x"},{"name":" \\u00e9🎵long"}],"tab":"\\t"}'
    schema = {
        "build": "int",
        "dotted": "string",
        "second": "string",
        "ninth": "string",
        "tab": "string",
    }
    paths = {
        "build": "$.client.build",
        "dotted": "$['client']['a.b']",
        "second": "$.flags[1].name",
    }
    cleaning_options = json_lines.TextCleaningOptions(blanks_as_null=True, width=3)
    parsed_df = json_lines.parse_json_lines(
        as_lines([line]), schema, paths | {"ninth": "$.flags[8].name"}, cleaning_options
    )
    assert_rows_equal(parsed_df.select(*schema), [(7, None, " é🎵", None, "\t")])


@pytest.mark.parametrize(
    "paths", [{"a": "a"}, {"a": "$"}, {"a": "$[0]"}, {"a": "$.x..y"}, {"a": "$.b.c"}]
)
def test_invalid_json_paths_raise(as_lines, paths):
    with pytest.raises(ValueError, match="JSON path"):
        json_lines.parse_json_lines(as_lines([]), {"a": "int", "b": "int"}, paths)


def test_json_types_are_inferred_from_all_values(as_lines):
    lines = [
        '{"n":1,"d":1,"big":1,"s":1,"flag":true,"list":[],"inner":{},"none":null,"N":"1"}',
        '{"n":null,"d":2.0,"big":9223372036854775808,"s":true,"list":[1],"inner":{"x":1},"N":"1","N":"2"}',
    ]
    expected = [
        ("n", "long", 2, 1),
        ("d", "double", 2, 0),
        ("big", "double", 2, 0),
        ("s", "string", 2, 0),
    ]
    expected += [
        ("flag", "boolean", 1, 0),
        ("list", "array", 2, 0),
        ("inner", "struct", 2, 0),
    ]
    expected += [("none", "string", 1, 1), ("N", "string", 2, 0)]
    assert_rows_equal(
        json_lines.describe_json_keys(
            as_lines([*lines, *INVALID_JSON_OBJECTS, "", "{}"])
        ),
        expected,
    )


def test_field_splitting_matches_csv_module(as_lines):
    rng = random.Random(11)
    lines = {
        "".join(rng.choices('a",, é\\', k=rng.randrange(1, 10))) for _ in range(3000)
    }
    lines.add('"' + 'a""' * 20_000 + '"')
    for line, fields in (
        as_lines(lines).select("line", RecordLayout([]).split(F.col("line"))).collect()
    ):
        expected = next(csv.reader(io.StringIO(line + "\n")))
        assert fields == [
            None if field.endswith("\n") else field for field in expected
        ], line


def test_each_line_is_parsed_or_rejected_with_reason(as_lines):
    layout = RecordLayout([Field("id", "int", required=True), Field("name", width=4)])
    expected_rejects = {
        "": "field_count",
        "1,a,b": "field_count",
        '1,"a': "open_quote",
        ",a": "missing:id",
    }
    expected_rejects |= {"one,a": "bad_value:id", "1,seven": "bad_value:name"}
    parsed_df = parse_records(
        as_lines(['1,"a,""b"', '2,""', *expected_rejects]), layout
    )
    assert_rows_equal(accepted(parsed_df).drop("file_path"), [(1, 'a,"b'), (2, None)])
    assert_rows_equal(
        rejected(parsed_df).select("reject_record", "reject_reason"),
        expected_rejects.items(),
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    schema = {"text": "string", "time": "timestamp_ntz", "amount": "decimal(5,2)"}
    texts = [None, "", " padded ", 'a "quote", and \\', "two\nlines", "🎵"]
    rows = [
        (text, datetime(2019, 3, 10, 2, 30, 0, 123_456), Decimal("-0.10"))
        for text in texts
    ]
    write_csv(spark.createDataFrame(rows, to_ddl(schema)), str(tmp_path / "out"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), schema, CsvFormat(line_breaks=True)),
        rows,
    )


@pytest.mark.parametrize("header_lines", [0, 1, 3])
def test_csv_header_lines_are_skipped_in_every_file(spark, land, header_lines):
    header = ["id;name", "", "exported today"][:header_lines]
    input_dir = land(
        "input",
        {
            "a.csv": [*header, "1;x", '2;"y;z"'],
            "b.csv.gz": [*header, "3;"],
            "c.csv": header,
        },
    )
    df = read_csv(
        spark, input_dir, {"id": "int", "name": "string"}, CsvFormat(";", header_lines)
    )
    assert_rows_equal(df, [(1, "x"), (2, "y;z"), (3, None)])


@pytest.mark.parametrize("bytes_per_task", [500, 1 << 20])
def test_archives_are_read_in_single_or_multiple_splits(
    spark, tmp_path, bytes_per_task
):
    members = {f"songs/é {i}.json": f"first {i}\nsecond" for i in range(20)}
    with zipfile.ZipFile(
        tmp_path / "songs 1.zip", "w", zipfile.ZIP_DEFLATED
    ) as archive:
        archive.mkdir("songs")
        for name, content in (
            members | {"__MACOSX/songs/._fork.json": "x", "notes.txt": b"\xff"}
        ).items():
            archive.writestr(name, content)
    (tmp_path / "other.txt").write_text("no archive")
    expected = [
        (name, line)
        for name, content in members.items()
        for line in content.splitlines()
    ]
    assert_rows_equal(
        read_zipped_lines(spark, str(tmp_path), "*.json", bytes_per_task), expected
    )


def test_archive_reader_supports_custom_file_opener(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "songs.zip", "w") as archive:
        archive.writestr("a.json", "line")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./in", tmp_path.as_uri()
    )
    local_path = str(tmp_path / "songs.zip")
    lines_df = read_zipped_lines(
        spark, "viewfs://archives/in", open_file=lambda uri: open(local_path, "rb")
    )
    assert_rows_equal(lines_df, [("a.json", "line")])
