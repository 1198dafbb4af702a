from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from starlathe import folders
from starlathe.operators.quality import EmptyTableError
from starlathe.sinks.lake import write_parquet
from starlathe.sinks.table import Table
from starlathe.sinks.warehouse import Warehouse
from tests.comparison import assert_rows_equal, get_physical_plan

COLUMNS = {"id": "bigint", "name": "string"}
PLAIN_TABLE = Table("plain", COLUMNS, key=["id"])
BUCKETED_TABLE = Table(
    "bucketed", COLUMNS, key=["id"], bucket_by=["id"], required=["name"]
)
PARTITIONED_TABLE = Table("by_id", COLUMNS, partition_by=["id"])


@pytest.fixture
def rows_of(spark):
    return lambda *rows: spark.createDataFrame(rows, "id int, name string")


def read_catalog_table(warehouse, table_name):
    return warehouse.spark.table(f"{warehouse.name}.{table_name}")


@pytest.mark.parametrize("table", [PLAIN_TABLE, BUCKETED_TABLE, PARTITIONED_TABLE])
def test_failed_replace_preserves_existing_table(warehouse, rows_of, table):
    warehouse.replace(table, rows_of((1, "old")))
    failing_df = rows_of((2, "new"), (3, None)).withColumn(
        "name", F.coalesce("name", F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(table, failing_df)
    with pytest.raises(EmptyTableError):
        warehouse.replace_checked(table, rows_of())
    assert_rows_equal(warehouse.read(table), [(1, "old")])
    assert_rows_equal(
        read_catalog_table(warehouse, table.name).select(*COLUMNS), [(1, "old")]
    )

    warehouse.replace(table, warehouse.read(table).withColumn("name", F.upper("name")))
    assert_rows_equal(
        read_catalog_table(warehouse, table.name).select(*COLUMNS), [(1, "OLD")]
    )


def test_superseded_versions_are_listed_and_retained(warehouse, rows_of):
    original_df = warehouse.replace(PLAIN_TABLE, rows_of((1, "old")))
    warehouse.truncate(PLAIN_TABLE)
    (superseded_dir,) = warehouse.superseded_folders(PLAIN_TABLE)
    assert warehouse.read(PLAIN_TABLE).isEmpty()
    assert_rows_equal(original_df, warehouse.spark.read.parquet(superseded_dir))


def test_tables_are_recovered_from_storage_after_catalog_drop(
    spark, warehouse, rows_of
):
    rows = [(row_id, "x") for row_id in range(50)]
    warehouse.replace(BUCKETED_TABLE, rows_of(*rows))
    warehouse.drop()

    reopened = Warehouse(spark, warehouse.name, warehouse.root, buckets=3)
    reopened.create(BUCKETED_TABLE)
    assert_rows_equal(read_catalog_table(reopened, "bucketed"), rows)
    assert_rows_equal(reopened.lookup(BUCKETED_TABLE, id=7), [(7, "x")])
    reopened.upsert(BUCKETED_TABLE, rows_of((7, "changed"), (99, "new")))
    assert_rows_equal(
        reopened.lookup(BUCKETED_TABLE, id=7).union(
            reopened.lookup(BUCKETED_TABLE, id=99)
        ),
        [(7, "changed"), (99, "new")],
    )


def test_pending_changes_are_visible_in_sql_and_compacted(
    warehouse, rows_of, monkeypatch
):
    monkeypatch.setattr("starlathe.sinks.warehouse.MAX_PENDING_CHANGES", 3)
    warehouse.upsert(PLAIN_TABLE, rows_of((1, "a"), (2, "b"), (3, "c")))
    warehouse.upsert(
        PLAIN_TABLE, rows_of((1, "first"), (4, "new")), deleted=rows_of((2, None))
    )
    warehouse.upsert(PLAIN_TABLE, rows_of((1, None)))
    with pytest.raises(Exception, match="lost"):
        warehouse.upsert(
            PLAIN_TABLE,
            rows_of((3, None)).withColumn(
                "name", F.coalesce("name", F.raise_error("lost"))
            ),
        )
    merged_rows = [(1, None), (3, "c"), (4, "new")]
    assert_rows_equal(read_catalog_table(warehouse, "plain"), merged_rows)
    assert_rows_equal(
        Warehouse.open(warehouse.spark, warehouse.root).lookup(PLAIN_TABLE, id=4),
        [(4, "new")],
    )

    warehouse.upsert(PLAIN_TABLE, rows_of((2, "back")))
    assert_rows_equal(
        read_catalog_table(warehouse, "plain"), [*merged_rows, (2, "back")]
    )
    assert "Join" not in get_physical_plan(read_catalog_table(warehouse, "plain"))


def test_writer_expires_only_its_own_superseded_versions(spark, warehouse, rows_of):
    other_run_df = warehouse.replace(PLAIN_TABLE, rows_of((0, "other")))
    writer = Warehouse(spark, warehouse.name, warehouse.root, expire=True)
    *_, previous_df, current_df = (
        writer.replace(PLAIN_TABLE, rows_of((row_id, "own"))) for row_id in range(1, 5)
    )
    assert [df.first().id for df in (other_run_df, previous_df, current_df)] == [
        0,
        3,
        4,
    ]
    assert len(writer.superseded_folders(PLAIN_TABLE)) == 2
    assert len(folders.list_names(spark, f"{writer.root}/plain/_published")) == 3


def test_reopened_warehouse_sql_allows_queries_and_rejects_writes(
    spark, warehouse, rows_of, tmp_path
):
    warehouse.replace_all(
        {
            BUCKETED_TABLE: rows_of((1, "{a}"), (2, None), (3, "b")),
            PARTITIONED_TABLE: rows_of((1, "x"), (3, "y")),
        }
    )
    warehouse.drop()
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*") if file.is_file()
    }

    reopened = Warehouse.open(spark.newSession(), warehouse.root)
    query = "WITH own AS (SELECT * FROM Bucketed WHERE name <> '{x}') SELECT id, own.name FROM own JOIN by_id USING(id)"
    assert reopened.sql(f"{query} ORDER BY id DESC;").collect() == [
        (3, "b"),
        (1, "{a}"),
    ]
    assert_rows_equal(
        reopened.sql("SELECT reject_reason FROM bucketed_rejects -- why"),
        [("missing:name",)],
    )
    with pytest.raises(ParseException):
        reopened.sql("INSERT INTO bucketed VALUES (9, 'z')")
    assert original_mtimes == {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*") if file.is_file()
    }


def test_lookup_reads_only_one_bucket(spark, warehouse):
    stored_df = warehouse.replace(
        BUCKETED_TABLE, spark.range(200).withColumn("name", F.lit("x"))
    )
    (bucket_file,) = stored_df.where("id = 7").select(F.input_file_name()).first()
    for file in set(stored_df.inputFiles()) - {bucket_file}:
        Path(urlsplit(file).path).write_text(
            "made-up damage that fails any reader of this file"
        )
    assert_rows_equal(warehouse.lookup(BUCKETED_TABLE, id=7), [(7, "x")])
    with pytest.raises(ValueError, match="needs a value for id"):
        warehouse.lookup(BUCKETED_TABLE, name="x")


def test_rows_missing_required_values_are_written_to_rejects(warehouse, rows_of):
    assert_rows_equal(
        warehouse.replace(BUCKETED_TABLE, rows_of((1, ""), (2, None))), [(1, "")]
    )
    expected = [("missing:name", None, '{"id":2}')]
    assert_rows_equal(warehouse.rejects(BUCKETED_TABLE), expected)
    assert_rows_equal(read_catalog_table(warehouse, "bucketed_rejects"), expected)


def test_in_place_writes_are_visible_in_sql(warehouse, rows_of):
    warehouse.create(PLAIN_TABLE, PARTITIONED_TABLE)
    for name in ("a", "b"):
        assert (
            read_catalog_table(warehouse, "plain")
            .where(F.col("name") == name)
            .isEmpty()
        )
        warehouse.append(PLAIN_TABLE, rows_of((1, name)))
    assert_rows_equal(read_catalog_table(warehouse, "plain"), [(1, "a"), (1, "b")])

    warehouse.replace_partitions(
        PARTITIONED_TABLE, rows_of((1, "a"), (2, "b"), (3, "c"))
    )
    assert read_catalog_table(warehouse, "by_id").count() == 3
    warehouse.replace_partitions(PARTITIONED_TABLE, rows_of((2, "new")))
    warehouse.truncate_partition(PARTITIONED_TABLE, id=3)
    assert_rows_equal(
        read_catalog_table(warehouse, "by_id").select(*COLUMNS), [(1, "a"), (2, "new")]
    )


def test_reset_empties_tables(warehouse, rows_of):
    warehouse.replace_all(
        {PLAIN_TABLE: rows_of((1, "a")), PARTITIONED_TABLE: rows_of((1, "a"))}
    )
    warehouse.reset([PLAIN_TABLE])
    assert read_catalog_table(warehouse, "plain").isEmpty()
    assert not warehouse.spark.catalog.tableExists(f"{warehouse.name}.by_id")


def test_invalid_operations_raise_errors(spark, warehouse, rows_of, tmp_path):
    with pytest.raises(ValueError, match="is not the warehouse"):
        Warehouse(spark, "default", str(tmp_path))
    with pytest.raises(LookupError, match="has not been created"):
        warehouse.read(PLAIN_TABLE)
    with pytest.raises(ValueError, match="no partitions"):
        warehouse.replace_partitions(PLAIN_TABLE, rows_of())
    with pytest.raises(ValueError, match="bucketed"):
        warehouse.append(BUCKETED_TABLE, rows_of())


def test_write_parquet_overwrites_all_partitions_and_supports_pruning(
    rows_of, tmp_path
):
    output_dir = str(tmp_path / "lake")
    write_parquet(rows_of((5, "gone")), output_dir, ["id"])
    stored_df = write_parquet(
        rows_of((0, "a"), (None, "b"), (0, "a")), output_dir, ["id"], ["name"]
    )
    assert_rows_equal(stored_df, [(0, "a"), (0, "a"), (None, "b")])
    assert "PartitionFilters: [isnotnull(id" in get_physical_plan(
        stored_df.where("id = 0")
    )


def test_unowned_data_is_never_overwritten_or_dropped(warehouse, rows_of, land):
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_parquet(rows_of(), land("precious", {"notes.txt": ["keep"]}))
    rows_of((1, "a")).write.saveAsTable(f"{warehouse.name}.analysis")
    with pytest.raises(ValueError, match="analysis"):
        warehouse.reset([PLAIN_TABLE])
    assert_rows_equal(read_catalog_table(warehouse, "analysis"), [(1, "a")])


def test_temporary_folder_is_created_under_shared_root_and_cleaned_up(spark):
    with folders.temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.startswith(folders.get_shared_root(spark)) and folders.exists(
            spark, temp_dir
        )
    assert not folders.exists(spark, temp_dir) and folders.exists(
        spark, folders.get_shared_root(spark)
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///scratch"
    assert folders.get_shared_root(cluster_session) == "hdfs:///scratch"
