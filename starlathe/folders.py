"""Helpers for Hadoop-compatible file systems and for scratch space shared by all executors.

Scratch directories are created under ``spark.checkpoint.dir``, with a new random name for each use. A run only deletes
paths that it created.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from starlathe.session import is_local


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def count_parquet_rows(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    _, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_cls.fromPath(hadoop_path, spark._jsc.hadoopConfiguration())
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        return reader.getRecordCount()


class PathTracker:
    """Tracks the files and directories it creates, so that it only ever deletes its own paths."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make_folder(self, path: str) -> None:
        if exists(self._spark, path):
            raise FileExistsError(path)
        make_folder(self._spark, path)
        self._made.add(path)

    def make_marker(self, path: str) -> None:
        """Create an empty marker file. This is atomic, even on object stores."""
        write_text(self._spark, path, "")
        self._made.add(path)

    def remove(self, path: str) -> None:
        """Delete a path only if this tracker created it."""
        if path in self._made:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starlathe-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    scratch_dir = f"{get_shared_root(spark)}/starlathe-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a shared scratch directory that is deleted when the ``with`` block exits."""
    scratch_dir = create_scratch_dir(spark, label)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, so that it is computed only once.

    This truncates the lineage, tolerates executor loss, and gives downstream steps accurate size statistics and column
    pruning. The files are kept until ``scratch`` is deleted or, by default, until the application exits.
    """
    path = (
        f"{scratch or create_scratch_dir(rows.sparkSession, 'rows')}/{uuid.uuid4().hex}"
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession, "rows") as scratch:
        yield materialize(rows, scratch)
