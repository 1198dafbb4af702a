"""Fixtures shared by all tests."""

import gzip
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starlathe.schemas import to_ddl
from starlathe.session import build_session, sql_settings
from starlathe.sinks.warehouse import Warehouse
from starlathe.sources.datasets import SOURCE_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "4",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a half-hour offset and daylight saving.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    """Return the directory of small source tables, preferring the variant with injected nulls and duplicates."""
    edge_case_dir = data_root / "odd"
    return str(edge_case_dir if edge_case_dir.is_dir() else data_root / "sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing, so that queries are planned as for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with sql_settings(spark, settings):
        yield


@pytest.fixture
def land(tmp_path: Path) -> Callable[[str, Mapping[str, Sequence[str]]], str]:
    """Provide a helper that writes lines to files in a named directory, gzipping ``.gz`` files, and returns its path."""

    def write_files(directory: str, files: Mapping[str, Sequence[str]]) -> str:
        (tmp_path / directory).mkdir(parents=True, exist_ok=True)
        for name, lines in files.items():
            path = tmp_path / directory / name
            path.parent.mkdir(parents=True, exist_ok=True)
            content = "".join(f"{line}\n" for line in lines).encode()
            path.write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        return str(tmp_path / directory)

    return write_files


@pytest.fixture
def source_tables(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Provide a helper that writes rows (dicts of non-null values) as source tables and returns their directory."""

    def write_tables(**tables: Sequence[Mapping[str, object]]) -> str:
        for name, rows in tables.items():
            df = spark.createDataFrame(rows, to_ddl(SOURCE_TABLES[name]))
            df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables
