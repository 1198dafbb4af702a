"""Fixtures for the corpus operators. All texts are synthetic test data."""

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that could collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "_0 doc id result line key node place numbers repeat rate copies KEPT toxicity pii_spans a.b".split()

EDGE_CASE_ROWS = [
    (1, "a plain document with quite enough words to pass for an ordinary one"),
    (1, "a plain document with quite enough words to pass for an ordinary one"),
    (1, "the same id, but another text"),
    (2, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r"),
    (None, "a plain document with quite enough words to pass for an ordinary one"),
    (None, None),
    (5, "Ünïcödé 𝒳 \x00 İı ß no break\x1c 🙂"),
    (6, " ".join(f"w{i * i % 7919}" for i in range(60_000))),
    (-7, "x" * 200_000),
]


@pytest.fixture
def documents(spark: SparkSession) -> Callable[[Sequence[str | None]], DataFrame]:
    """Provide a helper that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )


@pytest.fixture
def awkward(spark: SparkSession) -> DataFrame:
    """Return edge-case documents: nulls, duplicate rows and IDs, empty and very long texts, and conflicting columns."""
    df = spark.createDataFrame(EDGE_CASE_ROWS, "doc_id bigint, text string")
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, *replaced_columns: str
) -> None:
    """Assert that the extra columns of ``awkward`` are unchanged, except for those replaced by an output column."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    extra_columns_df = result_df.select(
        *(
            f"`{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name.lower() not in replaced_columns
        )
    )
    assert {value for row in extra_columns_df.collect() for value in row} == {"mine"}
