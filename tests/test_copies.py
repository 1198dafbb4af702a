"""Tests that deduplication is exact and keeps tasks small regardless of data skew."""

import pytest
from pyspark.sql import functions as F

from starlathe.operators import copies
from tests.comparison import assert_rows_equal, largest_task_share


@pytest.fixture
def task_shares(monkeypatch):
    """Record the largest task's share of rows in each shuffle, with MAX_ROWS_PER_TASK set to 100."""
    shares, original_in_ranges = [], copies._in_ranges

    def record_task_share(*args):
        partitioned = original_in_ranges(*args)
        shares.append(largest_task_share(partitioned))
        return partitioned

    monkeypatch.setattr(copies, "MAX_ROWS_PER_TASK", 100)
    monkeypatch.setattr(copies, "_in_ranges", record_task_share)
    return shares


@pytest.fixture
def flooded(spark):
    """Return skewed data with a null user: each number below 1,000 twice, plus 2,000 all-null rows."""
    number = F.when(F.col("id") < 2000, F.col("id") % 1000)
    return spark.range(4000).select(
        F.lit(None).cast("string").alias("user"), number.alias("number")
    )


def test_get_new_rows_removes_duplicates_without_task_skew(flooded, task_shares):
    new_rows = copies.get_new_rows(
        flooded, flooded.where("number < 10"), ["user", "number"]
    )
    assert_rows_equal(new_rows, [(None, number) for number in (None, *range(10, 1000))])
    assert max(task_shares) < 0.1


def test_deduplicate_rows_removes_duplicates_without_task_skew(flooded, task_shares):
    assert_rows_equal(
        copies.deduplicate_rows(flooded, near=["user"]),
        [(None, number) for number in (None, *range(1000))],
    )
    assert max(task_shares) < 0.1


def test_deduplicate_rows_compares_values_not_hashes(spark, monkeypatch):
    """Hashing skips nulls, so the first two rows have a hash collision."""
    monkeypatch.setattr(copies, "MAX_ROWS_PER_TASK", 1)
    expected = [("a", None, 1.0), (None, "a", 1.0), ("a", "", 1.0), ("A", "", 0.0)]
    df = spark.createDataFrame(
        [*expected, ("A", "", -0.0)], "song string, artist string, length double"
    )
    assert_rows_equal(copies.deduplicate_rows(df, near=[]), expected)
