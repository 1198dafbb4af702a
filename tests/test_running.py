from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlathe.operators.keys import with_dense_key, with_sequence_key
from starlathe.operators.ordering import SortKey, descending
from starlathe.operators.running import running_sum_range, running_sum_rows, with_rank
from starlathe.session import sql_settings
from tests.comparison import assert_rows_equal, largest_task_share

GROUPS = st.sampled_from([None, "", "a", "it's ${odd} \\ 🎵"])
ROWS = st.lists(
    st.tuples(GROUPS, st.none() | st.integers(-3, 12), st.none() | st.integers(-2, 3)),
    max_size=150,
)


def nulls_first_key(value):
    return value is not None, value or 0


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(ROWS, st.booleans(), st.booleans())
@example([("a", 1, 1)] * 90, True, False)
@example([("ab"[n % 7 == 0], n * 37 % 61, n % 4 - 1) for n in range(400)], False, False)
@example(
    [("ab"[n % 7 == 0], n * 37 % 61 if n % 3 else None, n % 4 - 1) for n in range(400)],
    True,
    True,
)
def test_running_sum_range_matches_brute_force(
    spark, rows, is_descending, include_ties
):
    def is_in_frame(other, current):
        precedes = (
            nulls_first_key(other) > nulls_first_key(current)
            if is_descending
            else nulls_first_key(other) < nulls_first_key(current)
        )
        return precedes or (include_ties and other == current)

    expected = [
        (
            *row,
            sum(v or 0 for g, t, v in rows if g == row[0] and is_in_frame(t, row[1])),
        )
        for row in rows
    ]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    order_by = [SortKey("t", is_descending)]
    assert_rows_equal(
        running_sum_range(
            df, "total", F.col("v"), order_by, ["g"], include_ties=include_ties
        ),
        expected,
    )


def test_running_sum_rows_matches_native_window(spark):
    df = spark.range(3000).select(
        "id",
        F.least(F.col("id") % 9, F.lit(3)).alias("g"),
        (F.col("id") % 17 / 4).cast("decimal(6,2)").alias("v"),
    )
    window = (
        Window.partitionBy("g")
        .orderBy(F.desc("v"), "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = running_sum_rows(
        df, "total", F.col("v"), [descending("v"), "id"], ["g"]
    )
    assert_rows_equal(result_df, df.withColumn("total", F.sum("v").over(window)))
    assert isinstance(result_df.first().total, Decimal)


def test_rows_and_range_frames_differ_only_on_ties(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-0.0,), (0.0,)], "t double")
    assert_rows_equal(
        running_sum_rows(df, "n", F.lit(1), ["t"]).select("n"), [(1,), (2,), (3,), (4,)]
    )
    assert_rows_equal(
        running_sum_range(df, "n", F.lit(1), ["t"]).select("n"),
        [(3,), (3,), (3,), (4,)],
    )
    assert_rows_equal(with_rank(df, "n", ["t"]).select("n"), [(1,), (1,), (1,), (4,)])


@pytest.mark.parametrize("time", ["id", "0L"])
def test_skewed_group_is_distributed_across_tasks_even_when_all_rows_tie(
    spark, no_broadcast, time
):
    df = spark.range(4000).selectExpr(
        "id", "if(id < 0, 'other', 'shared') AS user", f"{time} AS t"
    )
    assert (
        largest_task_share(running_sum_range(df, "n", F.lit(1), ["t"], ["user"])) < 0.35
    )


def test_rank_with_many_shuffle_partitions(spark):
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        ranked_df = with_rank(
            spark.range(20_000).withColumn("t", F.col("id") % 5000), "rank", ["t"]
        )
        assert ranked_df.where(F.col("rank") != 4 * F.col("t") + 1).isEmpty()


def test_unsupported_sort_type_raises(spark):
    with pytest.raises(TypeError, match="Cannot cut ranges"):
        with_rank(spark.range(1).select(F.array("id").alias("t")), "n", ["t"])


def test_sequence_keys_are_independent_of_partitioning(spark):
    df = spark.range(500)
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        assert_rows_equal(
            with_sequence_key(partitioned_df, "key", [descending("id")], start=0),
            [(n, 499 - n) for n in range(500)],
        )


def test_dense_keys_are_contiguous_and_stable(spark):
    keyed_df = with_dense_key(
        spark.range(0, 1000, 1, 10).where("id BETWEEN 150 AND 320 OR id > 990"),
        "key",
        start=5,
    )
    assert sorted(row.key for row in keyed_df.collect()) == list(range(5, 185))
    assert_rows_equal(
        keyed_df.where("id > 990"), [row for row in keyed_df.collect() if row.id > 990]
    )
    assert with_dense_key(spark.range(0), "key").isEmpty()
