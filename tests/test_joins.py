import pytest
from pyspark.sql import functions as F

from starlathe.operators.joins import (
    Dimension,
    join_skewed,
    join_dimensions,
    lookup_first,
)
from starlathe.operators.rows import row_salt
from starlathe.operators.sampling import get_max_row_count
from starlathe.session import sql_settings
from tests.comparison import assert_rows_equal, largest_task_share, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where 50% of rows have key 0 and 10% have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 101)
    return spark.range(2000).select("id", key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(80).select(
        F.col("id").alias("key"), (F.col("id") * 7).alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, names, no_broadcast, how):
    joined = join_skewed(facts, names, ["key"], how)
    assert "_left_salt" in get_physical_plan(joined)
    assert_rows_equal(joined, facts.join(names, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_handles_hot_keys_on_both_sides(spark, facts, no_broadcast, how):
    right = spark.createDataFrame(
        [(0, "a"), (0, "b"), *[(3, "c")] * 40, *[(None, "d")] * 20],
        "key long, name string",
    )
    assert_rows_equal(
        join_skewed(facts, right, ["key"], how, many_to_many=True),
        facts.join(right, "key", how),
    )


def test_hot_key_is_distributed_across_tasks(facts, names, no_broadcast):
    assert largest_task_share(facts.join(names, "key")) > 0.6
    assert largest_task_share(join_skewed(facts, names, ["key"])) < 0.3


@pytest.mark.parametrize(
    ("threshold", "method"),
    [
        ("1000", "BroadcastHashJoin"),
        ("100", "ShuffledHashJoin"),
        ("10", "SortMergeJoin"),
    ],
)
def test_right_side_size_determines_join_strategy(
    spark, facts, names, threshold, method
):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = join_skewed(facts, names, ["key"], "left")
        assert method in get_physical_plan(joined)
        assert ("salt" in get_physical_plan(joined)) == (method != "BroadcastHashJoin")
        assert_rows_equal(joined, facts.join(names, "key", "left"))


def test_broadcast_requires_small_row_count_and_file_size(
    spark, facts, names, tmp_path
):
    spark.range(30_000_000).select(F.lit(7).cast("bigint").alias("key")).write.parquet(
        f"{tmp_path}/many"
    )
    names.write.parquet(f"{tmp_path}/few")
    large_df, small_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("many", "few")
    )
    assert "Broadcast" not in get_physical_plan(
        join_skewed(facts, large_df, ["key"], "left")
    )
    assert "Broadcast" in get_physical_plan(
        join_skewed(facts, small_df, ["key"], "left")
    )
    assert (
        get_max_row_count(small_df.where("key > 9")),
        get_max_row_count(small_df.select(F.explode(F.array("key", "name")))),
    ) == (80, None)


def test_uniform_and_empty_inputs_skip_salting(facts, names, no_broadcast):
    assert "salt" not in get_physical_plan(
        join_skewed(facts.withColumn("key", F.col("id")), names, ["key"])
    )
    assert join_skewed(facts.limit(0), names, ["key"]).isEmpty()


def test_join_key_from_earlier_dimension_is_salted(spark, facts, names, no_broadcast):
    labels = spark.range(600).select(
        F.col("id").alias("name"), (-F.col("id")).alias("label")
    )
    joined = join_dimensions(
        facts, [Dimension(names, "key"), Dimension(labels, "name")]
    )
    assert_rows_equal(
        joined, facts.join(names, "key").join(labels, "name").select(*joined.columns)
    )
    assert largest_task_share(joined) < 0.3


def test_role_playing_dimension(spark):
    language = Dimension(
        spark.createDataFrame([(1, "English"), (2, "Polish")], "id int, name string"),
        "id",
    )
    films = spark.createDataFrame(
        [(1, 2), (1, None), (9, 1)], "spoken_id int, original_id int"
    )
    joined = join_dimensions(
        films,
        [language.in_role("spoken_"), language.in_role("original_", optional=True)],
    )
    assert_rows_equal(
        joined.select("spoken_name", "original_name"),
        [("English", "Polish"), ("English", None)],
    )


def test_lookup_first_does_not_drop_or_duplicate_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    candidates = spark.createDataFrame(
        [("a", 2, "y"), ("a", 1, None), (None, 0, "x")], "key string, n int, v string"
    )
    actual = lookup_first(df, candidates, ["key"], ["n"])
    assert_rows_equal(
        actual, [("a", 1, None), ("a", 1, None), ("b", None, None), (None, None, None)]
    )


def test_rejects_mismatched_key_types_and_unsupported_join_type(facts, names):
    with pytest.raises(TypeError, match="same type"):
        join_skewed(facts, names.withColumn("key", F.col("key").cast("int")), ["key"])
    with pytest.raises(ValueError, match="Join type"):
        join_skewed(facts, names, ["key"], "full")


def test_row_salt_does_not_depend_on_row_order(facts):
    reversed_facts = facts.sortWithinPartitions(F.desc("id"))
    assert_rows_equal(
        *(
            df.withColumn("salt", row_salt(df, F.lit(16)))
            for df in (facts, reversed_facts)
        )
    )
