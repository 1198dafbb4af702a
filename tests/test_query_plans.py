"""Test the physical plan properties that queries need to scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starlathe.plans import discover_queries
from starlathe.session import sql_settings
from tests.comparison import get_physical_plan


@pytest.fixture
def plan(spark, data_dir):
    return lambda name: get_physical_plan(discover_queries()[name](spark, data_dir))


def count_operators(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "review_search",
            [
                "EqualTo(customer_id",
                "StringContains(product_title",
                "LessThanOrEqual(review_date",
            ],
        ),
        ("ssb_one_dim", ["LessThan(l_quantity", "GreaterThanOrEqual(o_orderdate"]),
        ("olap_dice", ["In(rating", "In(city"]),
        ("user_activity", ["EqualTo(user_id"]),
        (
            "plays_by_hour",
            ["EqualTo(page", "ReadSchema: struct<ts:bigint,page:string>"],
        ),
        ("dim_time_refresh", ["EqualTo(page"]),
        ("dim_users_refresh", ["EqualTo(page"]),
        ("top_hosts", ["EqualTo(feed", "ReadSchema: struct<feed:string,line:string>"]),
    ],
)
def test_filters_and_projections_are_pushed_down(plan, name, pushed):
    plan_text = plan(name)
    assert [fragment for fragment in pushed if fragment not in plan_text] == []


def test_salting_preserves_column_pruning(plan, no_broadcast):
    plan_text = plan("revenue_by_country")
    assert (
        "_left_salt" in plan_text
        and "email" not in plan_text
        and "payment_date" not in plan_text
    )


def test_log_parsing_evaluates_regex_once_without_python_udfs(plan):
    plan_text = plan("largest_responses")
    assert (
        plan_text.count("regexp_replace(") == 1
        and "Python" not in plan_text
        and "TakeOrderedAndProject" in plan_text
    )


def test_running_sum_scans_and_shuffles_once(plan):
    plan_text = plan("user_downgrade_phases")
    assert (
        count_operators(plan_text, "Scan"),
        count_operators(plan_text, "Exchange"),
    ) == (1, 1)


@pytest.mark.parametrize(
    "name", ["payment_sequence_keys", "user_activity", "distinct_pages_and_users"]
)
def test_global_ordering_avoids_single_partition(plan, name):
    assert "SinglePartition" not in plan(name)


def test_top_songs_applies_partial_window_limit_before_shuffle(plan):
    assert "Partial" in plan("top_songs_by_month").partition(") WindowGroupLimit")[2]


def test_all_rules_run_in_one_arrow_eval_operator(plan):
    assert count_operators(plan("custom_event_columns"), "ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("name", "sampled_inputs"),
    [
        ("olap_base", 3),
        ("olap_slice", 3),
        ("olap_dice", 3),
        ("revenue_cube", 2),
        ("ssb_one_dim", 1),
        ("ssb_two_dim", 2),
        ("ssb_drill", 4),
        ("big_spenders", 4),
        ("dim_time_refresh", 0),
    ],
)
def test_planning_a_large_report_writes_nothing_and_samples_each_input_once(
    spark, plan, no_broadcast, monkeypatch, name, sampled_inputs
):
    monkeypatch.delattr(DataFrameWriter, "parquet")
    spark.sparkContext.setJobGroup(f"planning {name}", "")
    try:
        plan(name)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"planning {name}"))
        <= sampled_inputs
    )


def test_dimension_filter_prunes_parent_rows_before_fact_shuffle(spark, data_dir):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_tree = (
            discover_queries()["olap_slice"](spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    nodes = [
        (re.match(r"[ :+-]*", line).end(), line) for line in plan_tree.splitlines()
    ]
    (scan_index,) = (
        i
        for i, (_, line) in enumerate(nodes)
        if "FileScan" in line and "rating" in line
    )
    depths = [depth for depth, _ in nodes]
    ancestors = [
        line
        for i, (depth, line) in enumerate(nodes[:scan_index])
        if depth < min(depths[i + 1 : scan_index + 1])
    ]
    assert any("Exchange hashpartitioning(rental_id" in line for line in ancestors)
