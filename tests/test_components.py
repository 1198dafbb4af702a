import random
from collections import Counter

import pytest

from starlathe.operators.components import connected_components
from starlathe.plans.reviews import queries, reports
from starlathe.sources.datasets import read_table
from tests.comparison import assert_rows_equal


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    sizes = Counter(labels.values())
    return [(node, component, sizes[component]) for node, component in labels.items()]


@pytest.mark.parametrize("links_in_memory", [40, 1_000_000])
def test_chain_star_and_random_graphs_across_many_tasks(
    spark, no_broadcast, links_in_memory
):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 520)
    chain_nodes = nodes[:200]
    star_nodes = nodes[200:400]
    random_nodes = nodes[400:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((star_nodes[0], node) for node in star_nodes),
    ]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(70)]
    actual = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        spark.createDataFrame(edges, "node int, neighbor int"),
        links_in_memory,
    )
    assert_rows_equal(actual, brute_force_components(nodes, edges))


def test_product_groups_handle_nulls_duplicates_and_self_loops(spark):
    rows = [
        ("b", ["é", None, "b"]),
        ("b", ["é"]),
        ("lone", None),
        ("", []),
        (None, ["b", "unseen"]),
        ("Z", ["é"]),
    ]
    reviews = spark.createDataFrame(
        rows, "product_id string, similar_product_ids array<string>"
    )
    expected = [
        ("b", "Z", 3),
        ("é", "Z", 3),
        ("Z", "Z", 3),
        ("lone", "lone", 1),
        ("", "", 1),
    ]
    assert_rows_equal(reports.group_similar_products(reviews), expected)
    assert_rows_equal(
        reports.group_similar_products(reviews.where("product_id = 'lone'")),
        [("lone", "lone", 1)],
    )


def test_product_groups_match_brute_force(spark, data_dir):
    reviews = (
        read_table(spark, data_dir, "product_reviews")
        .dropna(subset="product_id")
        .collect()
    )
    edges = [
        (row.product_id, similar_id)
        for row in reviews
        for similar_id in row.similar_product_ids or []
        if similar_id is not None
    ]
    nodes = {row.product_id for row in reviews} | {
        similar_id for _, similar_id in edges
    }
    assert_rows_equal(
        queries.similar_product_groups(spark, data_dir),
        brute_force_components(nodes, edges),
    )
