import math

import numpy as np
import pytest

from starlathe.llm import queries
from starlathe.llm.embedding_dedup import cluster_embeddings
from starlathe.llm.projections import StableHash
from starlathe.llm.recipe import read_corpus_table
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import connected_component_labels

SCHEMA = "vec_id bigint, embedding array<float>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("vectors", [100, 10**6])
def test_lsh_has_high_recall_at_threshold_and_few_random_collisions(vectors):
    rng = np.random.default_rng(0)
    anchors, unrelated = (
        normalize_vectors(rng.standard_normal((3000, 64))) for _ in range(2)
    )
    orthogonal = normalize_vectors(
        unrelated - (unrelated * anchors).sum(axis=1, keepdims=True) * anchors
    )
    hash_family = StableHash.tuned(vectors, 0.9, recall=0.99)
    anchor_buckets, similar_buckets, unrelated_buckets = (
        hash_family.buckets(matrix, range(hash_family.tables))
        for matrix in (anchors, 0.9 * anchors + math.sqrt(0.19) * orthogonal, unrelated)
    )
    assert (anchor_buckets == similar_buckets).any(axis=0).mean() > 0.98
    assert (anchor_buckets == unrelated_buckets).mean() < min(0.02, 600 / vectors)


def test_tight_and_loose_clusters_match_brute_force(spark, no_broadcast):
    """A third of the rows are exact or near duplicates of one vector, and small blocks force most buckets into tiles."""
    rng = np.random.default_rng(1)
    cluster_specs = [
        (120, 0.0),
        (120, 0.05),
        (150, 0.33),
        (60, 0.22),
        *[(3, 0.3)] * 40,
        *[(1, 0.0)] * 150,
    ]
    clusters = [
        rng.standard_normal(24) + noise * rng.standard_normal((size, 24))
        for size, noise in cluster_specs
    ]
    clusters[1] += clusters[0] - clusters[1].mean(axis=0)
    vectors = np.concatenate(clusters).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()

    adjacency = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
        >= 0.9
    )
    components = connected_component_labels(ids, adjacency)
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        components,
        np.equal(ids, components).tolist(),
    )
    embeddings_df = spark.createDataFrame(list(zip(ids, vectors.tolist())), SCHEMA)
    assert_rows_equal(
        cluster_embeddings(embeddings_df, recall=0.99999, block_rows=16), expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *((10 + i, vector) for i, vector in enumerate(invalid_vectors * 2)),
        *[(1, [3.0, 1.0, 0.0])] * 2,
        (2, [3.0, 0.0, 1.0]),
        (3, [3.0, 1.0]),
        (None, [3e300, 1e300]),
        (4, [-3e-300, -1e-300]),
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "'x' AS vector", "'x' AS id", "'x' AS node", "'x' AS kept"
    )
    expected_clustered = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 1, 3, True),
        (None, 1, 3, False),
    ]
    assert_rows_equal(
        cluster_embeddings(embeddings_df),
        expected_clustered
        + [
            (singleton_id, 0, singleton_id, True)
            for singleton_id in (4, *range(10, 22))
        ],
    )
    assert cluster_embeddings(embeddings_df.limit(0)).collect() == []


def test_embedding_groups_query_matches_brute_force(spark, data_dir):
    ids, vectors = zip(
        *read_corpus_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    dimension = max(len(vector or []) for vector in vectors)
    matrix = normalize_vectors(
        np.array([vector or [math.nan] * dimension for vector in vectors], float)
    )
    adjacency = matrix @ matrix.T >= 0.9
    expected = zip(
        ids,
        np.maximum(adjacency.sum(axis=1) - 1, 0).tolist(),
        connected_component_labels(ids, adjacency),
    )
    assert_rows_equal(queries.embedding_groups(spark, data_dir).drop("kept"), expected)
