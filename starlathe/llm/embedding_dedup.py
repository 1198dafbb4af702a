"""Deduplicate embeddings, using p-stable LSH to generate candidate pairs and exact cosine similarity to verify them.

Vectors are hashed to one bucket per table and compared with a single matrix product. A pair is counted only in the
first table where it collides, so tasks can emit each vector's degree and a spanning forest instead of every pair.

Three optimizations keep large duplicate groups cheap. Identical vectors are deduplicated up front. Vectors within half
the threshold angle of a dense centroid are all pairwise linked, so they form a clique that is counted rather than
compared. Hot buckets are split into bounded-size tiles for separate tasks, skipping tiles within the largest clique.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialize, materialized
from starlathe.llm.batches import rebatch_by_group
from starlathe.llm.frames import Materializer, bounded_sample, column, workspace
from starlathe.llm.graph import with_component_min
from starlathe.llm.projections import StableHash
from starlathe.operators.components import merge_trees
from starlathe.operators.rows import union_by_name

_CENTROID_SAMPLE_SIZE = 2048
_MIN_CLIQUE_IN_SAMPLE = 4
_NO_CLIQUE = -1
_TILE_KEY_COLUMNS = ("table", "bucket", "dimensions", "low", "high")


def cluster_embeddings(
    embeddings_df: DataFrame,
    *,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    block_rows: int = 1024,
    tables_per_pass: int = 4,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning the id, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's id.

    Rows are linked only if their cosine similarity, in double precision, is at least ``min_cosine``. A pair exactly at
    the threshold is found with probability ``recall``, and closer pairs with higher probability. A task compares two
    blocks of about ``block_rows`` vectors at a time, and ``tables_per_pass`` copies of the vectors are on disk at once.

    A vector that is null, empty or all zeros, or contains a null or non-finite value, has no links. Vectors of
    different dimensions are never linked. Duplicate rows count as separate vectors that are linked to each other and
    share the same ``kept`` value.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "The cosine must be above 0 and at most 1, and the recall between 0 and 1."
        )
    df = embeddings_df.select(
        column(id_col).alias("id"),
        _valid_vector_or_null(embeddings_df, vector_col).alias("vector"),
    )

    with workspace(embeddings_df.sparkSession, "embeddings") as checkpoint:
        by_vector = df.dropna(subset="vector").groupBy("vector")
        deduped_df = by_vector.agg(
            F.min("id").alias("first"), F.count("*").alias("copies")
        )
        with materialized(
            deduped_df.withColumn("node", F.monotonically_increasing_id())
        ) as nodes_df:
            points_df = checkpoint(
                nodes_df.withColumn(
                    "clique",
                    _assign_clique(
                        _find_dense_centroids(nodes_df, min_cosine), min_cosine
                    ),
                )
            )
        family = StableHash.tuned(points_df.count(), min_cosine, recall, seed)
        tables = range(family.tables)
        hot_buckets_df = checkpoint(
            _find_hot_buckets(
                _assign_lsh_buckets(points_df, family, tables), block_rows
            )
        )

        compare_tiles = partial(_compare_tiles, family=family, min_cosine=min_cosine)
        edge_dfs = [_build_clique_edges(points_df, checkpoint)]
        for start in tables[::tables_per_pass]:
            tiles_df = _assign_tiles(
                _assign_lsh_buckets(
                    points_df, family, tables[start : start + tables_per_pass]
                ),
                hot_buckets_df,
                block_rows,
            )
            sorted_df = tiles_df.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
                *_TILE_KEY_COLUMNS, "block", "node"
            )
            edge_dfs.append(
                checkpoint(
                    sorted_df.mapInArrow(
                        compare_tiles, "node bigint, neighbor bigint, links bigint"
                    )
                )
            )

        degrees_df = (
            union_by_name(edge_dfs).groupBy("node").agg(F.sum("links").alias("links"))
        )
        components_df = checkpoint(
            with_component_min(points_df, union_by_name(edge_dfs), checkpoint).join(
                degrees_df, "node", "left"
            )
        )
        component_id = F.coalesce("smallest", "id")
        result_df = df.join(components_df, "vector", "left").select(
            "id",
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
        return materialize(result_df).withColumnRenamed("id", id_col)


def _valid_vector_or_null(embeddings_df: DataFrame, vector_col: str) -> Column:
    """Return the vector if it is finite and nonzero, else null. Float arrays are not widened, saving half the space."""
    (_, dtype), *_ = embeddings_df.select(column(vector_col)).dtypes
    vector = column(vector_col).cast(
        dtype if dtype == "array<float>" else "array<double>"
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda value: value != 0), vector)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def _normalize_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, and yield each group's row indices and L2-normalized vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, _l2_normalize(_to_scaled_matrix(vectors.take(indices)))


def _find_dense_centroids(
    points_df: DataFrame, min_cosine: float
) -> dict[int, np.ndarray]:
    """Return the unit centroids of dense clusters in a bounded sample, keyed by vector dimension.

    The centroids only reduce the number of comparisons; they never cause a link to be missed.
    """
    vector = F.col("vector")
    sample_df = bounded_sample(points_df, _CENTROID_SAMPLE_SIZE, vector).select(
        vector, F.xxhash64(vector).alias("draw")
    )
    centroids = {}
    for _, unit_vectors in _normalize_by_dimension(
        sample_df.toArrow().sort_by("draw")["vector"].combine_chunks()
    ):
        is_similar = unit_vectors @ unit_vectors.T >= min_cosine
        unassigned = np.ones(len(unit_vectors), bool)
        means = []
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            if (
                np.count_nonzero(members := is_similar[row] & unassigned)
                >= _MIN_CLIQUE_IN_SAMPLE
            ):
                means.append(_l2_normalize(unit_vectors[members].mean(axis=0)))
                unassigned &= ~members
        if means:
            centroids[unit_vectors.shape[1]] = np.array(means)
    return centroids


def _assign_clique(centroids: Mapping[int, np.ndarray], min_cosine: float) -> Column:
    """Return the nearest centroid's clique id if it is within half the threshold angle, else ``_NO_CLIQUE``."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    @F.arrow_udf("bigint")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        clique_ids = np.full(len(vectors), _NO_CLIQUE)
        for indices, unit_vectors in _normalize_by_dimension(vectors):
            if (dim := unit_vectors.shape[1]) in centroids:
                cosines = unit_vectors @ centroids[dim].T
                in_clique = cosines.max(axis=1) >= half_angle_cosine
                clique_ids[indices[in_clique]] = (
                    dim * _CENTROID_SAMPLE_SIZE + cosines.argmax(axis=1)[in_clique]
                )
        return pa.array(clique_ids)

    return find_nearest_centroid("vector")


def _build_clique_edges(points_df: DataFrame, checkpoint: Materializer) -> DataFrame:
    members_df = points_df.where(F.col("clique") != _NO_CLIQUE)
    cliques_df = checkpoint(
        members_df.groupBy("clique").agg(
            F.min("node").alias("neighbor"), F.sum("copies").alias("size")
        )
    )
    return members_df.join(cliques_df, "clique").select(
        "node", "neighbor", (F.col("size") - F.col("copies")).alias("links")
    )


def _assign_lsh_buckets(
    points_df: DataFrame, family: StableHash, tables: range
) -> DataFrame:
    """Explode each point into one row per hash ``table`` in ``tables``, with its ``bucket`` in that table."""

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), len(tables)), np.int64)
        for indices, unit_vectors in _normalize_by_dimension(vectors):
            keys[indices] = family.buckets(unit_vectors, tables).T
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, len(tables)), keys.ravel()
        )

    bucketed_df = points_df.select(
        "*", F.posexplode(hash_vectors("vector")).alias("table", "bucket")
    )
    return bucketed_df.withColumn("table", F.col("table") + tables.start)


def _find_hot_buckets(bucketed_df: DataFrame, block_rows: int) -> DataFrame:
    """Return buckets that exceed one block or hold a large clique, with their ``size`` and largest clique ``core``."""
    clique_size = F.when(F.col("clique") != _NO_CLIQUE, F.col("count"))
    sizes_df = (
        bucketed_df.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.coalesce(F.max(clique_size), F.lit(0)).alias("core_size"),
            F.max_by("clique", clique_size).alias("core"),
        )
    )
    return sizes_df.where(
        (F.col("size") > block_rows) | (F.col("core_size") > math.isqrt(block_rows))
    )


def _assign_tiles(
    bucketed_df: DataFrame, hot_buckets_df: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate each vector to every tile that needs it. Tile (``low``, ``high``) compares two blocks of a bucket.

    Most buckets have one block and one tile. In a hot bucket, members of the largest clique (the core) get separate
    blocks, numbered last, which are paired with all non-core blocks but not with each other. Core and non-core blocks
    are similar in size, so tiles are roughly square.
    """
    non_core_size = F.col("size") - F.col("core_size")
    core_block_rows = F.least(
        F.greatest(non_core_size, F.lit(block_rows / 8)), F.lit(block_rows)
    )
    non_core_blocks = F.coalesce(F.ceil(non_core_size / block_rows), F.lit(1))
    core_blocks = F.coalesce(F.ceil(F.col("core_size") / core_block_rows), F.lit(0))
    in_core = F.col("clique").eqNullSafe(F.col("core"))
    salt = F.xxhash64("node")
    block = F.when(in_core, non_core_blocks + F.pmod(salt, core_blocks)).otherwise(
        F.pmod(salt, non_core_blocks)
    )
    num_tiles = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    blocks_df = bucketed_df.join(hot_buckets_df, "bucket", "left").withColumn(
        "block", block
    )
    paired_df = blocks_df.withColumn(
        "partner", F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1)))
    )
    return paired_df.select(
        F.size("vector").alias("dimensions"),
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        *("table", "bucket", "block", "node", "copies", "clique", "vector"),
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], family: StableHash, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` with new links in these tiles, its newly linked row count and one connected ``neighbor``."""
    for rows, bounds in rebatch_by_group(batches, _TILE_KEY_COLUMNS):
        vectors = rows["vector"].combine_chunks()
        table, low, high, block, copies, clique_ids = (
            rows[name].to_numpy()
            for name in ("table", "low", "high", "block", "copies", "clique")
        )
        nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        for start, end in pairwise(bounds.tolist()):
            if end - start < 2:
                continue
            matrix = _to_scaled_matrix(vectors[start:end])
            split_index = (
                None
                if low[start] == high[start]
                else np.searchsorted(block[start:end], high[start])
            )
            pairs = _find_similar_pairs(
                matrix, split_index, clique_ids[start:end], min_cosine
            )
            for earlier_table in range(table[start]):
                if not pairs.size:
                    break
                (buckets,) = family.buckets(_l2_normalize(matrix), [earlier_table])
                pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
            if pairs.size:
                np.add.at(
                    degrees, node_indices[start + pairs], copies[start + pairs[::-1]]
                )
                roots = merge_trees(roots, *node_indices[start + pairs])
        linked = np.flatnonzero(degrees)
        yield pa.record_batch(
            [nodes[linked], nodes[roots[linked]], degrees[linked]],
            names=["node", "neighbor", "links"],
        )


def _find_similar_pairs(
    matrix: np.ndarray,
    split_index: int | None,
    clique_ids: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return the index pairs of a tile's rows that meet the cosine threshold and are not in the same clique.

    Compares the blocks on either side of ``split_index``, or a single block with itself if that is None.
    """
    left_block = slice(split_index)
    right_block = slice(split_index, None)
    sq_norms = np.einsum("ij,ij->i", matrix, matrix)
    is_similar = (
        matrix[left_block]
        @ matrix[right_block].T
        / np.sqrt(np.outer(sq_norms[left_block], sq_norms[right_block]))
        >= min_cosine
    )
    left, right = np.nonzero(is_similar)
    right = right + (split_index or 0)
    mask = (left < right) & (
        (clique_ids[left] != clique_ids[right]) | (clique_ids[left] == _NO_CLIQUE)
    )
    return np.array([left[mask], right[mask]])
