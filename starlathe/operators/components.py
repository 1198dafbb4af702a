"""Connected components by iterative graph contraction.

Minimum-label propagation needs as many iterations as the graph's diameter. Instead, each iteration here assigns random
priorities to the nodes, merges each node into the node with the lowest priority value reachable within its task, and
continues on the contracted graph. The graph shrinks by at least a constant factor, so iterations are few and get cheaper.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialize, materialized
from starlathe.operators.joins import join_skewed

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each distinct ``node`` with its ``component`` (the smallest connected node) and the component's ``size``.

    ``edges`` holds undirected ``(node, neighbor)`` pairs, and both endpoints must be in ``nodes``. Each task holds about
    ``max_edges_in_memory`` edges at a time, regardless of component size or node degree.
    """
    singletons = nodes.select("node", F.col("node").alias("leader"))
    members = materialize(
        _propagate_leaders(
            singletons, find_component_leaders(edges, max_edges_in_memory)
        )
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(members, components, ["leader"]).select(
        "node", "component", "size"
    )


def find_component_leaders(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` that has an edge to another node to the ``leader`` of its component.

    Both sides of every join are materialized, so Spark can split partitions skewed by a high-degree node or hot leader.
    """
    with ExitStack() as stack:
        leader_mappings = []
        remaining_edges = stack.enter_context(materialized(_deduplicate_edges(edges)))
        while edge_count := remaining_edges.count():
            coalesced_edges = remaining_edges.coalesce(
                math.ceil(edge_count / max_edges_in_memory)
            )
            leader_mappings.append(
                stack.enter_context(
                    materialized(
                        _choose_leaders(
                            coalesced_edges, len(leader_mappings), max_edges_in_memory
                        )
                    )
                )
            )
            remaining_edges = stack.enter_context(
                materialized(_contract_edges(remaining_edges, leader_mappings[-1]))
            )

        members = (
            leader_mappings.pop()
            if leader_mappings
            else remaining_edges.toDF("node", "leader")
        )
        while leader_mappings:
            members = _propagate_leaders(leader_mappings.pop(), members)
        return materialize(members)


def merge_trees(
    roots: np.ndarray, nodes: np.ndarray, neighbors: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest. On input and output, ``roots`` maps each node to the smallest in its tree."""
    while not np.array_equal(
        node_roots := roots[nodes], neighbor_roots := roots[neighbors]
    ):
        np.minimum.at(
            roots,
            np.maximum(node_roots, neighbor_roots),
            np.minimum(node_roots, neighbor_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "neighbor").alias("node"), F.greatest(
        "node", "neighbor"
    ).alias("neighbor")
    return edges.where(F.col("node") != F.col("neighbor")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int, max_edges_in_memory: int) -> DataFrame:
    """Assign each ``node`` in ``edges`` one ``leader`` from its component.

    Any subset of the edges yields valid leaders. Each node takes the best candidate across all tasks, which is at least
    as good as its best neighbor. Any partitioning therefore works, and a high-degree node's edges need not be co-located.
    """
    prioritized_edges = edges.withColumns(
        {
            f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("node", "neighbor")
        }
    )

    def find_partition_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, max_edges_in_memory):
            yield _find_local_leaders(chunk)

    node_type = dict(edges.dtypes)["node"]
    candidates = prioritized_edges.mapInArrow(
        find_partition_leaders, f"node {node_type}, leader {node_type}, priority bigint"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("priority", "leader"))["leader"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    node_leaders = leaders.toDF("node", "node_leader")
    neighbor_leaders = leaders.toDF("neighbor", "neighbor_leader")
    contracted = (
        edges.join(node_leaders, "node")
        .join(neighbor_leaders, "neighbor")
        .select("node_leader", "neighbor_leader")
    )
    return _deduplicate_edges(contracted.toDF("node", "neighbor"))


def _propagate_leaders(
    earlier_leaders: DataFrame, later_leaders: DataFrame
) -> DataFrame:
    """Replace each leader with the leader it was merged into in a later iteration, if any."""
    joined = earlier_leaders.join(
        later_leaders.toDF("leader", "later_leader"), "leader", "left"
    )
    return joined.select("node", F.coalesce("later_leader", "leader").alias("leader"))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            row_count += buffer[-1].num_rows
            if row_count >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_leaders(edges: pa.Table) -> pa.RecordBatch:
    """Map each endpoint to the node with the lowest priority value reachable through ``edges``."""
    endpoints = pa.concat_arrays(
        [*edges["node"].chunks, *edges["neighbor"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["node_priority"], edges["neighbor_priority"]]
    )

    # Relabel nodes by priority rank so that each component's leader has the smallest index.
    codes_by_rank = np.argsort(priority)
    nodes, neighbors = np.split(np.argsort(codes_by_rank)[codes], 2)
    roots = merge_trees(np.arange(len(priority)), nodes, neighbors)

    leaders = codes_by_rank[roots]
    columns = [
        endpoints.dictionary.take(codes_by_rank),
        endpoints.dictionary.take(leaders),
        pa.array(priority[leaders]),
    ]
    return pa.record_batch(columns, names=["node", "leader", "priority"])
