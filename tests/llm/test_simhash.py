import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starlathe.llm import queries
from starlathe.llm.frames import workspace
from starlathe.llm.recipe import read_corpus_table
from starlathe.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_groups,
)
from starlathe.session import sql_settings
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import connected_component_labels
from tests.llm.conftest import EDGE_CASE_ROWS, assert_extra_columns_preserved


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def within_hamming_radius(fingerprints: list[int], radius: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, np.newaxis] ^ values) <= radius


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    masks = covering_masks(radius)
    assert (
        len(masks) == 2 ** (radius + 1) - 1
        and min(mask.bit_count() for mask in masks) >= 32
    )
    for bits in combinations([1 << position for position in range(64)], radius):
        assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize("crowded_above", [2, 10_000])
def test_edges_yield_same_components_as_brute_force(spark, no_broadcast, crowded_above):
    rng = np.random.default_rng(3)
    fingerprints = rng.integers(0, 2**64, 8, np.uint64).tolist()
    for _ in range(700):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 6), replace=False)
        )
        fingerprints.append(fingerprints[rng.integers(len(fingerprints))] ^ flip_mask)
    fingerprints = sorted(set(fingerprints))
    node_ids = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    with workspace(spark, "test") as store:
        edges = build_fingerprint_edges(
            spark.createDataFrame(zip(node_ids), "node bigint"), 3, crowded_above, store
        ).collect()
    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    for node, neighbor in edges:
        adjacency[node_ids.index(node), node_ids.index(neighbor)] = True
    assert connected_component_labels(
        node_ids, adjacency | adjacency.T
    ) == connected_component_labels(node_ids, within_hamming_radius(fingerprints, 3))


def test_handles_edge_case_rows(awkward):
    groups = simhash_groups(awkward).collect()
    components = [1, 1, 1, 2, 2, 2, 1, 2, 5, 6, -7]
    expected = [
        (doc_id, plain_simhash(text), group)
        for (doc_id, text), group in zip(EDGE_CASE_ROWS, components)
    ]
    assert_rows_equal(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups],
        expected,
    )

    deduplicated_df = drop_near_duplicates(awkward)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -7,
        1,
        1,
        2,
        5,
        6,
    ]
    assert_extra_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(awkward.limit(0)).collect() == []


def test_deduplication_shuffles_text_once(spark, data_dir):
    deduplicated_df = drop_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        exchange_inputs = re.findall(
            r"\) Exchange\nInput .*", get_physical_plan(deduplicated_df)
        )
    assert (
        sum("_1#" in columns or "text#" in columns for columns in exchange_inputs) == 1
    )


def test_corpus_groups_match_brute_force(spark, data_dir):
    ids, texts = zip(
        *read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = list(map(plain_simhash, texts))
    components = connected_component_labels(ids, within_hamming_radius(fingerprints, 3))
    assert len(set(components)) < len(ids)
    assert_rows_equal(
        queries.near_duplicate_groups(spark, data_dir),
        zip(ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), components),
    )
