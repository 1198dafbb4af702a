"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

Each hash table buckets fingerprints by the bits selected by one mask. For any ``max_distance`` bits in which two
fingerprints differ, at least one mask excludes all of them, so no pair within the radius is missed. See Charikar,
"Similarity estimation techniques from rounding algorithms" (STOC 2002), and Pagh, "Locality-sensitive hashing without
false negatives" (SODA 2016).

Fingerprints are deduplicated first, so exact copies add no search cost. Oversized buckets are split by a second round
of covering masks on the unused bits, which bounds bucket size. Tasks emit a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, cycle, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starlathe.folders import materialize
from starlathe.llm.batches import map_texts, rebatch_by_group
from starlathe.llm.frames import (
    Materializer,
    restore_columns,
    row_key,
    stash_columns,
    sanitize_text,
    workspace,
)
from starlathe.llm.graph import with_component_min
from starlathe.operators.components import merge_trees
from starlathe.operators.ordering import constant_array

HASH_SEED = 42
MAX_RADIUS = 5

_BITS = 64
_ALL_BITS = 2**_BITS - 1
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of ``shingle_words`` words,
    duplicates included, is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is
    set if more than half of the hashes have it, so ties give 0. A text with no words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> list[int]:
        return [
            _simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    return map_texts(text, hash_batch, "bigint")


def covering_masks(radius: int, bits: int = _ALL_BITS) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` submasks of ``bits``, such that any ``radius`` bits are all excluded by one.

    Each bit is labelled with a nonzero binary vector of length ``radius + 1``. Mask ``v`` selects the bits whose label
    is not orthogonal to ``v``. For any ``radius`` labels, some nonzero ``v`` is orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    labelled_bits = list(
        zip(
            (1 << position for position in range(_BITS) if bits >> position & 1),
            cycle(vectors),
        )
    )
    return [
        sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    crowded_above: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Null and empty texts
    have fingerprint 0 and are matched like any other. Duplicate rows are preserved. ``component_id`` is null only if
    every member's id is null. Buckets larger than ``crowded_above`` are split, which does not affect the result.
    """
    grouped_df = _assign_groups(
        docs, shingle_words, max_distance, crowded_above, id_col, text_col
    )
    return grouped_df.select("doc.id", "node", "smallest.id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    crowded_above: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group, choosing the minimum id.

    Ties are broken by a hash of the text, then by a hash of the other columns.
    """
    grouped_df = _assign_groups(
        docs, shingle_words, max_distance, crowded_above, id_col, text_col
    )
    canonical_df = grouped_df.where(F.col("doc") == F.col("smallest"))
    # Match the materialized key's type exactly so that the window and the join share one shuffle of the texts.
    stashed_df = stash_columns(
        docs, doc=row_key(id_col, text_col).cast(canonical_df.schema["doc"].dataType)
    )
    non_text_cols = [
        alias
        for alias, name in zip(stashed_df.columns, docs.columns)
        if name != text_col
    ]
    dedup_window = Window.partitionBy("doc").orderBy(
        F.xxhash64(F.struct(*non_text_cols).cast("string"))
    )
    deduped_df = stashed_df.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).where(F.col("repeat") == 1)
    return restore_columns(
        deduped_df.join(canonical_df.select("doc").distinct(), "doc"), docs.columns, {}
    )


def build_fingerprint_edges(
    nodes: DataFrame, radius: int, crowded_above: int, materializer: Materializer
) -> DataFrame:
    """Build ``node``-``neighbor`` edges giving the same connected components as all pairs within ``radius``.

    The input's ``node`` column holds distinct fingerprints. Two rounds of masks leave about 16 bits unconstrained,
    which limits each bucket to about 65,536 fingerprints.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            f"The bit distance must be from 0 to {MAX_RADIUS}, not {radius}."
        )
    masks = covering_masks(radius)
    refined_masks = [
        mask | extra
        for mask in masks
        for extra in covering_masks(radius, _ALL_BITS ^ mask)
    ]
    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))

    entries_df = nodes.select(
        "node", F.posexplode(_to_signed_array(masks)).alias("table", "mask")
    ).withColumn("bucket", bucket)
    oversized_buckets_df = materializer(
        entries_df.groupBy("bucket").count().where(F.col("count") > crowded_above)
    )
    split_masks = F.slice(
        _to_signed_array(refined_masks), F.col("table") * len(masks) + 1, len(masks)
    )
    final_masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        split_masks
    )
    exploded_df = entries_df.join(oversized_buckets_df, "bucket", "left").withColumn(
        "mask", F.explode(final_masks)
    )
    bucketed_df = exploded_df.select(bucket.alias("bucket"), "node").repartition(
        "bucket"
    )
    find_edges = partial(_find_spanning_edges, radius=radius)
    return bucketed_df.sortWithinPartitions("bucket", "node").mapInArrow(
        find_edges, "node bigint, neighbor bigint"
    )


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    crowded_above: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's key (``doc``), its fingerprint (``node``) and the minimum key in its group (``smallest``)."""
    with workspace(docs.sparkSession, "simhash") as materializer:
        keyed_df = docs.select(
            row_key(id_col, text_col),
            fingerprint(sanitize_text(text_col), shingle_words),
        )
        fingerprints_df = materializer(keyed_df.toDF("doc", "node"))
        nodes_df = materializer(
            fingerprints_df.groupBy("node").agg(F.min("doc").alias("first"))
        )
        edges_df = build_fingerprint_edges(
            nodes_df, max_distance, crowded_above, materializer
        )
        components_df = materializer(
            with_component_min(nodes_df, edges_df, materializer).drop("first")
        )
        return materialize(fingerprints_df.join(components_df, "node"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _to_signed_array(masks: list[int]) -> Column:
    return constant_array(np.array(masks, np.uint64).view(np.int64).tolist(), "bigint")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges by comparing same-bucket rows at increasing offsets, vectorized across buckets."""
    for table, bounds in rebatch_by_group(batches, ["bucket"]):
        hashes = table["node"].to_numpy()
        nodes, node_indices = np.unique(hashes, return_inverse=True)
        bucket_end = np.repeat(bounds[1:], np.diff(bounds))
        roots = np.arange(len(nodes))
        rows = np.arange(len(hashes))
        for offset in count(1):
            rows = rows[rows + offset < bucket_end[rows]]
            if not len(rows):
                break
            matched_rows = rows[
                np.bitwise_count((hashes[rows] ^ hashes[rows + offset]).view(np.uint64))
                <= radius
            ]
            roots = merge_trees(
                roots, node_indices[matched_rows], node_indices[matched_rows + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes[non_roots], nodes[roots[non_roots]]], names=["node", "neighbor"]
        )
