"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2 << 20


def map_texts(
    texts: Column, func: Callable[[pa.Array], Sequence | pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF.

    ``func`` receives a slice of complete texts and returns one value per text. Only the text column is serialized from
    the JVM to Python.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(batch[chunk]), arrow_type)
                for chunk in iter_text_slices(batch)
            ]
        )

    return map_batch(texts)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of at most ``target_bytes`` bytes plus one additional text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(offsets))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts on ASCII whitespace. Return all words in order, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty).dictionary_encode(),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by numeric keys so that no group spans batches. Group sizes must be bounded.

    Yields ``(table, offsets)`` pairs, where ``offsets`` holds each group's start row followed by the table's row count.
    Many small groups share one table, which is much cheaper than one call per group.
    """
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
        key_changed = np.any(
            [np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0
        )
        offsets = np.append(0, np.flatnonzero(key_changed) + 1)
        if offsets[-1]:
            yield table.slice(0, offsets[-1]), offsets
        pending_batches = table.slice(offsets[-1]).to_batches()
    if pending_batches:
        last_group = pa.Table.from_batches(pending_batches)
        yield last_group, np.array([0, last_group.num_rows])
