"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

:func:`tokenize_and_split` tokenizes, :func:`pack_pieces` assigns each piece a sequence and offset, and
:func:`assemble_sequences` concatenates the token ids. Packing is planned for the whole corpus from the length
histogram, which is the only data collected to the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlathe.folders import materialize
from starlathe.llm.batches import iter_text_slices
from starlathe.llm.frames import column, restore_columns, stash_columns, sanitize_text
from starlathe.llm.patterns import Layout, plan_sequences
from starlathe.llm.tokens import TOKEN_ID, TextEncoder, broadcast_tokenizer
from starlathe.operators.keys import with_sequence_key

# Each distinct word is looked up once per slice, so larger slices need fewer lookups.
_SLICE_BYTES = 8 << 20
_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_position",
    "end_position",
    "first_sequence",
    "first_offset",
    "per_sequence",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens; the last may be shorter.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``, encoded as
    little-endian unsigned 32-bit integers. A null or empty text yields a single one-token piece. Rows are processed
    independently, so duplicate rows produce duplicate pieces.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}.")
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_file, TextEncoder)
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    piece_schema = StructType.fromDDL(_PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(piece_schema)
    end_token = np.array([end_id], TOKEN_ID).tobytes()
    itemsize = TOKEN_ID.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[part]
            for batch in batches
            for part in iter_text_slices(batch["text"], _SLICE_BYTES)
        ):
            row_indices, pieces = [], []
            for row_index, ids in enumerate(
                encoded + end_token
                for encoded in get_encoder().encode(sub_batch["text"])
            ):
                for piece, start in enumerate(range(0, len(ids) // itemsize, capacity)):
                    piece_ids = ids[start * itemsize : (start + capacity) * itemsize]
                    row_indices.append(row_index)
                    pieces.append(
                        {
                            "piece": piece,
                            "start": start,
                            "length": len(piece_ids) // itemsize,
                            "ids": piece_ids,
                        }
                    )
            yield pa.RecordBatch.from_pylist(pieces, arrow_schema).add_column(
                0, "id", sub_batch["id"].take(row_indices)
            )

    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema["id"], *piece_schema])
    ).withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 4096,
    key_cols: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence. Pieces are contiguous from offset 0.

    The input is materialized once, so drop unneeded columns first. Pieces of equal length are assigned in deterministic
    order by a hash of ``key_cols``; duplicate pieces each get their own slot. Raises ``ValueError`` if a length is null
    or outside the range 1 to ``capacity``.
    """
    sort_cols = {
        "length": column(length_col).cast("bigint"),
        "draw": F.xxhash64(*map(column, key_cols)),
        "row": F.monotonically_increasing_id(),
    }
    materialized = materialize(stash_columns(pieces, **sort_cols))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    histogram = np.array(
        [counts.get(length, 0) for length in range(capacity + 1)], np.int64
    )

    # Positions come from range partitioning on the sort order, so even a heavily skewed length spans many tasks.
    ranked = with_sequence_key(materialized, "position", list(sort_cols), start=0)
    slots = F.broadcast(
        _build_slots(pieces.sparkSession, plan_sequences(histogram), histogram)
    )
    slot_index = F.col("position") - F.col("first_position")
    assigned = ranked.join(slots, "length").where(
        (slot_index >= 0) & (F.col("position") < F.col("end_position"))
    )
    output_cols = {
        "sequence_id": F.col("first_sequence")
        + F.call_function("div", slot_index, F.col("per_sequence")),
        "offset": F.col("first_offset")
        + slot_index % F.col("per_sequence") * F.col("length"),
    }
    return restore_columns(assigned, pieces.columns, output_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' start ``offsets``, for attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _build_slots(
    spark: SparkSession, plan: list[tuple[Layout, int]], histogram: np.ndarray
) -> DataFrame:
    """Build a lookup table mapping position ranges of the length-sorted pieces to each run of each layout.

    A plan has only a few layouts per length regardless of the counts, so the table size is bounded by the capacity.
    """
    next_position = (np.cumsum(histogram) - histogram).tolist()
    slots, first_sequence = [], 0
    for layout, num_sequences in plan:
        offset = 0
        for length, per_sequence in layout:
            start = next_position[length]
            next_position[length] += num_sequences * per_sequence
            slots.append(
                (
                    length,
                    start,
                    next_position[length],
                    first_sequence,
                    offset,
                    per_sequence,
                )
            )
            offset += length * per_sequence
        first_sequence += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=list(_SLOT_COLUMNS)))
