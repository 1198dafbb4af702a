"""Format conversations for fine-tuning, with a loss mask aligned by token offsets.

Each conversation is rendered in full and tokenized once, so its tokens match what a model would see. Loss spans are
recorded during rendering and intersected with the sorted token spans using binary search.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. The markers are single special tokens, so no token crosses a
text boundary. Within roles and texts, every ``<|`` is escaped by inserting a backslash between its two characters, in
addition to any already there. Content therefore cannot inject a marker, and removing one backslash restores it.
"""

import hashlib
import re
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlathe.folders import materialize
from starlathe.llm.frames import column, sanitize_text
from starlathe.llm.tokens import BYTE_BPE_SPLIT, OffsetEncoder, broadcast_tokenizer
from starlathe.operators.running import running_sum_rows

TURN_START, ROLE_END, TURN_END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKERS)), re.DOTALL)
# Sampled sort keys are embedded in the query plan, so they must stay short regardless of text length.
_TURN_ORDER = ("unnumbered", "turn", "role_key", "text_key", "content_hash")
_SORT_KEY_CHARS = 64
_FORMATTED_SCHEMA = (
    "part bigint, text string, input_ids array<int>, loss_mask array<boolean>"
)
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_MAX_BATCH_ROWS = 32


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def render_turns(
    turns: Sequence[tuple[str, str]], loss_roles: Collection[str], learn_turn_end: bool
) -> tuple[str, list[tuple[int, int]]]:
    """Render (role, text) turns, returning the formatted text and its loss spans as UTF-8 byte offsets."""
    parts, loss_spans, offset = [], [], 0
    for role, text in turns:
        header = f"{TURN_START}{escape(role)}{ROLE_END}"
        body = escape(text)
        parts += header, body, TURN_END
        start = offset + len(header.encode())
        offset = start + len(body.encode()) + len(TURN_END)
        if role in loss_roles:
            loss_spans.append(
                (start, offset if learn_turn_end else offset - len(TURN_END))
            )
    return "".join(parts), loss_spans


def parse(formatted_text: str) -> list[tuple[str, str]]:
    """Parse text produced by :func:`render_turns` back into (role, text) turns."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]


def loss_mask(
    token_spans: np.ndarray, loss_spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap a loss span. Both inputs must be sorted."""
    starts, ends = token_spans.T
    mask = np.zeros(len(starts), bool)
    for start, end in loss_spans:
        if start < end:
            mask[
                np.searchsorted(ends, start, "right") : np.searchsorted(
                    starts, end, "left"
                )
            ] = True
    return mask


def format_conversations(
    turns_df: DataFrame,
    tokenizer_file: str,
    *,
    loss_roles: Collection[str] = ("assistant",),
    learn_turn_end: bool = True,
    part_chars: int = 1 << 19,
    split_pattern: str = BYTE_BPE_SPLIT,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per conversation part: its id, ``part``, formatted ``text``, ``input_ids`` and ``loss_mask``.

    The mask covers the text of each turn with a role in ``loss_roles`` and, if ``learn_turn_end``, its end marker.
    ``tokenizer_file`` holds byte-level BPE ranks, and the markers are assigned the ids following its vocabulary.

    ``part`` is 0 unless a conversation exceeds ``part_chars``. Longer conversations are split at turn boundaries into
    parts of about that size, numbered in ascending order and formatted by separate tasks. Concatenating the parts in
    order gives the same text, token ids and mask as formatting the conversation unsplit.

    Turns are ordered by turn number, nulls last. Ties are broken by role and text prefix, then by a hash of both.
    Duplicate rows are kept as repeated turns. A null role or text is treated as empty, and all rows with a null id
    form one conversation.
    """
    encoder_factory = partial(
        OffsetEncoder, markers=MARKERS, split_pattern=split_pattern
    )
    get_tokenizer = broadcast_tokenizer(
        turns_df.sparkSession, tokenizer_file, encoder_factory
    )
    df = turns_df.select(
        column(id_col).alias("id"),
        column(turn_col).isNull().alias("unnumbered"),
        column(turn_col).alias("turn"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
    )
    sort_keys = {
        f"{name}_key": F.left(name, F.lit(_SORT_KEY_CHARS)) for name in ("role", "text")
    }
    df = df.withColumns(sort_keys | {"content_hash": F.xxhash64("role", "text")})
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*_TURN_ORDER, "role", "text"))
    ).alias("turns")
    conversations_df = (
        _assign_parts(df, part_chars).groupBy("id", "part").agg(sorted_turns)
    )
    schema = StructType([df.schema["id"], *StructType.fromDDL(_FORMATTED_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            records = []
            for conversation in batch.to_pylist():
                turns = [
                    (turn["role"], turn["text"]) for turn in conversation.pop("turns")
                ]
                text, loss_spans = render_turns(turns, loss_roles, learn_turn_end)
                ids, offsets = get_tokenizer().encode(text)
                mask = loss_mask(offsets, loss_spans)
                records.append(
                    conversation | {"text": text, "input_ids": ids, "loss_mask": mask}
                )
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return conversations_df.mapInArrow(encode_batches, schema).withColumnRenamed(
        "id", id_col
    )


def audit_conversations(
    formatted_df: DataFrame, tokenizer_file: str, *, id_col: str = "conv_id"
) -> DataFrame:
    """Decode conversations from their token ids and mask alone, and compute digests to reconcile with the source.

    ``turns_sha256`` hashes role, LF, text, LF for each of the ``n_turns`` turns. ``loss_sha256`` and ``loss_chars``
    cover all text selected by the loss mask, after unescaping. Parts are decoded without a shuffle. Only hashing,
    which is sequential, streams all of a conversation's parts through a single task, one at a time.
    """
    get_tokenizer = broadcast_tokenizer(
        formatted_df.sparkSession,
        tokenizer_file,
        partial(OffsetEncoder, markers=MARKERS),
    )
    parts_df = formatted_df.select(
        column(id_col).alias("id"), "part", "input_ids", "loss_mask"
    )
    decoded_schema = StructType(
        [*parts_df.schema[:2], *StructType.fromDDL("text string, learned string")]
    )
    digest_schema = StructType(
        [parts_df.schema["id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(digest_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            pairs = zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("input_ids", "loss_mask")
                )
            )
            texts = map(
                pa.array,
                zip(*(_decode(get_tokenizer(), ids, mask) for ids, mask in pairs)),
            )
            yield pa.record_batch(
                [batch["id"], batch["part"], *texts], names=decoded_schema.names
            )

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in _split_batches(batches) for row in batch.to_pylist())
        records = []
        for conversation_id, parts in groupby(rows, key=lambda row: row["id"]):
            records.append({"id": conversation_id} | _compute_digests(parts))
            if len(records) == _MAX_BATCH_ROWS**2:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records = []
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    sorted_df = (
        parts_df.mapInArrow(decode_batches, decoded_schema)
        .repartition("id")
        .sortWithinPartitions("id", "part")
    )
    return sorted_df.mapInArrow(hash_conversations, digest_schema).withColumnRenamed(
        "id", id_col
    )


def _assign_parts(df: DataFrame, part_chars: int) -> DataFrame:
    """Assign each turn a ``part``. Only oversized conversations need the running sum that splits them across tasks."""
    turn_chars = F.length("role") + F.length("text") + len("".join(MARKERS))
    totals_df = df.groupBy(F.struct("id").alias("oversized")).agg(
        F.sum(turn_chars).alias("chars")
    )
    oversized_df = materialize(totals_df.where(F.col("chars") > part_chars))
    unsplit_df = df.withColumn("part", F.lit(0).cast("bigint"))
    if oversized_df.isEmpty():
        return unsplit_df
    join_condition = F.struct("id") == F.col("oversized")
    to_split_df = df.join(oversized_df, join_condition, "left_semi")
    to_split_df = materialize(
        to_split_df.withColumn("row", F.monotonically_increasing_id())
    )
    cumulative_df = running_sum_rows(
        to_split_df, "through", turn_chars, [*_TURN_ORDER, "row"], ["id"]
    )
    split_df = cumulative_df.select(
        *df.columns, F.floor((F.col("through") - turn_chars) / part_chars).alias("part")
    )
    return unsplit_df.join(oversized_df, join_condition, "left_anti").union(split_df)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _MAX_BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _MAX_BATCH_ROWS)
    )


def _decode(
    tokenizer: OffsetEncoder, ids: np.ndarray, mask: np.ndarray
) -> tuple[str, str]:
    """Return the formatted text and the text the mask selects. Spans are unescaped separately, as they were escaped."""
    spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    return tokenizer.decode(ids), "".join(
        unescape(tokenizer.decode(ids[start:end])) for start, end in spans
    )


def _compute_digests(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        for role, text in parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_hash.update(part["learned"].encode())
        counts["loss_chars"] += len(part["learned"])
        counts["formatted_chars"] += len(part["text"])
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
