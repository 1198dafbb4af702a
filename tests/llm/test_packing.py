import json
import string
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from starlathe.llm import queries, recipe, tokens
from starlathe.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from starlathe.llm.patterns import pack_best_fit, plan_sequences
from starlathe.llm.tokens import TOKEN_ID, TextEncoder, read_tokenizer, tokenizer_path
from tests.comparison import assert_rows_equal, largest_task_share
from tests.llm.conftest import EDGE_CASE_ROWS

FRAGMENTS = [*" \t\n\x0b\x1c ́eΣİ'.9🙂", "'s", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]


def count_sequences(plan) -> int:
    return sum(count for _, count in plan)


def reference_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(recipe.PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], TOKEN_ID
        )
        for start in range(0, len(ids), capacity):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    start // capacity,
                    start,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    return pieces


def assert_same_token_ids(
    encoder: TextEncoder, tokenizer_json: str, texts: list[str]
) -> None:
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoder.encode(pa.array(texts)) == [
        np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in expected
    ]


def validate_sequence_lengths(rows, capacity: int) -> dict[int, int]:
    """Assert that pieces are contiguous and within capacity, and return the token count per sequence."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.fixture
def definition() -> str:
    return read_tokenizer(tokenizer_path(recipe.PACKING_TOKENIZER))


@pytest.mark.parametrize("name", [recipe.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = TextEncoder(read_tokenizer(tokenizer_path(name)))

    @settings(max_examples=200, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=3,
        )
    )
    def check_token_ids(texts):
        actual = [
            np.frombuffer(ids, TOKEN_ID).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check_token_ids()


def test_case_and_punctuation_variants_hit_encoder_cache(definition, monkeypatch):
    calls = []

    def record_calls(method):
        return lambda self, text, **kwargs: calls.append(text) or method(
            self, text, **kwargs
        )

    monkeypatch.setattr(
        Tokenizer, "encode_batch_fast", record_calls(Tokenizer.encode_batch_fast)
    )
    monkeypatch.setattr(models.Model, "tokenize", record_calls(models.Model.tokenize))
    encoder = TextEncoder(definition)
    encoder.encode(pa.array(["harbour größe москва , !!"]))
    calls.clear()
    assert_same_token_ids(
        encoder, definition, ["Harbour, HARBOUR!! Größe größe, МОСКВА!!"]
    )
    assert calls == []


def test_encoder_matches_tokenizer_for_code_points_in_context(definition):
    templates = [
        "{0}",
        "a{0}",
        "{0}a",
        "A{0}{0}",
        "{0}'S",
        "'{0}t.",
        "{0}\u030c",
        "a{0}\u0338",
        "{0}<|endoftext|>",
    ]
    texts = [" ".join(templates).format(chr(code_point)) for code_point in range(0x530)]
    assert_same_token_ids(TextEncoder(definition), definition, texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config.update(pre_tokenizer={"type": "WhitespaceSplit"}),
        lambda config: config["added_tokens"][0].update(content="bour,"),
        lambda config: config["added_tokens"][1].update(single_word=True),
    ],
    ids=[
        "keeps case",
        "keeps signs in words",
        "added token within a word",
        "added token only as a word",
    ],
)
def test_encoder_matches_tokenizer_with_modified_config(definition, change):
    config = json.loads(definition)
    change(config)
    modified_json = json.dumps(config)
    assert_same_token_ids(
        TextEncoder(modified_json),
        modified_json,
        ["Harbour, harbour HARBOUR!! harbour<|endoftext|>"],
    )


def test_encoder_cache_stays_within_size_limit(definition, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 500)
    encoder = TextEncoder(definition)
    for prefix in "aba":
        words = [
            f"{prefix}{letter} ({prefix}{letter})" for letter in string.ascii_letters
        ]
        assert_same_token_ids(encoder, definition, [" ".join(words), prefix * 2000, ""])
        assert all(
            0 < cache._words.nbytes + cache._ids.nbytes <= 500
            for cache in (encoder._words, encoder._stems)
        )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=40))
def test_packing_plan_matches_length_histogram(counts):
    histogram = np.array([0, *counts])
    packed_counts = np.zeros_like(histogram)
    for pattern, repeats in plan_sequences(histogram):
        assert repeats > 0 and sum(length * count for length, count in pattern) <= len(
            counts
        )
        for length, count in pattern:
            packed_counts[length] += repeats * count
    assert packed_counts.tolist() == histogram.tolist()


def test_pattern_packing_beats_best_fit_on_adversarial_input():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert count_sequences(pack_best_fit(histogram)) == 1100
    assert count_sequences(plan_sequences(histogram)) <= 950


def test_skewed_length_is_distributed_across_tasks(spark, no_broadcast):
    length = F.when(F.col("id") % 3 > 0, 21).otherwise(F.col("id") % 64 + 1)
    pieces_df = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length.alias("length")
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("position", F.lit("mine")), capacity=64
    )
    rows = packed_df.collect()
    assert sorted((row.doc_id, row.position) for row in rows) == [
        (doc_id, "mine") for doc_id in range(9000)
    ]
    validate_sequence_lengths(rows, 64)
    assert largest_task_share(packed_df) < 0.4
    with pytest.raises(ValueError, match="no length from 1 to 63"):
        pack_pieces(pieces_df, capacity=63)


def test_edge_case_rows_round_trip_through_packing(awkward):
    tokenizer_file = tokenizer_path(recipe.PACKING_TOKENIZER)
    packed_df = pack_pieces(
        tokenize_and_split(awkward, tokenizer_file, end_id=1, capacity=512),
        capacity=512,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_pieces(EDGE_CASE_ROWS, 512)
    )
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert piece.offset in sequence.offsets and sequence.ids[
            4 * piece.offset :
        ].startswith(piece.ids)
    assert (
        pack_pieces(
            tokenize_and_split(awkward.limit(0), tokenizer_file, end_id=1)
        ).collect()
        == []
    )


def test_corpus_packing_is_near_optimal(spark, data_dir):
    docs = (
        recipe.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(docs, 4096)],
    )
    sequence_lengths = validate_sequence_lengths(rows, 4096)
    assert len(sequence_lengths) < sum(sequence_lengths.values()) / 4096 + 2
