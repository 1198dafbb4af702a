"""Tokenizers for Spark tasks: one that caches token ids per distinct word, and one that returns byte offsets."""

import json
import os
from base64 import b64decode
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer, normalizers

from starlathe.llm.batches import split_words

Built = TypeVar("Built")
# Maps a list of words to their concatenated token ids and each word's end offset within those ids.
_WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

TOKEN_ID = np.dtype("<u4")

# Standard byte-level BPE split pattern. Whitespace runs are capped because a million spaces overflow the lookahead.
BYTE_BPE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 500
_NO_IDS = pa.scalar(b"", pa.large_binary())
_SPACING_PROBE = " It's  a\tprobe:\n12 naïve WORDS ,\r\nend. "

# A stem is a word's leading Latin, Greek or Cyrillic letters, if followed by nothing or an ASCII digit or punctuation.
# NFC leaves any run of these letters unchanged, and each lowercases to a single letter (unlike İ).
_STEM_AND_REST = (
    r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+)(?P<rest>(?:[[:punct:][:digit:]].*)?)$"
)
# With this configuration, a stem reaches the model lowercased, unsplit, and separate from the rest of its word.
_STEM_RULES = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return str(Path(tokenizer_dir, name))


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition from a file."""
    return Path(path).read_text(encoding="utf-8")


def broadcast_tokenizer(
    spark: SparkSession, path: str, build: Callable[[str], Built]
) -> Callable[[], Built]:
    """Broadcast a tokenizer definition and return a getter that lazily calls ``build`` on it within tasks.

    Executors do not need a copy of the file. Worker processes retain broadcast values between tasks, so the tokenizer
    and its caches are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"definition": read_tokenizer(path)})

    def get_tokenizer() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_tokenizer


class OffsetEncoder:
    """A lossless byte-level BPE encoder built from a file of merge ranks.

    Each of the ``markers`` is a single special token. Their ids follow the ranks, with one id reserved for end of text.
    """

    def __init__(
        self,
        definition: str,
        markers: Sequence[str] = (),
        split_pattern: str = BYTE_BPE_SPLIT,
    ):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(str.split, definition.splitlines())
        }
        special = {
            marker: token_id
            for token_id, marker in enumerate(markers, max(ranks.values()) + 2)
        }
        self._encoding = tiktoken.Encoding(
            "own", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens=special
        )
        self._bytes = np.zeros(self._encoding.n_vocab, np.int64)
        self._bytes[[*ranks.values(), *special.values()]] = [
            *map(len, ranks),
            *(len(tok.encode()) for tok in special),
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and each token's start and end byte offsets in the UTF-8 encoded text."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        ends = np.cumsum(self._bytes[ids])
        return ids, np.column_stack([ends - self._bytes[ids], ends])

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())


class TextEncoder:
    """Encodes texts as packed ``TOKEN_ID`` values using a JSON tokenizer definition, without adding special tokens.

    If a probe shows that the tokenizer discards whitespace, texts are encoded word by word. Words repeat so often that
    caching their ids makes encoding several times faster. If the tokenizer also lowercases and splits letters from
    punctuation, "Word," and "word" share a cached stem. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        # Each task has a single core. Texts must never be truncated or padded, regardless of the tokenizer config.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token
            for word in _SPACING_PROBE.split()
            for token in _ids(self._tokenizer, word)
        ]
        ignores_whitespace = np.array_equal(
            per_word_ids, _ids(self._tokenizer, _SPACING_PROBE)
        )
        self._words = (
            _IdCache(_build_word_encoder(self._tokenizer))
            if ignores_whitespace
            else None
        )
        self._stems = (
            _IdCache(_build_stem_encoder(self._tokenizer))
            if _has_context_independent_stems(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._words is None:
            return [_ids(self._tokenizer, text).tobytes() for text in texts.to_pylist()]
        words, text_indices = split_words(texts)
        ids_by_word = self._look_up(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ids_by_text = pa.LargeListArray.from_arrays(bounds, ids_by_word)
        return pc.binary_join(ids_by_text, _NO_IDS).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._stems is None:
            return self._words.look_up(words)
        stems, suffixes = pc.extract_regex(words, _STEM_AND_REST).flatten()
        stem_ids = self._stems.look_up(pc.utf8_lower(stems))
        suffix_ids = self._words.look_up(pc.coalesce(suffixes, words))
        return pc.binary_join_element_wise(
            stem_ids.fill_null(_NO_IDS), suffix_ids, _NO_IDS
        )


class _IdCache:
    """Caches up to ``_CACHE_BYTES`` of words and their packed token ids in Arrow arrays for vectorized lookup."""

    def __init__(self, encode: _WordEncoder):
        self._encode = encode
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, preserving nulls. Only cache misses are encoded, once per distinct word."""
        dict_encoded = words.dictionary_encode()
        # Arrow builds its hash table from the second argument, and a batch has fewer words than a full cache.
        batch_indices = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        self._trim()
        return token_ids

    def _learn(self, unknown: pa.Array) -> None:
        words = unknown.to_numpy(zero_copy_only=False).tolist()
        id_chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            ids, ends = self._encode(words[start : start + _WORDS_PER_CALL])
            offsets = np.append(0, ends).astype(np.int64) * TOKEN_ID.itemsize
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            id_chunks.append(
                pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, unknown]
        ), pa.concat_arrays([self._ids, *id_chunks])

    def _trim(self) -> None:
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]


def _build_word_encoder(tokenizer: Tokenizer) -> _WordEncoder:
    """Build an encoder for arbitrary words. Adds newline, which no word contains, to the tokenizer as a separator."""
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])
    separator_id = tokenizer.token_to_id("\n")

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = _ids(tokenizer, "\n".join(["", *words, ""]))
        separator_indices = np.flatnonzero(ids == separator_id)
        return np.delete(ids, separator_indices), np.cumsum(
            np.diff(separator_indices) - 1
        )

    return encode


def _build_stem_encoder(tokenizer: Tokenizer) -> _WordEncoder:
    """Build an encoder that passes lowercase stems directly to the tokenizer's model, skipping no-op preprocessing."""
    tokenize = tokenizer.model.tokenize
    to_byte_level = normalizers.ByteLevel().normalize_str

    def encode(stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [], []
        for stem in to_byte_level(" ".join(stems)).split(to_byte_level(" ")):
            ids += [token.id for token in tokenize(stem)]
            ends.append(len(ids))
        return np.array(ids, TOKEN_ID), np.array(ends)

    return encode


def _has_context_independent_stems(definition: dict) -> bool:
    """Return whether a stem's token ids depend only on its letters.

    Added tokens must not start inside a stem or depend on whether a stem precedes them.
    """
    added_tokens = definition.get("added_tokens", [])
    tokens_independent = all(
        token["content"].startswith("<") and not token["single_word"]
        for token in added_tokens
    )
    return tokens_independent and all(
        definition.get(step) == rules for step, rules in _STEM_RULES.items()
    )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, TOKEN_ID
    )
