"""Quality rules that measure repetition within a text.

Words are dictionary-encoded per batch, and a rolling hash extends each n-gram one word at a time. A repeated n-gram
must have a repeated prefix, so each length sorts fewer hashes than the previous one. The default thresholds come
from Rae et al., "Scaling language models" (2021), table A1. The job makes a single pass with no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.llm.batches import map_texts, split_words
from starlathe.llm.frames import sanitize_text, with_struct_fields

_SYMBOL_PATTERN = "[#*$%&|<>]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy to pass the repetition filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in a repeated
    window of ``window_words``. The other thresholds are maximum fractions: of duplicate lines, of characters in
    duplicate lines, and, per n-gram length, of word characters in the most frequent n-gram and in any repeated n-gram.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20
    top_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    dup_ngram_chars: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    @property
    def limits(self) -> dict[str, float]:
        """The maximum allowed value of each share column, keyed by column name."""
        return {
            "dup_line_share": self.dup_lines,
            "dup_line_char_share": self.dup_line_chars,
            **{
                f"top_{n}gram_char_share": limit
                for n, limit in self.top_ngram_chars.items()
            },
            **{
                f"dup_{n}gram_char_share": limit
                for n, limit in self.dup_ngram_chars.items()
            },
        }


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add counts, one share column per threshold, ``base_failed``, and ``kept`` (true if every rule passes).

    Words are split on ASCII whitespace and lines on LF; blank lines are ignored. The counts are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. Every occurrence of a repeated n-gram counts,
    including the first, and characters in overlapping n-grams count once. Ties for the most frequent n-gram are
    broken by first occurrence. Thresholds are inclusive.

    Null or empty text gets all-zero metrics and fails the minimum length rule. Rows are measured independently.
    """
    rules = rules or RepetitionRules()
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in rules.limits),
        ]
    )
    metrics_df = with_struct_fields(
        docs,
        map_texts(
            sanitize_text(text_col), partial(_compute_metrics, rules=rules), schema
        ),
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_rules = reduce(
        and_,
        (F.col(name) <= limit for name, limit in rules.limits.items()),
        ~base_failed,
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    metrics = {"n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).to_numpy()}
    metrics |= _compute_line_metrics(texts) | _compute_word_metrics(texts, rules)
    columns = [metrics[name].astype(np.int64) for name in _COUNT_COLUMNS] + [
        metrics[name] for name in rules.limits
    ]
    return pa.StructArray.from_arrays(columns, [*_COUNT_COLUMNS, *rules.limits])


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    non_blank = pc.match_substring_regex(split.flatten(), r"[^\x20\x09-\x0D]")
    lines = split.flatten().filter(non_blank)
    text_indices = pc.list_parent_indices(split).filter(non_blank).to_numpy()
    _, first_indices = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[first_indices] = False

    count_by_text = partial(np.bincount, text_indices, minlength=len(texts))
    lengths = pc.utf8_length(lines).to_numpy()
    return {
        "n_dup_lines": count_by_text(is_duplicate),
        "dup_line_share": _share(count_by_text(is_duplicate), count_by_text()),
        "dup_line_char_share": _share(
            count_by_text(is_duplicate * lengths), count_by_text(lengths)
        ),
    }


def _compute_word_metrics(
    texts: pa.Array, rules: RepetitionRules
) -> dict[str, np.ndarray]:
    words, text_indices = split_words(texts)
    word_ids = words.indices.to_numpy()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()[word_ids]
    count_by_text = partial(np.bincount, minlength=len(texts))
    metrics = {
        "n_words": count_by_text(text_indices),
        "word_chars": count_by_text(text_indices, word_lengths),
    }

    def build_coverage_mask(starts: np.ndarray, n: int) -> np.ndarray:
        mask = np.zeros(len(word_ids), bool)
        for offset in range(n):
            mask[starts + offset] = True
        return mask

    def compute_char_share(mask: np.ndarray) -> np.ndarray:
        return _share(
            count_by_text(text_indices[mask], word_lengths[mask]), metrics["word_chars"]
        )

    max_n = max([rules.window_words, *rules.top_ngram_chars, *rules.dup_ngram_chars])
    for n, starts, ngram_ids, frequency in _find_repeated_ngrams(
        word_ids, text_indices, max_n
    ):
        if n == rules.window_words:
            metrics["n_repeat_words"] = count_by_text(
                text_indices[build_coverage_mask(starts, n)]
            )
        if n in rules.dup_ngram_chars:
            metrics[f"dup_{n}gram_char_share"] = compute_char_share(
                build_coverage_mask(starts, n)
            )
        if n in rules.top_ngram_chars:
            sort_order = np.lexsort([-frequency, text_indices[starts]])
            _, top_indices = np.unique(
                text_indices[starts[sort_order]], return_index=True
            )
            top_starts = starts[np.isin(ngram_ids, ngram_ids[sort_order[top_indices]])]
            metrics[f"top_{n}gram_char_share"] = compute_char_share(
                build_coverage_mask(top_starts, n)
            )
    return metrics


def _find_repeated_ngrams(
    word_ids: np.ndarray, text_indices: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each length with the start positions, ids and frequencies of the n-grams repeated within a text."""
    word_hashes = _mix_bits(
        (text_indices << 32 | word_ids).astype(np.uint64) + np.uint64(1)
    )
    text_ends = np.cumsum(np.bincount(text_indices))[text_indices]
    starts = np.arange(len(word_ids))
    rolling_hashes = np.zeros(len(word_ids), np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * _HASH_MULTIPLIER + word_hashes[starts + n - 1]
        )
        _, ngram_ids, counts = np.unique(
            rolling_hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        yield n, starts, ngram_ids, counts[ngram_ids]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash that spreads small integers across all 64 bits."""
    for shift in (31, 29):
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(shift)
    return values


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
