import re
from collections import Counter

import numpy as np
import pytest

from starlathe.llm.__main__ import main
from starlathe.llm.recipe import read_corpus_table
from starlathe.llm.repetition import RepetitionRules, measure_repetition
from tests.llm.conftest import assert_extra_columns_preserved

RULES = RepetitionRules()


def reference_metrics(text: str) -> dict:
    """Compute all repetition metrics using word tuples instead of hashes."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    word_chars = sum(map(len, words))

    def find_repeated_positions(size: int, only_top: bool = False) -> set[int]:
        ngrams = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        repeated = {
            ngram
            for ngram, count in Counter(ngrams).most_common(1 if only_top else None)
            if count > 1
        }
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in repeated
            for offset in range(size)
        }

    def char_share(positions: set[int]) -> float:
        return sum(len(words[position]) for position in positions) / max(word_chars, 1)

    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_positions(5)),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": sum(map(len, duplicate_lines))
        / max(sum(map(len, lines)), 1),
        **{
            f"top_{size}gram_char_share": char_share(
                find_repeated_positions(size, only_top=True)
            )
            for size in RULES.top_ngram_chars
        },
        **{
            f"dup_{size}gram_char_share": char_share(find_repeated_positions(size))
            for size in RULES.dup_ngram_chars
        },
    }
    base_failed = len(words) < 10 or 100 * metrics["n_repeat_words"] > 20 * len(words)
    within_limits = all(metrics[name] <= limit for name, limit in RULES.limits.items())
    return metrics | {
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
    }


def assert_metrics_match(row, text):
    expected = reference_metrics(text or "")
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_metrics_match_reference_on_random_texts(documents):
    rng = np.random.default_rng(1)
    fragments = ["a ", "a ", "bé ", "#c\n", "\n", "\t"]
    texts = ["".join(rng.choice(fragments[: 2 + i % 5], i % 70)) for i in range(300)]
    for row in measure_repetition(documents(texts)).collect():
        assert_metrics_match(row, row.text)


def test_filter_flags_at_base_rule_thresholds(documents):
    def make_text(repeated: str, filler_count: int) -> str:
        return f"{repeated} {' '.join(f'filler{i}' for i in range(filler_count))} {repeated}"

    long_words = " ".join(letter * 30 for letter in "abcde")
    texts = [
        make_text("a b c d e", 40),
        make_text("a b c d e", 39),
        make_text(long_words, 40),
        make_text("", 10),
        make_text("", 9),
    ]
    flags = measure_repetition(documents(texts)).select("base_failed", "kept").collect()
    assert flags == [
        (False, True),
        (True, False),
        (False, False),
        (False, True),
        (True, False),
    ]


def test_handles_edge_case_rows(awkward):
    metrics_df = measure_repetition(awkward)
    for row in metrics_df.collect():
        assert_metrics_match(row, row.text)
    assert_extra_columns_preserved(metrics_df, "kept")
    assert measure_repetition(awkward.limit(0)).collect() == []


def test_cli_output_matches_reference_on_corpus(spark, data_root, tmp_path):
    corpus_dir = str(data_root / "sf0.001")
    texts = dict(
        read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    main(["repetition_verdicts", corpus_dir, f"{tmp_path}/verdicts"])
    rows = spark.read.parquet(f"{tmp_path}/verdicts").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert_metrics_match(row, texts[row.doc_id])
