import numpy as np
import pytest

import corpus_pipeline
from starlathe.llm import queries
from starlathe.llm.line_dedup import dedup_lines
from starlathe.llm.recipe import read_corpus_table
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import edit_distance
from tests.llm.conftest import EDGE_CASE_ROWS, assert_extra_columns_preserved


def brute_force_dedup(
    texts: list[str], max_edits: int, min_fuzzy_chars: int
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        retained_lines, exact_count, near_count = [], 0, 0
        for line in text.split("\n"):
            fuzzy_candidates = (
                other for other in seen if min(len(line), len(other)) >= min_fuzzy_chars
            )
            if line in seen:
                exact_count += 1
            elif line.strip() and any(
                edit_distance(line, other) <= max_edits for other in fuzzy_candidates
            ):
                near_count += 1
            else:
                retained_lines.append(line)
            seen.update([line] if line.strip() else [])
        rows.append((doc_id, "\n".join(retained_lines), exact_count, near_count))
    return rows


@pytest.mark.parametrize(("max_edits", "min_fuzzy_chars"), [(0, 0), (1, 0), (2, 6)])
def test_character_level_dedup_matches_brute_force(
    documents, no_broadcast, max_edits, min_fuzzy_chars
):
    """Each line is deliberately corrupted by applying a few random character edits to an earlier one."""
    rng = np.random.default_rng(max_edits)
    alphabet = [*"ab é🙂", ""]
    lines = [
        "".join(rng.choice(alphabet[:-1], size))
        for size in (0, 1, 3, 7, 8, 15, 16, 23, 30)
    ]
    for _ in range(220):
        line = lines[rng.integers(len(lines))]
        for position in rng.integers(len(line) + 1, size=rng.integers(3 + max_edits)):
            line = (
                line[:position]
                + rng.choice(alphabet)
                + line[position + rng.integers(2) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    deduplicated_df = dedup_lines(
        documents(texts), max_edits=max_edits, min_fuzzy_chars=min_fuzzy_chars
    )
    assert_rows_equal(
        deduplicated_df, brute_force_dedup(texts, max_edits, min_fuzzy_chars)
    )


def test_deduplicates_very_long_lines_and_many_templated_lines(documents):
    long_line = " ".join(map(str, range(150_000)))
    variants = [
        long_line,
        "!" + long_line,
        long_line[:470_001] + long_line[470_002:],
        long_line[:-1] + "!",
        f"{long_line[:5000]}!!{long_line[5002:]}",
    ]
    templated_lines = [f"Posted in category {chr(0x4E00 + i)}" for i in range(2000)]
    deduplicated_df = dedup_lines(
        documents([*variants, "\n".join(templated_lines), "\n".join(templated_lines)])
    ).orderBy("doc_id")
    assert [row.text for row in deduplicated_df.collect()] == [
        long_line,
        "",
        "",
        "",
        variants[-1],
        templated_lines[0],
        "",
    ]


@pytest.mark.parametrize(
    ("max_edits", "max_word_edits", "min_words"), [(1, 1, 5), (0, 2, 1)]
)
def test_word_level_dedup_matches_brute_force(
    documents, max_edits, max_word_edits, min_words
):
    """Each synthetic line is deliberately corrupted by applying random word and whitespace edits to an earlier one."""
    rng = np.random.default_rng(max_word_edits)
    vocabulary = ["a", "the", "that", "café", "🙂", "no\xa0break"]
    word_lists = [
        list(rng.choice(vocabulary, size)) for size in (1, 4, 5, 7, 8, 11, 12, 17)
    ]
    for _ in range(110):
        words = list(word_lists[rng.integers(len(word_lists))])
        for position in rng.integers(
            len(words) + 1, size=rng.integers(3 * max_word_edits + 1)
        ):
            words[position : position + rng.integers(2)] = rng.choice(
                vocabulary, rng.integers(2)
            )
        word_lists.append(words)
    spaced_lines = (
        rng.choice(["", "\t"]) + rng.choice([" ", "  ", "\t"]).join(words)
        for words in word_lists
        if words
    )
    lines = rng.permutation(sorted(set(spaced_lines))).tolist()

    def is_near_duplicate(line: str, other: str) -> bool:
        comparisons = [
            (line.encode().split(), other.encode().split(), min_words, max_word_edits),
            (line, other, 10, max_edits),
        ]
        return any(
            min(len(left), len(right)) >= min_length
            and edit_distance(left, right) <= max_distance
            for left, right, min_length, max_distance in comparisons
            if abs(len(left) - len(right)) <= max_distance
        )

    is_removed = [
        any(is_near_duplicate(line, other) for other in lines[:i])
        for i, line in enumerate(lines)
    ]
    thresholds = {
        "max_edits": max_edits,
        "max_word_edits": max_word_edits,
        "min_fuzzy_words": min_words,
    }
    expected = [
        (i, "" if is_removed[i] else line, 0, int(is_removed[i]))
        for i, line in enumerate(lines)
    ]
    assert_rows_equal(dedup_lines(documents(lines), **thresholds), expected)


def test_query_and_stage_remove_a_passage_that_differs_in_one_word(spark, tmp_path):
    # Synthetic data: a long passage, then variants with a word replaced, dropped or added, extra whitespace, two edits.
    prefix, suffix = (
        " ".join(f"w{i}" for i in range(start, start + 9000)) for start in (0, 9000)
    )
    texts = [
        f"{prefix} {middle} {suffix}"
        for middle in ("the", "that", "", "the very", "\tthe", "quite another")
    ]
    rows = [(i, text, "en", "test", len(text)) for i, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, corpus_pipeline.DOCUMENT_COLUMNS)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    deduplicated_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "n_near_lines"),
        list(enumerate([0, 1, 1, 1, 1, 0])),
    )
    assert_rows_equal(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path)),
        [rows[0], rows[-1]],
    )


def test_duplicate_rows_are_treated_as_one_document(spark):
    text = "a line of text\na line of text\na line of test"
    docs_df = spark.createDataFrame([(1, text)] * 3, "doc_id bigint, text string")
    assert_rows_equal(dedup_lines(docs_df), [(1, "a line of text", 1, 1)] * 3)


def test_handles_edge_case_rows(awkward):
    deduplicated_df = dedup_lines(awkward)
    expected = [
        (None, "", 1) if text and doc_id is None else (doc_id, text, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "n_exact_lines"), expected
    )
    assert_extra_columns_preserved(deduplicated_df)
    assert dedup_lines(awkward.limit(0)).collect() == []


def test_deduplicated_corpus_has_no_duplicate_lines(spark, data_dir):
    original_texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    deduplicated_df = queries.deduplicated_lines(spark, data_dir)
    assert "Python" not in get_physical_plan(deduplicated_df)
    rows = deduplicated_df.collect()
    input_lines = [
        line
        for text in original_texts.values()
        for line in (text or "").split("\n")
        if line.strip()
    ]
    output_lines = [
        line for row in rows for line in (row.text or "").split("\n") if line.strip()
    ]
    assert len(rows) == len(original_texts) and len(output_lines) == len(
        set(output_lines)
    )
    assert sum(row.n_exact_lines for row in rows) == len(input_lines) - len(
        set(input_lines)
    )
    assert sum(row.n_near_lines for row in rows) == len(
        set(input_lines) - set(output_lines)
    )
