"""Compare the corpus queries that can be expressed in SQL with their reference SQL."""

import pytest

from starlathe.llm import queries, sql
from tests.comparison import assert_matches_sql

pytestmark = pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_lines, sql.LINE_DEDUP_SQL),
        (queries.repetition_verdicts, sql.REPETITION_CHECK_SQL),
    ],
    ids=["lines", "repetition"],
)

# Synthetic texts with duplicate lines and deliberate near-duplicates at edit distance 1 or 2.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\x0b\n \n",
    "the café is open\nthe cafe is open\nthe cafe is open",
    "he café is open\n\nthe café is open🙂\nthe café is oben!\nstep 1\nstep 2",
    "to be or not to be or not to be\nstep 1\nto be # or | not",
]


def test_matches_sql_on_corpus(spark, data_root, query, statement):
    corpus_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, corpus_dir), statement, corpus_dir)


def test_matches_sql_on_edge_case_texts(spark, documents, tmp_path, query, statement):
    documents(EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(query(spark, str(tmp_path)), statement, str(tmp_path))
