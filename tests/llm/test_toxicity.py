"""Tests for toxicity scoring. All insults and example sentences are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlathe.llm import queries, recipe
from starlathe.llm.lexicon import ContextRules, FuzzyLexicon, allowed_edits
from starlathe.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.brute_force import edit_distance_with_transpositions
from tests.llm.conftest import EDGE_CASE_ROWS, assert_extra_columns_preserved

INSULTS = ["nitwit", "blockhead", "dunce", "nincompoop"]
NEUTRAL_WORDS = "the a dance river went over under green stone ounce house and then we saw it".split()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=11), max_size=12),
    st.lists(st.text("abcé", max_size=12)),
)
def test_fuzzy_lexicon_finds_nearest_term(terms, random_words):
    lexicon = FuzzyLexicon(terms)
    transposed = [
        term[:i] + term[i : i + 2][::-1] + term[i + 2 :]
        for term in terms
        for i in (0, 3)
    ]
    for word in [
        *random_words,
        *transposed,
        *(term[1:] + "a" for term in terms),
        *(term[:3] + term[4:] for term in terms),
    ]:
        distances = (
            (edit_distance_with_transpositions(word, term), term) for term in terms
        )
        matches = (
            candidate
            for candidate in distances
            if candidate[0] <= allowed_edits(candidate[1])
        )
        assert lexicon.nearest(word) == min(matches, default=None)


@pytest.mark.parametrize(
    ("text", "factor"),
    [
        ("what a dunce", 1.0),
        ("you are a dunce", 1.5),
        ('the sign read "you dunce" in red', 0.25),
        ("they called the boy a dunce", 0.4),
        ("the word “dunce” is old", 0.1),
        ('"fine" you dunce "fine"', 1.5),
        ("it's a dunce, isn't it", 1.0),
    ],
)
def test_context_rules_distinguish_mention_from_use(text, factor):
    assert list(ContextRules().uses(text, {"dunce"})) == [("dunce", factor)]


def test_learned_lexicon_flags_misspellings_but_not_similar_words_or_quotations(
    spark, documents
):
    rng = np.random.default_rng(0)
    toxic_flags = [i % 5 == 0 for i in range(300)]
    word_lists = (
        [*rng.choice(NEUTRAL_WORDS, 30), *rng.choice(INSULTS, 2 * is_toxic)]
        for is_toxic in toxic_flags
    )
    labels = spark.createDataFrame(
        list(enumerate(map(int, toxic_flags))), "doc_id bigint, toxic int"
    )
    model = fit_toxicity(
        documents([" ".join(rng.permutation(words)) for words in word_lists]),
        labels,
        max_examples=250,
    )
    assert set(model.trust) == set(INSULTS)

    expected_terms = {
        "you N1TW!T and blokhed": ["blockhead", "nitwit"],
        "such a nincompup, such a nіtwitt": ["nincompoop", "nitwit"],
        "you nitiwt, you blockheeeeeead": ["blockhead", "nitwit"],
        "we dance and dance for an ounce": None,
        'the words "nitwit" and "dunce" are insults': None,
    }
    for row in score_toxicity(documents(list(expected_terms)), model).collect():
        assert (row.toxic_terms if row.toxicity >= 0.5 else None) == expected_terms[
            row.text
        ]


def test_matches_obfuscated_short_terms_but_not_similar_benign_words(spark, documents):
    rng = np.random.default_rng(0)
    toxic_flags = [i % 5 == 0 for i in range(300)]
    benign_words = [*NEUTRAL_WORDS, "scam"]
    insults = ["scum", "oaf"]
    word_lists = (
        [*rng.choice(benign_words, 30), *rng.choice(insults, 2 * is_toxic)]
        for is_toxic in toxic_flags
    )
    labels = spark.createDataFrame(
        list(enumerate(map(int, toxic_flags))), "doc_id bigint, toxic int"
    )
    model = fit_toxicity(
        documents([" ".join(rng.permutation(words)) for words in word_lists]), labels
    )

    # Synthetic inputs: deliberately misspelled insults and benign words with similar spellings.
    expected_terms = {
        **dict.fromkeys(
            ["sc*m", "skum", "scumm", "scuuum", "sucm", "s**m", "5cuuummm"], ["scum"]
        ),
        **dict.fromkeys(["o*f", "oaaaaf", "0aaafff"], ["oaf"]),
        **dict.fromkeys(["scam", "oak", "of", "loaf"], []),
    }
    assert {
        row.text: row.toxic_terms
        for row in score_toxicity(documents(list(expected_terms)), model).collect()
    } == expected_terms


def test_handles_edge_case_rows(spark, awkward, documents):
    label_rows = [(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (5, 0), (99, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    scored_df = score_toxicity(awkward, fit_toxicity(awkward, labels))
    assert [0 <= row.toxicity <= 1 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(scored_df, "toxicity")

    seed_only_model = fit_toxicity(
        awkward.limit(0), labels.limit(0), seed_terms=["Dunce"]
    )
    scores = score_toxicity(
        documents(["you dunse", "hello", None]), seed_only_model
    ).collect()
    assert [row.toxicity >= 0.5 for row in scores] == [True, False, False]
    assert score_toxicity(awkward.limit(0), seed_only_model).collect() == []


def test_accuracy_on_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labelled_df = queries.toxicity_scores(spark, corpus_dir).join(
        recipe.read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.where("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.93 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    corpus_dir = str(data_root / "sf0.001")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_label = F.when(recipe.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = recipe.read_corpus_table(spark, corpus_dir, "labels")
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert recipe.train_toxicity_model(
        spark, str(tmp_path)
    ) == recipe.train_toxicity_model(spark, corpus_dir)
