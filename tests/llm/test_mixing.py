import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlathe.llm import queries, recipe
from starlathe.llm.mixing import fit_domain_classifier, fit_sampling_rates
from tests.comparison import get_physical_plan
from tests.llm.conftest import EDGE_CASE_ROWS, assert_extra_columns_preserved

# Synthetic domains with overlapping vocabularies.
WORDS = {
    "sea": "wave salt ship the of".split(),
    "law": "court oath writ the of".split(),
    "art": "oil hue the of".split(),
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return an imbalanced corpus with many short, ambiguous documents, and a domain classifier fitted on it."""
    rng = np.random.default_rng(0)
    domains = rng.choice(list(WORDS), 900, p=[0.7, 0.2, 0.1]).tolist()
    texts = [
        " ".join(rng.choice(WORDS[domain], rng.integers(1, 9))) for domain in domains
    ]
    rows = list(zip(range(len(texts)), texts, domains))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, topic string")
    return docs, fit_domain_classifier(docs, "topic", max_examples=500)


def test_expected_tokens_match_targets(corpus):
    docs, classifier = corpus
    mixture = fit_sampling_rates(
        docs, classifier, {"sea": 1, "law": 1, "art": 2, "unknown": 5}, token_share=1.5
    )
    rows = mixture.documents.collect()
    assert any(0.1 < row.posteriors["sea"] < 0.9 for row in rows)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert all(row.n_tokens == len(row.text.split()) for row in rows)

    token_budget = 1.5 * sum(row.n_tokens for row in rows)
    for domain, share in {"sea": 0.25, "law": 0.25, "art": 0.5}.items():
        expected = sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        assert expected == pytest.approx(mixture.expected_tokens[domain])
        assert expected == pytest.approx(share * token_budget, rel=0.01)
    copies = {row.doc_id: row.copies for row in rows if row.copies}
    assert Counter(row.doc_id for row in mixture.sample.collect()) == copies
    assert mixture.sample.columns == docs.columns
    assert not re.search(
        "EvalPython|InArrow|InPandas", get_physical_plan(mixture.sample)
    )


def test_infeasible_targets_clip_rates_to_bounds(corpus, caplog):
    mixture = fit_sampling_rates(*corpus, {"art": 1}, max_rate=2, tolerance=0.01)
    assert tuple(mixture.documents.agg(F.min("rate"), F.max("rate")).first()) == (0, 2)
    assert "misses its targets" in caplog.text


def test_underrepresented_domain_reduces_token_budget_and_preserves_weights(
    corpus, caplog
):
    mixture = fit_sampling_rates(
        *corpus, {"sea": 2, "law": 1, "art": 1}, min_token_share=0.05, max_rate=1
    )
    mixture_tokens = sum(mixture.expected_tokens.values())
    (corpus_tokens,) = mixture.documents.agg(F.sum("n_tokens")).first()
    assert 0.2 < mixture_tokens / corpus_tokens < 0.5
    domain_shares = {
        domain: tokens / mixture_tokens
        for domain, tokens in mixture.expected_tokens.items()
    }
    assert domain_shares == pytest.approx(
        {"sea": 0.5, "law": 0.25, "art": 0.25}, abs=0.01
    )
    assert "misses its targets" not in caplog.text


def test_token_budget_respects_min_token_share(corpus, caplog):
    mixture = fit_sampling_rates(
        *corpus, {"sea": 1, "art": 1}, min_token_share=0.8, max_rate=1, tolerance=0.01
    )
    (corpus_tokens,) = mixture.documents.agg(F.sum("n_tokens")).first()
    assert sum(mixture.target_tokens.values()) == pytest.approx(
        0.8 * corpus_tokens, rel=0.01
    )
    assert "misses its targets" in caplog.text


def test_classifier_learns_all_domains_with_null_doc_ids(corpus):
    null_id_docs = corpus[0].withColumn("doc_id", F.lit(None).cast("bigint"))
    assert fit_domain_classifier(
        null_id_docs, "topic", max_examples=200
    ).domains == sorted(WORDS)


def test_handles_edge_case_rows(corpus, awkward):
    _, classifier = corpus
    rates_df = fit_sampling_rates(
        awkward, classifier, {"sea": 1, "art": 1}, max_steps=3
    ).documents
    rows = rates_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.n_tokens == len((row.text or "").encode().split())
        assert sum(row.posteriors.values()) == pytest.approx(1, abs=0.01)
    assert_extra_columns_preserved(rates_df, "rate", "copies")
    assert (
        fit_sampling_rates(awkward.limit(0), classifier, {"sea": 1}).sample.collect()
        == []
    )

    untrained_classifier = fit_domain_classifier(
        awkward.withColumn("topic", F.lit(None)), "topic"
    )
    assert fit_sampling_rates(
        awkward, untrained_classifier, {"sea": 1}
    ).sample.count() == len(EDGE_CASE_ROWS)


def test_corpus_language_shares_match_domain_weights(spark, data_root):
    rows = queries.mixing_rates(spark, str(data_root / "sf0.01")).collect()
    token_budget = recipe.TOKEN_SHARE * sum(row.n_tokens for row in rows)
    assert np.mean([row[f"p_{row.lang}"] > 0.5 for row in rows]) > 0.95
    for language, weight in recipe.DOMAIN_WEIGHTS.items():
        language_tokens = sum(
            row.rate * row.n_tokens for row in rows if row.lang == language
        )
        assert language_tokens / token_budget == pytest.approx(weight, abs=0.02)
