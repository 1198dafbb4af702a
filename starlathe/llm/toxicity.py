"""Toxicity scoring with a learned lexicon and fuzzy matching for misspellings.

Training has three steps. First, the lexicon is built from word occurrences in the labelled texts. Second, the
vocabulary is matched against the lexicon's automaton to find which edit-distance neighbors of a term are benign (such
as "closer" for "loser") and to estimate a prior for unseen neighbors. Third, logistic regression maps a text's evidence
(the context-weighted sum of its matches) to a probability. Scoring is a single pass over the texts with no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.llm.batches import map_texts
from starlathe.llm.frames import (
    Materializer,
    bounded_sample,
    column,
    sanitize_text,
    with_struct_fields,
    workspace,
)
from starlathe.llm.lexicon import (
    ContextRules,
    FuzzyLexicon,
    normalize_text,
    extract_words,
)

# Prior log-odds that a word, a stem or a caller-supplied seed term is abusive.
_WORD_PRIOR = math.log(1e-3)
_STEM_PRIOR = math.log(1e-5)
_SEED_PRIOR = math.log(100)
_STEM_CHARS = range(3, 9)
# Probability that a text is toxic given that it contains an abusive word.
_TERM_PRECISION = 0.95
# Smoothing for each term's trust score: the pseudo-count of neighbors and the fraction assumed to be abusive.
_IMAGINED_NEIGHBORS, _NEIGHBOR_TRUST = 2, 0.9
_NEIGHBORS_PER_TERM = 20
# Prior means of the intercept, evidence weight and evidence density weight. They regularize fits on few labels.
_PRIOR_COEFFICIENTS = (-5.0, 3.0, 3.0)
_PADDING_WORDS = 50
_WORD_CACHE_SIZE = 500_000
_EVIDENCE_SCHEMA = "evidence double, n_words bigint, terms array<string>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size is bounded by ``max_terms``, so it can be serialized with each task.

    ``log_odds`` holds the log-odds that each term or known neighbor is abusive. ``trust`` holds, for each term, the
    probability that an unseen neighbor is abusive.
    """

    log_odds: Mapping[str, float]
    trust: Mapping[str, float]
    context: ContextRules = ContextRules()
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    seed_terms: Iterable[str] = (),
    context: ContextRules = ContextRules(),
    max_examples: int = 12_000,
    max_terms: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_examples`` labels, sampled by id hash. Features come only from the text.

    The lexicon contains the ``max_terms`` most predictive words plus ``seed_terms``, single words known to be abusive.
    Labels with a null value, a null id or no matching document are skipped. An id or text is toxic if any of its labels
    is nonzero. Texts are deduplicated, and if several share an id, the one that sorts last is used. Unless both classes
    have examples, only the seed terms are used.
    """
    seeds = sorted({normalize_text(term) for term in seed_terms})
    valid_labels = labels.select(
        column(id_col).alias("id"),
        (column(label_col).cast("double") != 0).alias("toxic"),
    ).dropna()
    sampled_labels = bounded_sample(valid_labels, max_examples, F.col("id"))
    labelled = docs.select(
        column(id_col).alias("id"), column(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    texts = labelled.groupBy("id").agg(
        F.max("text").alias("text"), F.max("toxic").alias("toxic")
    )

    with workspace(docs.sparkSession, "toxicity") as materialize:
        examples = materialize(
            texts.groupBy(sanitize_text("text").alias("text")).agg(
                F.max("toxic").alias("toxic")
            )
        )
        vote_weights = _compute_vote_weights(examples)
        vocabulary = materialize(_build_vocabulary(examples, vote_weights))
        log_odds = _select_terms(vocabulary, vote_weights, max_terms, materialize)
        log_odds |= {seed: max(_SEED_PRIOR, log_odds.get(seed, 0.0)) for seed in seeds}
        model = _build_model_with_neighbors(
            vocabulary, log_odds, _NEIGHBORS_PER_TERM * max_terms, context
        )
        return (
            replace(model, coefficients=_calibrate(examples, model, vote_weights))
            if vote_weights[True]
            else model
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and ``toxic_terms``, the sorted terms found by exact or fuzzy matching.

    Null and empty texts get the same low score as a text with no matches. Rows are scored independently.
    """
    matcher = _TermMatcher(model)

    def score_batch(texts: pa.Array) -> list[tuple]:
        results = [matcher.evidence(text) for text in texts.to_pylist()]
        return [
            (
                _logistic(
                    np.dot(model.coefficients, _compute_features(evidence, n_words))
                ),
                terms,
            )
            for evidence, n_words, terms in results
        ]

    return with_struct_fields(
        docs,
        map_texts(
            sanitize_text(text_col),
            score_batch,
            "toxicity double, toxic_terms array<string>",
        ),
    )


class _TermMatcher:
    """Matches texts against the lexicon, caching unmatched words to avoid repeated lookups."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._lexicon = FuzzyLexicon(model.trust)
        self._harmless: set[str] = set()

    def evidence(
        self, text: str, held_out_vote: float = 0.0
    ) -> tuple[float, int, list[str]]:
        """Return the total match weight, the word count and the terms likely to be present.

        For a training text, pass its own vote as ``held_out_vote``. It is subtracted to give a leave-one-out estimate.
        """
        if len(self._harmless) > _WORD_CACHE_SIZE:
            self._harmless.clear()
        words = extract_words(text := normalize_text(text))
        weights, terms = {}, set()
        for word in set(words) - self._harmless:
            if match := self._lexicon.match(word):
                weights[word] = self._weight(word, *match, held_out_vote)
                terms.update([match[1]] if weights[word] >= 0.5 else [])
            else:
                self._harmless.add(word)
        occurrences = self._model.context.uses(text, weights.keys()) if weights else ()
        return (
            math.fsum(weights[word] * factor for word, factor in occurrences),
            len(words),
            sorted(terms),
        )

    def _weight(
        self, word: str, edit_distance: int, term: str, held_out_vote: float
    ) -> float:
        log_odds = self._model.log_odds
        if word == term:
            return _logistic(log_odds[term] - held_out_vote)
        if word in log_odds:
            return _logistic(log_odds[term]) * _logistic(log_odds[word] - held_out_vote)
        return _logistic(log_odds[term]) * (
            self._model.trust[term] if edit_distance else 1.0
        )


def _compute_vote_weights(examples: DataFrame) -> dict[bool, float]:
    """Return the log-likelihood ratio (vote) that one toxic or clean text adds to the log-odds of each of its words.

    A benign word falls in a toxic text with probability equal to the toxic fraction of all characters. For an abusive
    word, that probability is ``_TERM_PRECISION``.
    """
    char_counts = dict(examples.groupBy("toxic").agg(F.sum(F.length("text"))).collect())
    if not (char_counts.get(True) and char_counts.get(False)):
        return {True: 0.0, False: 0.0}
    base_rate = min(char_counts[True] / sum(char_counts.values()), 0.5)
    return {
        True: math.log(_TERM_PRECISION / base_rate),
        False: math.log((1 - _TERM_PRECISION) / (1 - base_rate)),
    }


def _build_vocabulary(
    examples: DataFrame, vote_weights: Mapping[bool, float]
) -> DataFrame:
    """Return each ``word`` with the sum of its ``votes``.

    Near-duplicates of a toxic text would make all of its rare words look abusive. To prevent this, toxic texts count as
    a single vote for a word when its first occurrence has the same preceding word.
    """

    def extract_first_occurrences(texts: pa.Array) -> list[tuple]:
        reversed_words = (
            extract_words(normalize_text(text))[::-1] for text in texts.to_pylist()
        )
        predecessor_maps = (
            dict(zip(words, words[1:] + words[:1])) for words in reversed_words
        )
        return [
            (list(predecessors), list(predecessors.values()))
            for predecessors in predecessor_maps
        ]

    first_occurrences = map_texts(
        F.col("text"),
        extract_first_occurrences,
        "word array<string>, after array<string>",
    )
    tokenized = examples.select("toxic", F.inline(F.array(first_occurrences)))
    bigrams = tokenized.select("toxic", F.inline(F.arrays_zip("word", "after")))
    bigram_counts = bigrams.groupBy(
        "word", F.when(F.col("toxic"), F.col("after")).alias("toxic_after")
    ).count()
    vote = F.when(
        F.col("toxic_after").isNull(), F.col("count") * vote_weights[False]
    ).otherwise(vote_weights[True])
    return bigram_counts.groupBy("word").agg(F.round(F.sum(vote), 6).alias("votes"))


def _select_terms(
    vocabulary: DataFrame,
    vote_weights: Mapping[bool, float],
    max_terms: int,
    materialize: Materializer,
) -> dict[str, float]:
    """Return the top ``max_terms`` words that are more likely abusive than not, mapped to their log-odds.

    Inflection splits a term's evidence across many rare forms, so each word also votes once for each of its stems. A
    word with a positive vote total can then inherit the log-odds of a stem.
    """
    has_positive_votes = F.col("votes") > 0
    prefixes = (
        F.when(F.length("word") >= length, F.left("word", F.lit(length)))
        for length in _STEM_CHARS
    )
    stems = vocabulary.withColumn(
        "stem", F.explode(F.array_compact(F.array(*prefixes)))
    )
    stem_log_odds = (
        F.count_if(has_positive_votes) * vote_weights[True]
        + F.count_if(~has_positive_votes) * vote_weights[False]
        + _STEM_PRIOR
    )
    abusive_stems = materialize(
        stems.groupBy("stem")
        .agg(stem_log_odds.alias("log_odds"))
        .where(F.col("log_odds") > 0)
    )
    stem_scores = (
        stems.where(has_positive_votes)
        .join(abusive_stems, "stem")
        .select("word", "log_odds")
    )
    word_scores = vocabulary.select(
        "word", (F.col("votes") + _WORD_PRIOR).alias("log_odds")
    ).where(F.col("log_odds") > 0)
    candidates = (
        word_scores.union(stem_scores)
        .groupBy("word")
        .agg(F.max("log_odds").alias("log_odds"))
    )
    return dict(
        candidates.orderBy(F.desc("log_odds"), "word").limit(max_terms).collect()
    )


def _build_model_with_neighbors(
    vocabulary: DataFrame,
    log_odds: dict[str, float],
    max_neighbors: int,
    context: ContextRules,
) -> ToxicityModel:
    """Build a model that scores edit-distance neighbors by their own votes, keeping the largest absolute totals."""
    lexicon = FuzzyLexicon(log_odds)

    def find_nearest_terms(words: pa.Array) -> list[str | None]:
        return [match and match[1] for match in map(lexicon.match, words.to_pylist())]

    matches = vocabulary.withColumn(
        "term",
        F.explode(F.array(map_texts(F.col("word"), find_nearest_terms, "string"))),
    )
    ranked = matches.where(F.col("term") != F.col("word")).orderBy(
        F.abs("votes").desc(), "word"
    )
    neighbors = ranked.limit(max_neighbors).collect()

    abusive_flags = defaultdict(list)
    for _, votes, term in neighbors:
        abusive_flags[term].append(votes > 0)
    pseudo_count = _IMAGINED_NEIGHBORS * _NEIGHBOR_TRUST
    trust = {
        term: (sum(abusive_flags[term]) + pseudo_count)
        / (len(abusive_flags[term]) + _IMAGINED_NEIGHBORS)
        for term in log_odds
    }
    neighbor_log_odds = {
        word: math.log(trust[term] / (1 - trust[term])) + votes
        for word, votes, term in neighbors
    }
    return ToxicityModel(neighbor_log_odds | log_odds, trust, context)


def _calibrate(
    examples: DataFrame, model: ToxicityModel, vote_weights: Mapping[bool, float]
) -> tuple[float, ...]:
    """Fit a two-feature logistic regression with a unit Gaussian prior, using Newton's method."""
    matcher = _TermMatcher(model)

    def compute_class_evidence(is_toxic: bool) -> DataFrame:
        def match_batch(texts: pa.Array) -> list[tuple]:
            return [
                matcher.evidence(text, vote_weights[is_toxic])
                for text in texts.to_pylist()
            ]

        evidence_struct = map_texts(F.col("text"), match_batch, _EVIDENCE_SCHEMA)
        return (
            examples.where(F.col("toxic") == is_toxic)
            .select("toxic", F.inline(F.array(evidence_struct)))
            .drop("terms")
        )

    rows = sorted(
        compute_class_evidence(True).union(compute_class_evidence(False)).collect()
    )
    features = np.array(
        [_compute_features(evidence, n_words) for _, evidence, n_words in rows]
    )
    labels = np.array([row.toxic for row in rows], float)
    prior = np.array(_PRIOR_COEFFICIENTS)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.sum((coefficients - prior) ** 2) / 2
        )

    weights = prior
    for _ in range(50):
        predictions = _logistic(features @ weights)
        hessian = (features.T * predictions * (1 - predictions)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, features.T @ (predictions - labels) + weights - prior
        )
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def _compute_features(evidence: float, n_words: int) -> tuple[float, float, float]:
    return (
        1.0,
        math.log1p(evidence),
        math.log1p(100 * evidence / (n_words + _PADDING_WORDS)),
    )


def _logistic(log_odds: float | np.ndarray) -> float | np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
