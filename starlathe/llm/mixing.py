"""Resample a corpus to target domain weights under soft domain assignments, using only DataFrame functions.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the domains. A document
sampled at ``rate`` is expected to contribute ``rate * tokens * posterior`` tokens to each domain. Rates are fitted by
projected gradient descent on the squared error between those totals and the targets. Each step is one aggregation, and
only one value per domain is collected to the driver. Tokens are delimited by whitespace.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialize
from starlathe.llm.frames import (
    Materializer,
    bounded_sample,
    column,
    restore_columns,
    row_key,
    stash_columns,
    deterministic_uniform,
    workspace,
)

WORD_BUCKETS = 1 << 15
MAX_DOMAINS = 64

_SMOOTHING = 0.5
# Words are not independent. Capping the effective word count avoids overconfident posteriors for mixed documents.
_INDEPENDENT_WORDS = 8
_POSTERIOR_DIGITS = 3
_STEPS_PER_CHECKPOINT = 10
# A domain's last few tokens are in documents dominated by other domains, so a scaled-down mixture excludes them.
_USABLE_TOKEN_FRACTION = 0.98

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words.

    ``log_likelihoods`` has ``WORD_BUCKETS`` rows and one column per domain, up to ``MAX_DOMAINS``, so it stays
    within 17 MB regardless of the training data and can be broadcast.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    log_likelihoods: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Documents with their sampling rates, target and expected token counts per domain, and the resulting sample."""

    documents: DataFrame
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]
    sample: DataFrame


def fit_domain_classifier(
    labelled: DataFrame,
    domain_col: str,
    *,
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DomainClassifier:
    """Train a domain classifier on at most ``max_examples`` rows, sampled by a hash of their id and text.

    Rows with a null domain are skipped. Rows with null or duplicate ids are treated like any other example.
    """
    valid_rows = labelled.where(column(domain_col).isNotNull())
    all_buckets = labelled.sparkSession.range(WORD_BUCKETS).toDF("bucket")

    with workspace(labelled.sparkSession, "domains") as checkpoint:
        sampled = bounded_sample(valid_rows, max_examples, row_key(id_col, text_col))
        examples = sampled.select(
            column(domain_col).cast("string").alias("domain"),
            _words(text_col).alias("words"),
        )
        doc_counts = dict(examples.groupBy("domain").count().collect())
        if len(doc_counts) > MAX_DOMAINS:
            raise ValueError(
                f"{domain_col} has {len(doc_counts)} values; group them into at most {MAX_DOMAINS} domains."
            )
        domains = sorted(doc_counts)
        if not domains:
            return DomainClassifier([], [], all_buckets)

        domain_cols = _domain_columns(domains)
        words = examples.select("domain", F.explode("words").alias("word")).where(
            F.col("word") != ""
        )
        count_exprs = [
            F.count_if(F.col("domain") == domain).alias(name)
            for domain, name in zip(domains, domain_cols)
        ]
        word_counts = checkpoint(
            words.groupBy(_word_bucket(F.col("word")).alias("bucket")).agg(*count_exprs)
        )
        totals = word_counts.agg(*map(F.sum, domain_cols)).first()
        log_likelihoods = (
            F.log(
                (F.coalesce(name, F.lit(0)) + _SMOOTHING)
                / ((total or 0) + _SMOOTHING * WORD_BUCKETS)
            ).alias(name)
            for name, total in zip(domain_cols, totals)
        )
        table = materialize(
            all_buckets.join(word_counts, "bucket", "left").select(
                "bucket", *log_likelihoods
            )
        )
    return DomainClassifier(
        domains,
        [math.log(doc_counts[domain] / sum(doc_counts.values())) for domain in domains],
        table,
    )


def fit_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    token_share: float = 1.0,
    min_token_share: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    max_steps: int = 100,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Mixture:
    """Fit sampling rates from 0 to ``max_rate`` that allocate ``token_share`` of the corpus's tokens by ``weights``.

    ``documents`` is the input plus ``n_tokens``, per-domain ``posteriors``, ``rate`` and ``copies``, which is the rate
    rounded up or down by a hash of the row and ``seed``. ``sample`` repeats each input row ``copies`` times.

    If a domain cannot meet its target even at ``max_rate``, the whole mixture is scaled down until it can, preserving
    the weights. ``min_token_share`` is the lower limit; by default, the mixture is not scaled down.

    Weights for domains unknown to the classifier are ignored, and the rest are normalized to sum to 1. Domains without
    a weight get a target of 0. If no positive weight remains, every rate is 1. Fitting stops when the relative change
    in every total is within ``tolerance``. Infeasible targets yield the least-squares solution and log a warning. A
    text without words has no tokens, and its posterior is the prior. Duplicate rows each count and get the same result.
    """
    min_share = token_share if min_token_share is None else min_token_share
    if min([token_share, min_share, max_rate, *weights.values()]) < 0:
        raise ValueError(
            "Weights, token shares and the largest rate cannot be negative."
        )
    domains = classifier.domains
    domain_weights = [weights.get(domain, 0.0) for domain in domains]

    with workspace(docs.sparkSession, "mixing") as checkpoint:
        doc_posteriors = checkpoint(
            _compute_posteriors(
                docs.select(row_key(id_col, text_col), _words(text_col)), classifier
            )
        )
        # Documents with the same posterior share a gradient and a rate, so a hot domain aggregates to a few rows.
        posterior_groups = checkpoint(
            doc_posteriors.groupBy("posterior").agg(F.sum("all_tokens").alias("tokens"))
        )
        available = targets = expected = _sum_domain_tokens(
            rates := posterior_groups.withColumn("rate", F.lit(1.0)), len(domains)
        )
        if sum(domain_weights) and sum(available):
            effective_share = min(
                token_share,
                max(
                    min_share, _max_feasible_share(available, domain_weights, max_rate)
                ),
            )
            targets = [
                effective_share * sum(available) * weight / sum(domain_weights)
                for weight in domain_weights
            ]
            initial_rates = posterior_groups.withColumn(
                "rate", F.lit(float(min(effective_share, max_rate)))
            )
            rates, expected = _run_gradient_descent(
                initial_rates,
                available,
                targets,
                max_rate,
                tolerance,
                max_steps,
                checkpoint,
            )
        doc_rates = materialize(
            doc_posteriors.drop("all_tokens").join(rates.drop("tokens"), "posterior")
        )

    if sum(
        abs(estimate - target) for estimate, target in zip(expected, targets)
    ) > 10 * tolerance * sum(targets):
        _log.warning(
            "The mixture misses its targets for %s: %s instead of %s tokens.",
            domains,
            expected,
            targets,
        )
    copies = F.floor(
        F.col("rate") + deterministic_uniform(F.lit(seed), F.col("doc"))
    ).cast("int")
    posteriors = F.map_from_arrays(
        F.lit(list(domains)).cast("array<string>"), "posterior"
    )
    output_cols = {
        "n_tokens": F.col("n_tokens"),
        "posteriors": posteriors,
        "rate": F.col("rate"),
        "copies": copies,
    }
    joined = stash_columns(docs, doc=row_key(id_col, text_col)).join(doc_rates, "doc")
    return Mixture(
        documents=restore_columns(joined, docs.columns, output_cols),
        target_tokens=dict(zip(domains, targets)),
        expected_tokens=dict(zip(domains, expected)),
        sample=restore_columns(
            joined.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))),
            docs.columns,
            {},
        ),
    )


def _words(text_col: str) -> Column:
    """Split on whitespace. The array is never empty: blank text and leading or trailing whitespace yield ``""``."""
    return F.split(F.coalesce(column(text_col).cast("string"), F.lit("")), r"\s+")


def _word_bucket(word: Column) -> Column:
    return F.when(word != "", F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)))


def _domain_columns(domains: Sequence[str]) -> list[str]:
    return [f"domain_{index}" for index in range(len(domains))]


def _compute_posteriors(
    keyed_words: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return each distinct ``doc`` with its ``posterior``, ``n_tokens`` and ``all_tokens`` (summed over duplicates).

    A document's words are aggregated map-side, so only one small row per document is shuffled.
    """
    domain_cols = _domain_columns(classifier.domains)
    words = keyed_words.toDF("doc", "words").select("doc.*", "words")
    key_cols = words.columns[:-1]
    doc_stats = (
        words.select(*key_cols, F.posexplode("words").alias("position", "word"))
        .withColumn("bucket", _word_bucket(F.col("word")))
        .join(F.broadcast(classifier.log_likelihoods), "bucket", "left")
        .groupBy(*key_cols)
        .agg(
            F.count("bucket").alias("all_tokens"),
            (F.count("bucket") / F.count_if(F.col("position") == 0))
            .cast("bigint")
            .alias("n_tokens"),
            *(F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in domain_cols),
        )
    )
    effective_length = F.least("n_tokens", F.lit(_INDEPENDENT_WORDS))
    odds = [
        F.exp(prior + effective_length * F.col(name))
        for prior, name in zip(classifier.log_priors, domain_cols)
    ]
    scored = doc_stats.withColumn("odds", F.array(*odds).cast("array<double>"))

    def normalize(total: Column) -> Column:
        return F.transform("odds", lambda x: F.round(x / total, _POSTERIOR_DIGITS))

    posterior = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x, normalize)
    return scored.select(
        F.struct(*key_cols).alias("doc"),
        "n_tokens",
        "all_tokens",
        posterior.alias("posterior"),
    )


def _sum_domain_tokens(rates: DataFrame, num_domains: int) -> list[float]:
    sampled_tokens = F.col("rate") * F.col("tokens")
    totals = [
        F.sum(sampled_tokens * F.col("posterior")[domain])
        for domain in range(num_domains)
    ]
    return [total or 0.0 for total in rates.agg(*totals).first()] if totals else []


def _max_feasible_share(
    available: Sequence[float], weights: Sequence[float], max_rate: float
) -> float:
    """Return the largest share of the corpus's tokens at which every domain can meet its target."""
    token_budget = min(
        tokens * sum(weights) / weight
        for tokens, weight in zip(available, weights)
        if weight
    )
    return (
        _USABLE_TOKEN_FRACTION * max_rate * token_budget / sum(available)
        if token_budget
        else 0.0
    )


def _run_gradient_descent(
    rates: DataFrame,
    available: Sequence[float],
    targets: Sequence[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
    checkpoint: Materializer,
) -> tuple[DataFrame, list[float]]:
    """Minimize the sum of ``(expected - target) ** 2 / available`` over the domains.

    Dividing each rate's gradient by its token count bounds the curvature by 1, so a step size of 1 never overshoots.
    """
    expected = _sum_domain_tokens(rates, len(targets))
    for step in range(1, max_steps + 1):
        residuals = [
            (estimate - target) / (total or 1)
            for estimate, target, total in zip(expected, targets, available)
        ]
        gradient = sum(
            F.col("posterior")[domain] * residual
            for domain, residual in enumerate(residuals)
        )
        rates = rates.withColumn(
            "rate",
            F.least(F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)),
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates = checkpoint(rates)
        previous, expected = expected, _sum_domain_tokens(rates, len(targets))
        if all(
            abs(curr - prev) <= tolerance * curr
            for curr, prev in zip(expected, previous)
        ):
            break
    return rates, expected
