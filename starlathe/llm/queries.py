"""Named queries that run each corpus operator with production settings on a full table from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm import pii, recipe
from starlathe.llm.chat import format_conversations
from starlathe.llm.embedding_dedup import cluster_embeddings
from starlathe.llm.line_dedup import dedup_lines
from starlathe.llm.recipe import read_corpus_table
from starlathe.llm.repetition import measure_repetition
from starlathe.llm.secret_scan import BASE_RULES, find_secrets
from starlathe.llm.simhash import simhash_groups
from starlathe.llm.spans import count_base_spans, format_spans
from starlathe.llm.tokens import tokenizer_path
from starlathe.llm.toxicity import score_toxicity


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plain and obfuscated PII spans, with counts and a digest of the plain spans."""
    return _build_span_report(
        pii.find_pii(_read_documents(spark, data_dir)), "pii_spans", pii.KINDS
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.9
) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster, and whether deduplication retains it."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=min_cosine
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, max_distance: int = 3
) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash_groups(
        _read_documents(spark, data_dir), max_distance=max_distance
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, contributing terms, and whether it was held out from training."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), recipe.train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("toxic_terms", ",").alias("terms"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return recipe.build_packing_manifest(
        _read_documents(spark, data_dir), tokenizer_dir
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, max_edits: int = 1, max_word_edits: int = 1
) -> DataFrame:
    """Return each document's text after line deduplication, with counts of the exact and near duplicates removed."""
    return dedup_lines(
        _read_documents(spark, data_dir),
        max_edits=max_edits,
        max_word_edits=max_word_edits,
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes the repetition rules, and the ratios those rules check."""
    metrics_df = measure_repetition(_read_documents(spark, data_dir)).drop("text")
    share_cols = [name for name in metrics_df.columns if name.endswith("_share")]
    return metrics_df.select(*metrics_df.drop(*share_cols).columns, *share_cols)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the spans matched by the base rules."""
    return _build_span_report(
        find_secrets(_read_documents(spark, data_dir)),
        "secret_spans",
        [rule.kind for rule in BASE_RULES],
    )


def chat_examples(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Convert each conversation to a fine-tuning example with formatted text, token ids and a loss mask."""
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(
        turns_df, tokenizer_path(recipe.CHAT_TOKENIZER, tokenizer_dir)
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, language posteriors, sampling rate and number of copies in the mixture."""
    rates_df = recipe.build_language_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).documents
    posteriors = (
        F.coalesce(rates_df.posteriors[name], F.lit(0.0)).alias(f"p_{name}")
        for name in recipe.DOMAIN_WEIGHTS
    )
    return rates_df.select(
        "doc_id", "lang", "source", "n_tokens", *posteriors, "rate", "copies"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(
    scanned_df: DataFrame, spans_col: str, kinds: Sequence[str]
) -> DataFrame:
    spans = F.col(spans_col)
    return scanned_df.select(
        "doc_id",
        *(count_base_spans(spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(spans, lambda span: span.base), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
