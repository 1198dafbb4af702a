"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <data folder> <output folder>

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
returns exactly the columns of ``documents``, so extra input columns are dropped. Null text is treated as empty, and
empty input produces empty output.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.folders import materialize, materialized
from starlathe.llm import recipe
from starlathe.llm.line_dedup import dedup_lines
from starlathe.llm.simhash import drop_near_duplicates
from starlathe.llm.toxicity import score_toxicity
from starlathe.session import build_session

DOCUMENT_COLUMNS = list(recipe.CORPUS_TABLES["documents"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    scored_df = score_toxicity(docs, recipe.train_toxicity_model(spark, sf_dir))
    return scored_df.where(F.col("toxicity") < recipe.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one character or word edit of an earlier line, and drop documents that become blank."""
    deduped_df = dedup_lines(
        docs.select(DOCUMENT_COLUMNS), max_edits=1, max_word_edits=1
    )
    is_modified = F.col("n_exact_lines") + F.col("n_near_lines") > 0
    updated_df = deduped_df.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    )
    return updated_df.where(~is_modified | F.col("text").rlike(r"\S")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents per language to match the target mixture weights."""
    return recipe.build_language_mixture(docs.select(DOCUMENT_COLUMNS)).sample


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            # Exiting this block deletes the previous stage's output, which is no longer needed.
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the place of every piece")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
