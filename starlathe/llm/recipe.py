"""Production settings for the corpus operators, shared by the named queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.llm.mixing import Mixture, fit_domain_classifier, fit_sampling_rates
from starlathe.llm.packing import tokenize_and_split, pack_pieces
from starlathe.llm.tokens import tokenizer_path
from starlathe.llm.toxicity import ToxicityModel, fit_toxicity
from starlathe.schemas import Columns, to_ddl

CORPUS_TABLES: dict[str, Columns] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

TOXICITY_THRESHOLD = 0.5
NUM_FOLDS = 5

# The mixture is weighted by language, which a classifier can predict from text. Documents are never upsampled, so it
# retains less than TOKEN_SHARE when the scarcest language cannot fill its quota, but at least MIN_TOKEN_SHARE.
DOMAIN_COLUMN = "lang"
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}
TOKEN_SHARE = 0.7
MIN_TOKEN_SHARE = 0.4
MAX_RATE = 1.0

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, using its declared schema, if any, to avoid a schema inference job."""
    reader = (
        spark.read.schema(to_ddl(CORPUS_TABLES[name]))
        if name in CORPUS_TABLES
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout fold excluded from training. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout fold."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    return fit_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def build_language_mixture(docs: DataFrame) -> Mixture:
    """Train a language classifier on a labelled sample, then resample all documents to match ``DOMAIN_WEIGHTS``."""
    classifier = fit_domain_classifier(docs, DOMAIN_COLUMN)
    return fit_sampling_rates(
        docs,
        classifier,
        DOMAIN_WEIGHTS,
        token_share=TOKEN_SHARE,
        min_token_share=MIN_TOKEN_SHARE,
        max_rate=MAX_RATE,
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = tokenize_and_split(
        docs, tokenizer_file, end_id=END_OF_DOCUMENT, capacity=SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )
