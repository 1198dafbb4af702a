import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starlathe.folders import materialize
from starlathe.llm.recipe import read_corpus_table


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def test_each_stage_processes_previous_stage_output(spark, data_root, caplog):
    corpus_dir = str(data_root / "sf0.01")
    corpus = read_corpus_table(spark, corpus_dir, "documents")
    # Some low-quality documents are labelled toxic even though they no longer contain an insult.
    labels = read_corpus_table(spark, corpus_dir, "labels").where("quality = 1")
    labelled_rows = corpus.join(labels, "doc_id").where("lang = 'en'").collect()
    toxic_ids, clean_ids = (
        {row.doc_id for row in labelled_rows if row.toxic == label} for label in (1, 0)
    )

    # Synthetic documents: an original, an exact duplicate, a near-duplicate only SimHash detects, and one sharing a line.
    lines = [" ".join(f"w{line}x{word}" for word in range(40)) for line in range(3)]
    texts = [
        "\n".join(lines),
        "\n".join(lines),
        " ".join(lines).upper(),
        f"{lines[0]}!\nand a line of its own",
    ]
    synthetic_rows = [
        (10_000 + i, text, "en", "test", len(text)) for i, text in enumerate(texts)
    ]
    docs, outputs = (
        corpus.union(spark.createDataFrame(synthetic_rows, corpus.schema)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        outputs[name] = {row.doc_id: row for row in docs.collect()}
        assert name == "packing" or docs.dtypes == corpus.dtypes

    assert (
        not toxic_ids & outputs["toxicity"].keys()
        and clean_ids <= outputs["toxicity"].keys()
    )
    assert 10_001 not in outputs["line_dedup"] and outputs["line_dedup"][10_003][
        1::3
    ] == ("and a line of its own", 21)
    assert outputs["line_dedup"].keys() - outputs["simhash_near_dedup"].keys() >= {
        10_002
    }
    assert 10_000 in outputs["simhash_near_dedup"]
    assert (
        outputs["packing"].keys()
        == outputs["mixing"].keys()
        < outputs["simhash_near_dedup"].keys()
    )
    assert "misses its targets" not in caplog.text


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows(spark, folder, awkward, name):
    language = F.when(F.col("doc_id") > 2, "en")
    null_col = F.lit(None)
    docs = awkward.withColumns(
        {
            "lang": language,
            "source": null_col.cast("string"),
            "n_chars": null_col.cast("bigint"),
        }
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.collect()
    assert name == "packing" or result.columns == corpus_pipeline.DOCUMENT_COLUMNS


def test_empty_corpus_produces_no_sequences(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        read_corpus_table(spark, folder, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
