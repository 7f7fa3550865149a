"""Test that each pipeline stage removes or modifies only the injected records it targets."""

import hashlib

import corpus_pipeline
from pixlex.llm.tables import TABLES
from pixlex.workspace import materialize
from tests.llm.samples import generate_text, stored, add_conflicting_columns
from tests.samples import make_df
from tests.support import tuples


def write_data_folder(spark, output_dir, **tables) -> str:
    for name, rows in tables.items():
        make_df(spark, rows, TABLES[name]).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    # The insult and the email address are synthetic.
    toxic = {
        doc_id: f"{generate_text(9, doc_id)} blarg {generate_text(9, -doc_id - 1000)} blarg"
        for doc_id in range(100, 130)
    }
    clean = {doc_id: generate_text(40, doc_id) for doc_id in range(200, 300)} | {
        1: None,
        2: "",
        3: generate_text(30_000, 3),
    }
    injected = {
        300: clean[200],
        301: f"{clean[201]} more",
        302: f"{generate_text(80, 4)} {generate_text(30, 5)}",
    }
    injected[303] = "to a@example.org"
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in (toxic | clean | injected).items()
    ]
    labels = [(doc_id, None, int(doc_id in toxic)) for doc_id in toxic | clean]
    input_dir = write_data_folder(
        spark,
        tmp_path,
        documents=[*rows, rows[40]],
        labels=labels,
        benchmark=[(1, generate_text(30, 5))],
    )

    docs_df, expected = spark.read.parquet(f"{input_dir}/documents.parquet"), {
        row[0]: row for row in rows
    }
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], [toxic, [300, 301], [302], []]
    ):
        docs_df = materialize(stage(spark, add_conflicting_columns(docs_df), input_dir))
        expected = {
            doc_id: row for doc_id, row in expected.items() if doc_id not in dropped_ids
        }
        expected |= (
            {303: (303, "[REMOVED] [EMAIL]", None, "web", 17)} if name == "pii" else {}
        )
        assert (
            docs_df.dtypes
            == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        )
        assert sorted(tuples(docs_df)) == sorted(
            [*expected.values(), *[rows[40]] * (name == "toxicity")]
        )

    encoded_df = corpus_pipeline.encode_tokens(
        spark, add_conflicting_columns(docs_df), input_dir
    )
    digests = {
        doc_id: hashlib.sha256((row[1] or "").encode()).hexdigest()
        for doc_id, row in expected.items()
    }
    assert dict(tuples(encoded_df, "doc_id", "decoded_sha256")) == digests


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()


def test_pipeline_deduplicates_decontaminates_and_retains_most_sample_documents(
    spark, data_dir
):
    texts = dict(stored(data_dir, "documents", "doc_id", "text"))
    items = stored(data_dir, "benchmark", "text")
    retained_texts = [
        texts[doc_id]
        for (doc_id,) in tuples(corpus_pipeline.run(spark, data_dir), "doc_id")
    ]
    assert len(set(retained_texts)) == len(retained_texts) > 0.7 * len(texts)
    assert not any(item in text for (item,) in items for text in retained_texts)
