"""Convert raw documents to training token IDs: filter, deduplicate, decontaminate, sanitise and encode.

Each stage takes the full output of the previous stage and reads any labels or benchmark items it needs from the data
directory ``sf_dir``. Every stage except the last returns only the columns of the ``documents`` table. Null and empty
texts, and rows with nulls in other columns, pass through every stage unchanged. Texts are never truncated, and an
empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from pixlex.llm.bpe import encode_texts
from pixlex.llm.decontamination import drop_contaminated, split_items
from pixlex.llm.near_duplicates import drop_near_duplicates
from pixlex.llm.queries import toxicity_model
from pixlex.llm.sanitisation import sanitise
from pixlex.llm.tables import read_corpus_table
from pixlex.llm.toxicity import drop_toxic
from pixlex.session import build_session
from pixlex.sources.tables import write_table
from pixlex.workspace import create_scratch_folder, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Duplicate rows get the same result."""
    return drop_toxic(docs.select(COLUMNS), toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs.select(COLUMNS), similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Duplicate rows get the same result."""
    return drop_contaminated(
        docs.select(COLUMNS), split_items(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and terms that reveal it, keeping all rows and updating ``n_chars`` if the text length changes."""
    sanitised_df = sanitise(
        docs.select(*COLUMNS, length("text").alias("length_before"))
    )
    n_chars = when(length("text") != col("length_before"), length("text")).otherwise(
        col("n_chars")
    )
    return sanitised_df.withColumn("n_chars", n_chars).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 digest of the decoded bytes for each row."""
    return encode_texts(docs, decode=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", sanitise_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(
                stage(spark, docs, sf_dir), f"{scratch_dir}/{name}", mode="error"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents, labels and benchmark as Parquet tables",
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
