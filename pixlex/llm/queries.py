"""Queries that run each text operator on the full tables in a data folder, as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from pixlex.llm.bpe import encode_texts
from pixlex.llm.chat import format_parts, parse_part, extract_loss_texts
from pixlex.llm.decontamination import flag_contaminated, split_items
from pixlex.llm.digests import digest_parts
from pixlex.llm.identifiers import KINDS
from pixlex.llm.main_text import extract_main_text
from pixlex.llm.near_duplicates import near_duplicate_components
from pixlex.llm.neighbours import nearest_neighbours
from pixlex.llm.packing import write_packed
from pixlex.llm.ppm import ppm_scores
from pixlex.llm.sanitisation import SPAN_KINDS, find_personal_data
from pixlex.llm.tables import read_corpus_table
from pixlex.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pixlex.llm.unigram import unigram_scores
from pixlex.workspace import materialize, create_scratch_folder


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"), decode=True
    ).select(
        "doc_id",
        _count("token_ids").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and list the matching items."""
    items = split_items(read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_corpus_table(spark, data_dir, "documents"), items)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 token ids, write them and read them back."""
    return write_packed(
        read_corpus_table(spark, data_dir, "documents"),
        f"{create_scratch_folder(spark, 'packed')}/sequences",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85, and flag the one to keep in each group."""
    return near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents"), similarity=0.85
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts, a digest of its identifier spans, and all spans to redact."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: tuple[str, ...]) -> Column:
        spans = concat(*map(filter_by_kind, kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in KINDS],
        _sha256(format_spans(KINDS)).alias("base_sha256"),
        format_spans(SPAN_KINDS).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, from a model fit without the held-out fold's labels."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        "predicted",
        "surprise",
        "passages",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on a data folder's labelled documents, holding out one of three folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and a unigram baseline, both trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    baseline_scores = unigram_scores(docs, ~held_out).withColumnRenamed(
        "score", "base_score"
    )
    model_scores = (
        ppm_scores(docs, ~held_out, normalise=True)
        .drop("doc_id")
        .dropDuplicates(["row"])
    )
    return baseline_scores.join(model_scores, "row").select(
        "doc_id",
        held_out.alias("held_out"),
        *[
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ],
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the turns and the loss text back from the result, and hash both.

    Parts are processed separately, so a long conversation is never held in a single value.
    """
    parsed = format_parts(turns).withColumns(
        {
            "turns": parse_part(col("formatted"), col("role_before")),
            "trained": array_join(
                extract_loss_texts(col("formatted"), col("loss_spans")), ""
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    count_cols = {
        "n_turns": _count("turns"),
        "loss_chars": length("trained").cast("long"),
        "formatted_chars": length("formatted").cast("long"),
    }
    text_cols = {"turns_sha256": array_join(lines, ""), "loss_sha256": col("trained")}
    parts = parsed.withColumns(count_cols | text_cols)
    is_single_part = col("opens") & col("closes")
    single_part_digests = parts.filter(is_single_part).withColumns(
        {name: _sha256(name) for name in text_cols}
    )
    multipart_rows = materialize(
        parts.filter(~is_single_part).select("conv_id", "part", *count_cols, *text_cols)
    )
    totals = multipart_rows.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    multipart_digests = totals.join(
        digest_parts(multipart_rows, "conv_id", "part", list(text_cols)), "conv_id"
    )
    columns = [
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    ]
    return single_part_digests.select(columns).union(multipart_digests.select(columns))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
