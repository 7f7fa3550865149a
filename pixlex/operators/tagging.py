"""Label suggestion, chi-squared word selection and naive Bayes classification over visual words.

``labels`` is a label map whose lists contain no duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    size,
)

from pixlex.functions.arrays import with_columns
from pixlex.operators.bounds import collect_in_slices, map_over_slices
from pixlex.operators.evaluation import cluster_label_counts
from pixlex.operators.histograms import (
    QUERY_KEY,
    Bags,
    with_shares,
    build_bags_of_words,
)
from pixlex.operators.labels import join_member_labels
from pixlex.operators.ranking import top_per_group
from pixlex.operators.search import SCORE_DECIMALS
from pixlex.workspace import materialize

STATISTIC_DECIMALS = 6
MODEL_CELLS_PER_PASS = 1 << 22


def suggest_labels(
    archive: DataFrame, queries: DataFrame, labels: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top ``count`` labels for each query, given the archive and query histograms.

    A label's ``score`` is the fraction of a cluster's descriptors with that label, averaged over the query's
    descriptors.
    """
    label_shares = cluster_label_counts(
        join_member_labels(archive, labels), ["cluster_id"]
    ).drop("n")
    scores = (
        with_shares(queries, QUERY_KEY)
        .withColumnRenamed("share", "weight")
        .join(label_shares, "cluster_id")
        .groupBy("query_id", "label")
        .agg(F.sum(col("weight") * col("share")).alias("score"))
    )
    top_labels = top_per_group(
        scores, QUERY_KEY, [F.round("score", SCORE_DECIMALS).desc(), "label"], count
    )
    return top_labels.select("query_id", "rank", "label", "score")


def find_discriminative_words(
    histogram: DataFrame, labels: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` positively associated clusters for each label, ranked by ``chi2``."""
    images = join_member_labels(build_bags_of_words(histogram), labels).filter(
        size("labels") > 0
    )
    # Null means "any", so one aggregation yields the contingency table's cells, marginals and grand total.
    cells = materialize(
        images.select(
            explode(array_append("labels", lit(None).cast("string"))).alias("label"),
            "words",
        )
        .select(
            "label",
            explode(array_append("words", lit(None).cast("long"))).alias("cluster_id"),
        )
        .groupBy("label", "cluster_id")
        .agg(F.count("*").alias("n_both"))
    )
    marginal = col("n_both").cast("double")
    contingency = (
        cells.join(
            cells.filter("cluster_id IS NULL").select("label", marginal.alias("a")),
            "label",
        )
        .join(
            cells.filter("label IS NULL").select("cluster_id", marginal.alias("b")),
            "cluster_id",
        )
        .withColumn(
            "total",
            cells.filter("label IS NULL AND cluster_id IS NULL")
            .select(marginal)
            .scalar(),
        )
    )
    total = col("total")
    a = col("a")
    b = col("b")
    excess = total * col("n_both") - a * b
    scored = contingency.filter(excess > 0).withColumn(
        "chi2", total * excess * excess / (a * b * (total - a) * (total - b))
    )
    top_words = top_per_group(
        scored,
        ["label"],
        [F.round("chi2", STATISTIC_DECIMALS).desc(), "cluster_id"],
        count,
    )
    return top_words.select("label", "rank", "cluster_id", "n_both", "chi2")


def fit_naive_bayes(images: DataFrame) -> DataFrame:
    """Fit naive Bayes on bags with ``labels``, returning each ``label`` with its ``prior`` and summed word counts."""
    examples = images.select(explode("labels").alias("label"), "words", "counts")
    word_counts = (
        examples.select("label", inline(arrays_zip("words", "counts")))
        .groupBy("label", col("words").alias("cluster_id"))
        .agg(F.sum("counts").alias("n"))
    )
    prior = col("count") / examples.agg(F.count("*")).scalar()
    priors = examples.groupBy("label").count().select("label", prior.alias("prior"))
    return priors.join(build_bags_of_words(word_counts, ["label"]), "label")


def predict_naive_bayes(
    bags: DataFrame, model: DataFrame, vocabulary: np.ndarray
) -> DataFrame:
    """Replace each bag with the ``predicted`` label and its log ``score``, using add-one smoothing.

    Ties go to the label that sorts first. Both columns are null if the model has no labels.
    """
    passthrough_df = bags.drop("words", "counts")
    passthrough_cols = passthrough_df.columns
    model = materialize(model)
    if model.isEmpty():
        return passthrough_df.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS score"
        )

    def predict(
        batches: Iterator[pa.RecordBatch], table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        (classes,) = table.sort_by("label").combine_chunks().to_batches()
        class_bags = Bags.of(classes)
        log_priors = np.log(classes["prior"].to_numpy())
        counts = (
            class_bags.dense(
                np.searchsorted(vocabulary, class_bags.words),
                class_bags.counts,
                len(vocabulary),
            )
            + 1
        )
        log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
        for batch in batches:
            images = Bags.of(batch)
            word_indices = np.searchsorted(vocabulary, images.words)
            best_labels = np.zeros(len(batch), np.int64)
            best_scores = np.full(len(batch), -np.inf)
            for label_index, log_prior in enumerate(log_priors):
                scores = log_prior + images.per_bag(
                    images.counts * log_likelihoods[label_index, word_indices]
                )
                is_better = scores.round(STATISTIC_DECIMALS) > best_scores.round(
                    STATISTIC_DECIMALS
                )
                best_labels[is_better], best_scores[is_better] = (
                    label_index,
                    scores[is_better],
                )
            yield with_columns(
                batch,
                passthrough_cols,
                predicted=classes["label"].take(best_labels),
                score=best_scores,
            )

    slices = collect_in_slices(model, max(1, MODEL_CELLS_PER_PASS // len(vocabulary)))
    candidates = map_over_slices(
        bags,
        slices,
        predict,
        f"{passthrough_df.schema.toDDL()}, predicted string, score double",
    )
    order_by = [F.round("score", STATISTIC_DECIMALS).desc(), "predicted"]
    return top_per_group(candidates, ["file_name"], order_by, 1).drop("rank")
