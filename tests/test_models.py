"""Tests for PCA, mixtures, themes, topics and classifiers against brute-force results or held-out images."""

import numpy as np
import pytest
from pyspark.ml.feature import PCA, PCAModel
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, left, lit

from pixlex.functions.vectors import component, to_vector, vector_literal
from pixlex.operators import classifier, tagging
from pixlex.operators.histograms import build_bags_of_words
from pixlex.operators.mixture import fit_mixture
from pixlex.operators.pca import (
    Projection,
    TooFewPointsError,
    fit_pca,
    project_centroids,
    project_points,
)
from pixlex.plans import encodings, grouping
from pixlex.plans.steps import reporting
from pixlex.plans.tagging import learn_image_labels
from pixlex.sources.projections import (
    load_projection,
    save_as_spark_model,
    save_projection,
)
from tests import samples
from tests.brute_force import group_by_column, principal_axes, total_sum_of_squares
from tests.support import assert_same_rows, tuples


def log_densities(points: np.ndarray, means, variances) -> np.ndarray:
    return -0.5 * (
        (points - means) ** 2 / variances + np.log(2 * np.pi * np.array(variances))
    ).sum(axis=1)


def test_projection_round_trips_and_does_not_centre_points(spark, tmp_path):
    points = samples.points(spark, {"a": [(8, 5), (12, 5), (10, 4), (10, 6)]})
    for _ in range(2):
        save_projection(spark, fit_pca(points, width=2), tmp_path / "model")
    model = load_projection(spark, tmp_path / "model")
    assert np.allclose(model.loadings, np.eye(2)) and np.allclose(
        model.explained_variance, [0.8, 0.2]
    )
    assert_same_rows(
        project_points(points.filter("pos = 1"), model).select("reduced", "lost"),
        [([12.0, 5.0], 0.0)],
    )


def test_pca_requires_more_distinct_points_than_components(spark):
    for vectors in ([], [(1, 2, 3), (4, 4, 4)] * 5):
        with pytest.raises(TooFewPointsError):
            fit_pca(samples.points(spark, {"a": vectors}), width=3)
    collinear_model = fit_pca(
        samples.points(spark, {"a": [(0, 0, 0), (0, 1, 0), (0, 2, 0)]}), width=3
    )
    assert np.allclose(collinear_model.explained_variance, [1, 0])


def test_loaded_spark_ml_model_gives_same_projection(spark, tmp_path):
    points = samples.points(spark, {"a": np.random.default_rng(0).normal(size=(30, 4))})
    vectors = points.withColumn("features", to_vector(col("vec")))
    model = PCA(k=2, inputCol="features", outputCol="placed").fit(vectors)
    model.save(str(tmp_path / "model"))
    projected = project_centroids(
        points.withColumnRenamed("vec", "centroid"),
        load_projection(spark, tmp_path / "model"),
    )
    expected = model.transform(vectors).select(
        "pos", component(col("placed"), 0), component(col("placed"), 1)
    )
    assert_same_rows(projected.select("pos", "component1", "component2"), expected)


@pytest.mark.parametrize("analysis", [encodings.fit_pca_model, reporting.fit_pca])
def test_pca_matches_brute_force(spark, data_dir, archive, analysis):
    axes, variance_ratios = principal_axes(archive.points, 2)
    expected = [
        (n + 1, dim, float(axes[n, dim]), float(variance_ratios[n]))
        for n in range(2)
        for dim in range(128)
    ]
    assert_same_rows(analysis(spark, data_dir), expected)


def test_reduced_descriptors_and_reconstruction_error_match_brute_force(
    spark, data_dir, archive
):
    rows = sorted(encodings.reduce_descriptor_dimensions(spark, data_dir).collect())
    axes = principal_axes(archive.points, 16)[0]
    centred = archive.points - archive.points.mean(axis=0)
    assert [(row.record_id, row.pos) for row in rows] == list(archive.place)
    assert np.allclose([row.reduced for row in rows], archive.points @ axes.T)
    assert np.allclose(
        [row.lost for row in rows],
        ((centred - centred @ axes.T @ axes) ** 2).sum(axis=1),
    )


def test_mixture_log_likelihood_exceeds_single_gaussian(spark, data_dir, archive):
    rows = encodings.fit_descriptor_mixture(spark, data_dir).collect()
    points = archive.points
    assert sorted(row.component for row in rows) == list(range(16))
    assert (
        sum(row.weight for row in rows) == pytest.approx(1)
        and np.min([row.variances for row in rows]) >= 1
    )
    log_joint = [
        np.log(row.weight) + log_densities(points, row.means, row.variances)
        for row in rows
    ]
    log_likelihood = np.logaddexp.reduce(log_joint).mean()
    assert [row.log_likelihood for row in rows] == pytest.approx([log_likelihood] * 16)
    assert (
        log_likelihood
        >= 15
        + log_densities(points, points.mean(axis=0), points.var(axis=0).clip(1)).mean()
    )


def test_mixture_with_more_components_than_distinct_points(spark):
    mixture = fit_mixture(
        samples.points(spark, {"a": [(0, 0), (0, 0), (0, 0), (90, 90)]}), components=4
    )
    assert sorted(row.weight for row in mixture.collect()) == [0, 0, 0.25, 0.75]
    assert tuples(mixture, "variances") == [([1.0, 1.0],)] * 4


def test_theme_clustering_reduces_sum_of_squares(spark, data_dir, archive):
    vectors = {
        name: counts / np.linalg.norm(counts) for name, counts in archive.counts.items()
    }
    rows = grouping.cluster_images_by_words(spark, data_dir).collect()
    assert sorted(row.file_name for row in rows) == sorted(vectors)
    for theme_id, members in group_by_column(rows, "theme_id").items():
        points = np.array([vectors[row.file_name] for row in members])
        assert theme_id in range(12)
        assert np.allclose(
            [row.dist2 for row in members],
            ((points - points.mean(axis=0)) ** 2).sum(axis=1),
        )
    assert sum(row.dist2 for row in rows) <= 0.9 * total_sum_of_squares(
        np.array(list(vectors.values()))
    )


def test_topic_log_likelihood_exceeds_unigram_baseline(spark, data_dir, archive):
    rows = grouping.discover_visual_topics(spark, data_dir).collect()
    weights = {(row.kind, row.name): np.array(row.weights) for row in rows}
    assert len(weights) == 12 + len(archive.counts)
    assert all(
        values.min() >= 0 and values.sum() == pytest.approx(1)
        for values in weights.values()
    )
    topics = np.array([weights["topic", str(topic)] for topic in range(12)])
    totals = sum(archive.counts.values())
    log_likelihood = sum(
        counts @ np.log(weights["image", name] @ topics)
        for name, counts in archive.counts.items()
    )
    baseline = totals[totals > 0] @ np.log(totals[totals > 0] / totals.sum())
    assert (log_likelihood - baseline) / totals.sum() >= 0.2


def test_classifier_meets_auc_threshold_on_held_out_images(spark, data_dir, archive):
    first_record = {}
    for (record_id, _), name in zip(archive.place, archive.names):
        first_record.setdefault(str(name), record_id)
    held_out = {
        name
        for name, record_id in first_record.items()
        if record_id % 5 == 0 and archive.labels[name]
    }
    rows_by_label = group_by_column(
        learn_image_labels(spark, data_dir).collect(), "label"
    )
    assert set(rows_by_label) == set().union(
        *(labels for name, labels in archive.labels.items() if name not in held_out)
    )

    auc_scores = []
    for label, rows in rows_by_label.items():
        assert sorted(row.file_name for row in rows) == sorted(held_out)
        assert all(
            row.actual == (label in archive.labels[row.file_name])
            and 0 <= row.score <= 1
            for row in rows
        )
        positive, negative = (
            [row.score for row in rows if row.actual == actual]
            for actual in (True, False)
        )
        if min(len(positive), len(negative)) >= 5:
            auc_scores.append(np.greater.outer(positive, negative).mean())
    assert np.mean(auc_scores) >= 0.68


@pytest.fixture(scope="module")
def labelled_bags(spark):
    """Bags of words for three labels with three images each. One word uniquely identifies each label."""
    images = {
        f"{label}{copy}": {word: 3, 99: 1 + copy}
        for word, label in enumerate("abc")
        for copy in range(3)
    }
    return build_bags_of_words(samples.histogram(spark, images)).withColumn(
        "labels", array(left("file_name", lit(1)))
    )


def test_multi_pass_classification_matches_single_pass(labelled_bags, monkeypatch):
    vocabulary = np.array([0, 1, 2, 99])
    bags = labelled_bags.drop("labels")

    def fit_and_predict():
        scores = classifier.score_labels(
            bags, classifier.fit_classifier(labelled_bags, vocabulary), vocabulary
        )
        predictions = tagging.predict_naive_bayes(
            bags, tagging.fit_naive_bayes(labelled_bags), vocabulary
        )
        return scores.toArrow(), predictions.toArrow()

    scores, predictions = fit_and_predict()
    assert all(
        (score > 0.5) == (label == name[0]) for name, label, score in tuples(scores)
    )
    assert all(label == name[0] for name, label, _ in tuples(predictions))
    monkeypatch.setattr(classifier, "WEIGHTS_PER_PASS", 1)
    monkeypatch.setattr(tagging, "MODEL_CELLS_PER_PASS", 1)
    for multi_pass, single_pass in zip(fit_and_predict(), (scores, predictions)):
        assert_same_rows(multi_pass, single_pass)


def test_naive_bayes_without_labels_predicts_null(labelled_bags):
    model = tagging.fit_naive_bayes(
        labelled_bags.withColumn("labels", F.slice("labels", 1, 0))
    )
    predictions = tagging.predict_naive_bayes(
        labelled_bags, model, np.array([0, 1, 2, 99])
    )
    assert tuples(predictions, "predicted", "score") == [(None, None)] * 9


def test_projection_can_be_saved_as_spark_ml_model(spark, tmp_path):
    model = Projection(
        np.array([[1.0, 2.0, 3.0], [0.0, -1.0, 0.5]]), np.array([0.7, 0.2])
    )
    save_as_spark_model(spark, model, tmp_path)
    assert np.array_equal(load_projection(spark, tmp_path).loadings, model.loadings)
    point = spark.range(1).select(
        to_vector(vector_literal([1, 1, 2])).alias("features")
    )
    assert PCAModel.load(str(tmp_path)).transform(
        point
    ).first().pca_features.tolist() == [9.0, 0.0]
