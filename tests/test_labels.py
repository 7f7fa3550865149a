"""Tests for annotation parsing, label tables and label-based cluster evaluation reports."""

import json

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from pixlex.jobs.labels import build_labels, load_annotations
from pixlex.operators.annotations import build_load_report, parse_annotations
from pixlex.operators.charts import trajectory_frames
from pixlex.operators.evaluation import analysis_report, cluster_purity, visual_report
from pixlex.operators.history import track_centroid_movement, compute_membership_churn
from pixlex.operators.labels import (
    find_annotation_problems,
    label_facts,
    label_lists,
    build_label_map,
)
from pixlex.operators.pca import Projection
from pixlex.sources.labels import read_label_map
from tests import samples
from tests.samples import document, make_df
from tests.support import assert_same_rows, tuples


def parse_bodies(spark, *bodies):
    return parse_annotations(
        make_df(spark, list(enumerate(bodies)), "doc_id long, body string")
    )


@pytest.fixture(scope="module")
def example_lists(spark):
    return label_lists(
        label_facts(parse_bodies(spark, *[document(**samples.EXAMPLE_DOCUMENT)] * 2))
    )


def test_label_lists_match_worked_example(example_lists):
    assert tuples(example_lists) == [
        ("a.jpg", "animal,animal,person", "cat,dog,person"),
        ("b.jpg", "animal", "dog"),
        ("c.jpg", "vehicle", "car"),
    ]


def test_rejects_documents_that_are_not_a_single_valid_object(spark):
    valid = document(**samples.EXAMPLE_DOCUMENT)
    # Synthetic, deliberately malformed document bodies.
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        f"[{valid}]",
        valid[:-40],
        valid[:-1],
        f"{valid}}}",
        f"{valid} x",
    ]
    bodies += [
        valid + valid,
        f"{valid},{valid}",
        f"{valid}]}}",
        "{'images': []}",
        '{"images": 5}',
    ]
    bodies += [
        '{"images": [{"id": "one", "file_name": "a"}], "annotations": [{"image_id": 1, "category_id": 1}]}'
    ]
    bodies += [
        f'{valid}], "x": [1',
        f'{{}}], "values": [{{}}, {valid}',
        '{"categories": [{"id": 1, "name": 5}]}',
    ]
    bodies += ['{"images": [{"id": 1, "file_name": {"k": [1]}}]}']
    report = tuples(build_load_report(parse_bodies(spark, *bodies), "doc_id"))
    assert [
        bodies[row[0]] for row in report if row[1:] != ("rejected", 0, 0, 0, 0)
    ] == []


def test_empty_file_is_reported_as_rejected(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "empty.json").touch()
    report = load_annotations(spark, tmp_path / "in", tmp_path / "out")
    assert tuples(report) == [
        (f"file:{tmp_path}/in/empty.json", "rejected", 0, 0, 0, 0)
    ]


def test_incomplete_entries_are_dropped_and_counted(spark):
    images = [
        {"id": 1, "file_name": "a"},
        {"id": 2},
        None,
        {"id": None, "file_name": "b"},
    ]
    partial_body = json.dumps({"images": images, "categories": None})
    report = build_load_report(
        parse_bodies(spark, "{}", f"\n {partial_body} \n"), "doc_id"
    )
    assert tuples(report) == [(0, "loaded", 0, 0, 0, 0), (1, "loaded", 1, 0, 0, 3)]


def test_detects_all_annotation_problem_types(spark):
    first_doc = document(
        {1: "a", 2: "b", 3: "b"},
        {5: ("s", "n")},
        [(1, 5), (1, 6), (2, 6), (9, 5), (9, 5)],
    )
    files = make_df(spark, [("in/a",), ("in/A",)], "path string")
    assert tuples(
        find_annotation_problems(
            parse_bodies(spark, first_doc, document({1: "other"}, {5: ("s", "N")})),
            files,
        )
    ) == [
        ("category_conflict", "5", 2),
        ("image_conflict", "1", 2),
        ("shared_name", "b", 2),
        ("unannotated_image", "3", 1),
        ("unknown_category", "6", 2),
        ("unknown_image", "9", 1),
        ("unlisted_file", "in/A", 1),
    ]


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    texts = [
        'say "hi", twice',
        " padded ",
        "back\\slash\\",
        "two\nlines",
        "two\r\nends\r",
    ]
    texts += ["#é", "", "image_path", '"', "\0"]
    (tmp_path / "in").mkdir()
    categories = {n: (text, text) for n, text in enumerate(texts)}
    body = document(dict(enumerate(texts)), categories, [(n, n) for n in categories])
    (tmp_path / "in" / "whole.json").write_text(body)
    (tmp_path / "in" / "cut.json").write_text(body[:50])
    assert_same_rows(
        build_labels(spark, tmp_path / "in", tmp_path / "out"),
        [(text,) * 3 for text in texts],
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/out/rejected"), "body") == [
        (body[:50],)
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_label_map_skips_header_and_strips_quotes(spark, tmp_path, ending):
    lines = [
        "image_path,super_category",
        'a.jpg,"animal,animal,,person"',
        "b.jpg,tool",
        "c.jpg,",
        "",
    ]
    (tmp_path / "lists.csv").write_bytes(ending.join(lines).encode())
    expected = [
        ("a.jpg", ["animal", "animal", "person"]),
        ("b.jpg", ["tool"]),
        ("c.jpg", []),
    ]
    assert tuples(read_label_map(spark, tmp_path / "lists.csv")) == expected


def test_purity_with_cluster_split_across_rows(spark, example_lists):
    a, b, c = samples.EXAMPLE_IMAGES
    members = [
        (0, [a, b]),
        (0, [a]),
        (1, [a, b]),
        (2, [c, c]),
        (3, ["unknown"]),
        (4, [c, "unknown"]),
    ]
    history = make_df(
        spark,
        [(1, 0, cluster, [0.0], names, 4.0) for cluster, names in members],
        samples.HISTORY_SCHEMA,
    )
    purities = [7 / 6, 1.0, 1.0, None, 0.5]
    expected = [(1, 0, cluster, 4.0, purity) for cluster, purity in enumerate(purities)]
    assert_same_rows(analysis_report(history, build_label_map(example_lists)), expected)
    with pytest.raises(SparkRuntimeException, match="no labels for unknown"):
        cluster_purity(
            history, build_label_map(example_lists), on_missing="error"
        ).collect()


@pytest.fixture(scope="module")
def gappy_run(spark):
    """Run history missing iteration 1. By iteration 2, cluster 0 is gone and cluster 1 is near its old centroid."""
    rows = [
        (1, 0, 0, [0.0, 0.0], ["a", "a"], 9.0),
        (1, 0, 1, [10.0, 0.0], ["b"], 9.0),
        (1, 2, 1, [1.0, 0.0], ["a", "b"], 0.0),
        (1, 2, 5, [10.0, 2.0], ["c"], 0.0),
    ]
    return make_df(spark, rows, samples.HISTORY_SCHEMA)


def test_movement_and_churn_skip_missing_iterations(gappy_run):
    assert tuples(track_centroid_movement(gappy_run)) == [
        (1, 2, 1, 0, 81.0, 0, 1.0),
        (1, 2, 5, 0, None, 1, 4.0),
    ]
    assert_same_rows(compute_membership_churn(gappy_run), [(1, 2, 3, 2, 2, 2 / 3)])


def test_trajectory_frames_include_all_clusters(gappy_run):
    frames = trajectory_frames(visual_report(gappy_run, Projection(np.eye(2))))
    assert set(tuples(frames, "x_min", "x_max", "y_min", "y_max")) == {
        (-30, 40, -30, 32)
    }
    expected_sizes = [
        (0, 0, 2),
        (0, 1, 1),
        (0, 5, None),
        (2, 0, None),
        (2, 1, 2),
        (2, 5, 1),
    ]
    assert tuples(frames, "iteration", "cluster_id", "cluster_size") == expected_sizes
