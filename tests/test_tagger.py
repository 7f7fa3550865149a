"""Tests for training, saving and applying an image tagger, and for its underlying classifier."""

import numpy as np

from pixlex import cli
from pixlex.operators.classifier import fit_classifier, score_labels
from pixlex.plans.tagging import tag_image_files
from tests.brute_force import group_by_column
from tests.samples import document, make_df, generate_image, png
from tests.support import get_data_folder, tuples


def test_each_word_in_large_vocabulary_maps_to_distinct_feature(spark):
    rows = [([0], [1], ["low"]), ([1024], [1], ["high"])] * 20
    images_df = make_df(
        spark, rows, "words array<long>, counts array<long>, labels array<string>"
    )
    vocabulary = np.arange(2000)
    scores = score_labels(
        images_df.distinct(), fit_classifier(images_df, vocabulary), vocabulary
    ).collect()
    assert len(scores) == 4 and all(
        abs(row.score - (row.label in row.labels)) < 0.1 for row in scores
    )


def test_saved_tagger_tags_valid_images_by_content(spark, tmp_path):
    train_images = {
        f"{scene}-{crop}.png": generate_image(scene)[crop:, crop:]
        for scene in (1, 2)
        for crop in range(2 + 2 * scene)
    }
    gradient = np.tile(np.arange(40) // 4, (40, 1))
    test_images = {
        "2-0.png": generate_image(1)[9:],
        "x.png": generate_image(2)[9:],
        "ramp": gradient,
        "flat": gradient * 0,
        "tiny": generate_image(1)[:31],
    }
    for folder, images in (("known", train_images), ("new", test_images)):
        (tmp_path / folder).mkdir()
        for name, pixels in images.items():
            (tmp_path / folder / name).write_bytes(png(pixels))
    annotations = [
        (image_id, int(name[0])) for image_id, name in enumerate(train_images)
    ]
    categories = {1: ("s", "one"), 2: ("s", "two")}
    (tmp_path / "objects.json").write_text(
        document(dict(enumerate(train_images)), categories, annotations)
    )

    cli.main(
        f"train-tagger {tmp_path}/known {tmp_path}/objects.json {tmp_path}/tagger --words 40".split()
    )
    cli.main(f"tag {tmp_path}/new {tmp_path}/tagger {tmp_path}/tags".split())
    tags_df = spark.read.parquet(f"{tmp_path}/tags").selectExpr(
        "substring_index(path, '/', -1)", "rank", "label"
    )
    assert tuples(tags_df.filter("rank = 1")) == [
        ("2-0.png", 1, "one"),
        ("ramp", 1, "two"),
        ("x.png", 1, "two"),
    ]
    assert tags_df.count() == 6


def test_tag_image_files_meets_minimum_accuracy_on_unseen_files(spark):
    tags = group_by_column(
        sorted(tag_image_files(spark, get_data_folder("sf0.1")).collect()), "path"
    ).values()
    assert all(
        [row.rank for row in rows] == [1, 2, 3] and rows[0].score >= rows[2].score
        for rows in tags
    )
    assert (
        np.mean([rows[0].actual for rows in tags if rows[0].actual is not None]) >= 0.5
    )
