"""Tests that compare analyses of a small synthetic dataset with hand-calculated results.

Descriptors differ only in their first dimension. The visual word centroids are at 0, 20, 40 and 200.
"""

from datetime import datetime
from math import log2, sqrt

import pytest

from pixlex.plans import encodings, labels, runs, search, tagging, vocabulary
from pixlex.plans.steps import reporting
from pixlex.sources.tables import TABLE_SCHEMAS, table_path
from tests.samples import descriptor, document, make_df
from tests.support import assert_same_rows

DAY = datetime(2024, 3, 4)
IMAGES = {"a": [0, 4, 18], "b": [3, 43], "c": [0], "d": [24]}
ANNOTATION_DOCUMENT = document(
    {1: "a", 2: "b"},
    {5: ("animal", "cat"), 6: ("animal", "dog")},
    [(1, 5), (1, 5), (2, 5), (9, 5)],
)
INPUT_TABLES = {
    "codebook": [
        (word_id, descriptor(position))
        for word_id, position in {1: 0, 2: 20, 3: 40, 4: 200}.items()
    ],
    "image_descriptors": [
        (ord(name), name, DAY, list(map(descriptor, values)))
        for name, values in IMAGES.items()
    ],
    "query_descriptors": [(7, "cat", [descriptor(1), descriptor(21)])],
    "label_lists": [
        ("a", "animal,animal", "cat,dog"),
        ("b", "vehicle", "car"),
        ("c", ",", ""),
        ("d", "animal", "cat"),
    ],
    "pca_model": [(1, descriptor(1)), (2, descriptor(-1))],
    "annotation_docs": [
        (1, DAY, ANNOTATION_DOCUMENT),
        (1, DAY, ANNOTATION_DOCUMENT),
        (2, DAY, document(annotations=[(1, 5)])),
    ],
    "cluster_snapshots": [
        (1, "Iteration-00000", 10, descriptor(0), ["a"], "5"),
        (1, "Iteration-00000", 2, descriptor(40), ["b"], "5"),
        (1, "Iteration-00002", 10, descriptor(0), ["d", "c"], "0"),
        (1, "Iteration-00002", 2, descriptor(20), ["a", "a", "b"], "0"),
        (2, "Iteration-00000", 0, descriptor(0), ["x/lost", "x/lost"], "1.5"),
        (2, "Iteration-00000", 1, descriptor(9), ["x/lost"], "1.5"),
    ],
}
SERIES = [
    (1, 1, 0, "cluster_2", 5.0, 1.0),
    (1, 2, 0, "cluster_10", 5.0, 2.0),
    (1, 3, 2, "cluster_2", 0.0, 5 / 6),
    (1, 4, 2, "cluster_10", 0.0, 0.5),
    (2, 1, 0, "cluster_0", 1.5, None),
    (2, 2, 0, "cluster_1", 1.5, None),
]
EXPECTED = {
    vocabulary.visual_word_usage: [
        (1, 4, 3, 2, 25.0, 4.0),
        (2, 2, 2, 1, 20.0, 4.0),
        (3, 1, 1, 1, 9.0, 3.0),
        (4, 0, 0, 0, 0.0, None),
    ],
    vocabulary.cluster_exemplars: [
        *[(1, 1, "a", 0.0), (1, 2, "c", 0.0), (1, 3, "b", 9.0)],
        *[(2, 1, "a", 4.0), (2, 2, "d", 16.0), (3, 1, "b", 9.0)],
    ],
    vocabulary.poorly_described_images: [(1, "d", 1, 16.0)],
    vocabulary.prune_codebook: [
        (1, 3, "stop", 4, 0),
        (2, 2, "kept", 2, 6),
        (3, 1, "kept", 1, 1),
        (4, 0, "rare", 0, 0),
    ],
    vocabulary.codebook_separation: [
        (1, 4, (1 + 12 / 16 + 14 / 17 + 1) / 4, 2, 1.0),
        (2, 2, (16 / 18 + 12 / 16) / 2, 1, 0.5),
        (3, 1, 20 / 23, 2, 1.0),
    ],
    vocabulary.codebook_label_agreement: [
        (1, 4, 2, 5 / 8, "animal", 0.8, 0.8 * log2(1.25) + 0.2 * log2(5)),
        (2, 2, 1, 1.5, "animal", 1.0, 0.0),
        (3, 1, 1, 1.0, "vehicle", 1.0, 0.0),
    ],
    tagging.suggest_query_labels: [
        (7, 1, "cat", 0.75),
        (7, 2, "dog", 0.5),
        (7, 3, "car", 0.125),
    ],
    tagging.category_signature_clusters: [
        *[("car", 1, 3, 1, 3.0), ("car", 2, 1, 1, 0.75), ("cat", 1, 2, 2, 3.0)],
        *[("dog", 1, 1, 1, 0.75), ("dog", 2, 2, 1, 0.75)],
    ],
    # The ranking is a, then c and d in a tie, then b.
    search.retrieval_quality: [(7, 2, 0.2, (1 + 2 / 3) / 2)],
    encodings.encode_image_residuals: [
        *[
            ("a", 1, 2, descriptor(4 / sqrt(20))),
            ("a", 2, 1, descriptor(-2 / sqrt(20))),
        ],
        *[("b", 1, 1, descriptor(sqrt(0.5))), ("b", 3, 1, descriptor(sqrt(0.5)))],
        *[("c", 1, 1, descriptor(0)), ("d", 2, 1, descriptor(1))],
    ],
    encodings.projected_density_grid: [
        (0, 0, 2, 2),
        (0, -1, 2, 2),
        (1, -2, 2, 2),
        (2, -3, 1, 1),
    ],
    labels.category_frequencies: [
        (5, "animal", "cat", 4, 2, 3),
        (6, "animal", "dog", 0, 0, 0),
    ],
    runs.compare_training_runs: [
        (1, 2, 1, 2, 0.0, True, 0.7, 1),
        (2, 0, 0, 2, 1.5, False, None, 2),
    ],
    runs.find_unlabelled_members: [
        (1, "c", "no_labels", 1, 1),
        (2, "x/lost", "no_row", 3, 2),
    ],
    runs.measure_snapshot_error: [
        (1, 0, 4, 7, 614.0, 614 / 7),
        (1, 2, 4, 7, 574.0, 82.0),
        (2, 0, 0, 0, None, None),
    ],
    runs.export_loss_purity_series: SERIES,
    reporting.loss_series: [row[:5] for row in SERIES],
    reporting.purity_series: [(*row[:4], row[5]) for row in SERIES],
}


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("collection"))
    for name, rows in INPUT_TABLES.items():
        make_df(spark, rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(folder, name)
        )
    return folder


@pytest.mark.parametrize("analysis", EXPECTED, ids=lambda analysis: analysis.__name__)
def test_analysis_matches_hand_calculated_results(spark, collection, analysis):
    assert_same_rows(analysis(spark, collection), EXPECTED[analysis])
