"""Tests for incremental table updates with out-of-order batches, replays and failures."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error
from pixlex.jobs import upkeep
from pixlex.jobs.training import train
from pixlex.plans.collection_sql import IS_LATEST_EXTRACTION
from pixlex.plans.descriptors import refresh_vocabulary_and_index
from pixlex.schemas import ANNOTATION_DOCS_SCHEMA, IMAGE_FILES_SCHEMA
from pixlex.sources.current import (
    upsert_labels,
    read_current_descriptors,
    read_current_labels,
    upsert_descriptors,
)
from pixlex.sources.descriptors import read_descriptors
from pixlex.sources.indexes import (
    PUBLISHED_POSTINGS_SCHEMA,
    diff_indexes,
    publish_index,
    read_live_index,
    read_published_index,
    update_live_index,
)
from pixlex.sources.revisions import VersionedTable
from pixlex.sources.snapshots import read_codebook
from pixlex.sources.tables import write_table
from tests import samples
from tests.brute_force import pairwise_squared_distances, run_lloyd_iteration
from tests.samples import descriptor, document, make_df
from tests.support import (
    assert_same_rows,
    recorded_events,
    run_sql,
    count_shuffled_rows,
    tuples,
)

MONDAY = datetime(2024, 3, 4)
TUESDAY = datetime(2024, 3, 5)
BATCHES = [
    [
        (1, "replaced", MONDAY, [descriptor(0), descriptor(9)]),
        (2, "emptied", MONDAY, [descriptor(0)]),
    ],
    [
        (3, "replaced", TUESDAY, [descriptor(9), None, descriptor(9)]),
        (4, "emptied", TUESDAY, [[1.0]]),
    ],
    [
        (9, "replaced", None, [descriptor(0)]),
        (5, "tied", None, [descriptor(9)]),
        (6, "tied", None, [descriptor(0)]),
    ],
    [(7, None, TUESDAY, [descriptor(0)])],
]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (2, 1, 0, 1, 2)])
def test_upsert_keeps_latest_extraction_in_any_batch_order(spark, tmp_path, order):
    for batch_index in order:
        upsert_descriptors(
            samples.make_descriptors_df(spark, BATCHES[batch_index]), tmp_path
        )
    current_rows = tuples(
        read_current_descriptors(spark, tmp_path), "file_name", "record_id", "features"
    )
    assert current_rows == [
        ("replaced", 3, [descriptor(9)] * 2),
        ("tied", 6, [descriptor(0)]),
    ]


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    schema = "key string, version long"
    table = VersionedTable(spark, tmp_path, schema, "key", ["version"])
    updates_df = make_df(spark, [("a", 2)], schema)
    table.merge(make_df(spark, [("a", 1)], schema))
    with pytest.raises(PySparkException):
        table.merge(
            updates_df,
            lambda latest_df: latest_df.withColumn(
                "version", raise_error(col("key")).cast("long")
            ),
        )
    (tmp_path / "generation=7").mkdir()
    (tmp_path / "generation=7" / "part-0.parquet").write_bytes(
        b"PAR1 made-up torn file"
    )
    assert tuples(table.read()) == [("a", 1)]
    table.merge(updates_df)
    assert tuples(table.read()) == [("a", 2)]


def test_compacted_table_preserves_rows_and_ignores_stale_updates(spark, tmp_path):
    schema = "key string, version long"
    table = VersionedTable(spark, tmp_path, schema, "key", ["version"])
    table.merge(make_df(spark, [("a", 1), ("b", 5)], schema))
    table.merge(make_df(spark, [("a", 2), ("c", 1)], schema))
    table.compact()
    assert all(
        "generation=2" in file
        for file in table.read().inputFiles()
        if "generation=" in file
    )
    table.merge(make_df(spark, [("a", 3), ("b", 4)], schema))
    assert tuples(table.read()) == [("a", 3), ("b", 5), ("c", 1)]


def test_index_update_writes_only_newer_extractions(spark, tmp_path):
    codebook = samples.codebook(spark, {10: descriptor(0), 20: descriptor(9)})
    update_live_index(
        samples.make_descriptors_df(spark, BATCHES[0] + BATCHES[2]), codebook, tmp_path
    )
    previous_index_df = read_live_index(spark, tmp_path)
    for _ in range(2):
        update_live_index(
            samples.make_descriptors_df(spark, sum(BATCHES, [])), codebook, tmp_path
        )
    assert tuples(
        diff_indexes(previous_index_df, read_live_index(spark, tmp_path))
    ) == [
        (10, "emptied", 1, 0, "removed"),
        (10, "replaced", 1, 0, "removed"),
        (10, "tied", 1, 1, "same"),
        (20, "replaced", 1, 2, "changed"),
    ]
    written_df = (
        spark.read.parquet(str(tmp_path))
        .filter("generation > 0")
        .select("generation", "file_name")
        .distinct()
    )
    assert tuples(written_df) == [(1, "emptied"), (1, "replaced")]


def test_late_document_does_not_overwrite_newer_labels(spark, tmp_path):
    old_doc = (
        8,
        MONDAY,
        document({1: "old.jpg", 2: "b.jpg"}, None, [(1, 5), (2, 7), (2, 3), (2, 7)]),
    )
    new_doc = (3, TUESDAY, document({1: "new.jpg"}, None, [(2, 9)]))
    for batch in ([new_doc], [old_doc, old_doc, (9, TUESDAY, None)], [new_doc]):
        upsert_labels(make_df(spark, batch, ANNOTATION_DOCS_SCHEMA), tmp_path)
    current_df = read_current_labels(spark, tmp_path).drop("delivered_at")
    assert tuples(current_df) == [(1, 3, "new.jpg", []), (2, 8, "b.jpg", [3, 7])]


def test_maintenance_jobs_run_end_to_end_from_inbox_to_index(spark, tmp_path):
    write_table(
        samples.make_descriptors_df(spark, sum(BATCHES, [])), tmp_path / "inbox"
    )
    write_table(
        samples.codebook(spark, {10: descriptor(0), 20: descriptor(9)}),
        tmp_path / "codebook",
    )
    assert (
        upkeep.watch_descriptors(spark, tmp_path / "inbox", tmp_path / "stored").count()
        == 8
    )
    current_df = upkeep.upsert(
        spark, tmp_path / "inbox", tmp_path / "current", compact=True
    )
    assert tuples(current_df, "record_id") == [(3,), (6,)]
    postings_df = upkeep.update_index(
        spark,
        tmp_path / "stored",
        tmp_path / "codebook",
        tmp_path / "index",
        compact=True,
    )
    assert tuples(postings_df) == [
        (10, "emptied", 1),
        (10, "tied", 1),
        (20, "replaced", 2),
    ]


def test_merge_labels_reads_batch_from_path(spark, tmp_path):
    write_table(
        make_df(
            spark,
            [(8, MONDAY, document({1: "a.png"}, None, [(1, 5)]))],
            ANNOTATION_DOCS_SCHEMA,
        ),
        tmp_path / "docs",
    )
    labels_df = upkeep.merge_labels(
        spark, tmp_path / "docs", tmp_path / "labels", compact=True
    )
    assert tuples(labels_df, "category_ids") == [([5],)]


def test_training_on_upserted_table_uses_only_current_rows(spark, tmp_path):
    for batch_index, batch in enumerate(BATCHES):
        write_table(samples.make_descriptors_df(spark, batch), tmp_path / "batch")
        upkeep.upsert(
            spark, tmp_path / "batch", tmp_path / "table", compact=batch_index == 1
        )
    assert tuples(read_descriptors(spark, tmp_path / "table"), "record_id") == [
        (3,),
        (6,),
    ]
    history_df = train(spark, tmp_path / "table", tmp_path / "run", k=1, max_iter=1)
    assert tuples(history_df, "centroid", "cluster_size") == [(descriptor(6), 3)]


def test_extractions_without_ids_or_timestamps_are_deduplicated_by_file_name(
    spark, tmp_path
):
    rows = [("a", [descriptor(0)]), ("a", [descriptor(9)])] * 2
    write_table(
        make_df(spark, rows, "file_name string, features array<array<double>>"),
        tmp_path / "batch",
    )
    codebook = samples.codebook(spark, {10: descriptor(0), 20: descriptor(9)})
    update_live_index(
        read_descriptors(spark, tmp_path / "batch"), codebook, tmp_path / "index"
    )
    assert tuples(read_live_index(spark, tmp_path / "index"), "file_name", "n") == [
        ("a", 1)
    ]


def test_small_merge_shuffle_does_not_grow_with_table_size(spark, tmp_path):
    shuffled_row_counts = []
    for size in (100, 50_000):
        table = VersionedTable(
            spark, tmp_path / str(size), "key long, version long", "key", ["version"]
        )
        table.merge(spark.range(size).selectExpr("id AS key", "1L AS version"))
        with recorded_events(spark, "StageCompleted") as stages:
            table.merge(make_df(spark, [(5, 2), (-1, 1)], "key long, version long"))
        shuffled_row_counts.append(count_shuffled_rows(stages))
    assert 0 < shuffled_row_counts[0] == shuffled_row_counts[1] < 20


def test_failed_publish_preserves_previous_codebook_and_postings(spark, tmp_path):
    postings_df = make_df(spark, [(1, "a", 1, 0.0)], PUBLISHED_POSTINGS_SCHEMA)
    publish_index(samples.codebook(spark, {1: [0]}), postings_df, tmp_path)
    with pytest.raises(PySparkException):
        publish_index(
            samples.codebook(spark, {2: [9]}),
            postings_df.withColumn("n", col("file_name").cast("long")),
            tmp_path,
        )
    assert list(map(tuples, read_published_index(spark, tmp_path))) == [
        [(1, [0.0])],
        [(1, "a", 1, 0.0)],
    ]
    assert tuples(read_codebook(spark, tmp_path)) == [(1, [0.0])]


def test_refresh_vocabulary_and_index_matches_training_on_current_rows(
    spark, data_dir, archive
):
    current_rows = run_sql(
        f"SELECT record_id FROM image_descriptors QUALIFY {IS_LATEST_EXTRACTION}",
        data_dir,
    )
    is_current = np.isin(
        [record_id for record_id, _ in archive.place], current_rows["record_id"]
    )
    points, centroids = archive.points[is_current], dict(
        zip(archive.word_ids, archive.centres)
    )
    for _ in range(10):
        centroids = {
            cluster_id: np.array(centroid)
            for cluster_id, centroid, *_ in run_lloyd_iteration(points, centroids)
        }
    squared_distances = pairwise_squared_distances(points, list(centroids.values()))
    errors_by_posting = defaultdict(list)
    for name, row in zip(archive.names[is_current].tolist(), squared_distances):
        errors_by_posting[list(centroids)[row.argmin()], name].append(float(row.min()))
    expected = [
        (*posting, len(errors), sum(errors))
        for posting, errors in errors_by_posting.items()
    ]
    assert_same_rows(refresh_vocabulary_and_index(spark, data_dir), expected)
