"""Tests that streaming jobs process data exactly once despite late rows, duplicates and batch replays."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pytest

from pixlex.schemas import (
    ANNOTATION_DOCS_SCHEMA,
    DESCRIPTORS_SCHEMA,
    IMAGE_FILES_SCHEMA,
    QUERIES_SCHEMA,
)
from pixlex.sources.batch_log import BatchLog
from pixlex.sources.descriptors import read_descriptors
from pixlex.streaming import intake, pairing, searches, vocabulary
from pixlex.streaming.runner import read_inbox_stream
from tests import samples
from tests.samples import descriptor, document, make_df, generate_image, png
from tests.support import assert_same_rows, tuples

EARLY = datetime(2020, 1, 1, 23, 59)
LATE = datetime(2024, 3, 5)
FIRST_BATCH = [
    (1, "a", LATE, [descriptor(0), descriptor(8)]),
    (2, "b", EARLY, [descriptor(2)]),
    (3, None, LATE, [descriptor(0)]),
]
SECOND_BATCH = [
    (4, "b", EARLY, [descriptor(2), None]),
    (5, "c", None, [descriptor(5)]),
    (6, "d", LATE, []),
]


class Inbox:
    """An input directory used as a streaming file source."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def deliver(self, rows: list[tuple]) -> None:
        make_df(self._spark, rows, self._schema).coalesce(1).write.parquet(
            f"{self._folder}/{uuid.uuid4()}"
        )

    def stream(self, batch_bytes: int | None = None):
        return read_inbox_stream(self._spark, self._folder, self._schema, batch_bytes)


def run_and_replay_last_batch(start_query, output_dir: Path) -> None:
    """Run a query, then replay its last batch to simulate a failure just before the checkpoint commit."""
    start_query().awaitTermination()
    commits_dir = output_dir / "_progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for commit_file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        commit_file.unlink(missing_ok=True)
    query = start_query()
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [
        int(last_commit.name)
    ]


def run_micro_batches(
    spark,
    folder: Path,
    start_query,
    batches=(FIRST_BATCH, SECOND_BATCH),
    schema: str = DESCRIPTORS_SCHEMA,
) -> Path:
    inbox = Inbox(spark, folder / "inbox", schema)
    output_dir = folder / "output"
    for rows in batches:
        inbox.deliver(rows)
        run_and_replay_last_batch(
            lambda: start_query(inbox.stream(), output_dir), output_dir
        )
    return output_dir


@pytest.fixture(scope="module")
def codebook(spark):
    return samples.codebook(
        spark, {10: descriptor(0), 20: descriptor(10), 30: descriptor(200)}
    )


def test_each_file_is_extracted_once(spark, tmp_path):
    batches = [
        [("a", LATE, png(generate_image(1))), ("null", LATE, None)],
        [("late", EARLY, png(generate_image(1)))],
    ]
    output_dir = run_micro_batches(
        spark, tmp_path, intake.start_extraction, batches, IMAGE_FILES_SCHEMA
    )
    statuses = tuples(intake.read_extractions(spark, output_dir), "file_name", "status")
    assert statuses == [("a", "ok"), ("late", "ok"), ("null", "empty")]
    first, second = read_descriptors(spark, output_dir).collect()
    assert first.features == second.features != []


def test_intake_deduplicates_extractions(spark, tmp_path):
    duplicates = [(100 + i, "c", None, [descriptor(5)]) for i in range(50)]
    reordered = [
        (7, "a", LATE, [descriptor(8), descriptor(0)]),
        (8, "a", None, [descriptor(8), descriptor(0)]),
    ]
    output_dir = run_micro_batches(
        spark,
        tmp_path,
        intake.start_intake,
        (FIRST_BATCH, SECOND_BATCH + duplicates + reordered),
    )
    assert_same_rows(
        intake.read_intake(spark, output_dir).select("file_name", "status"),
        [
            *[("a", "ok")] * 3,
            ("b", "ok"),
            ("c", "ok"),
            ("d", "no_descriptors"),
            (None, "no_name"),
        ],
    )


def test_each_row_is_searched_once(spark, tmp_path, codebook):
    output_dir = run_micro_batches(
        spark,
        tmp_path,
        lambda df, path: searches.start_cluster_search(df, codebook, path),
    )
    expected = [
        (1, 10, "a", 1, 1),
        (1, 20, "a", 1, 2),
        (2, 10, "b", 1, 1),
        (4, 10, "b", 1, 1),
        (5, 10, "c", 1, 1),
    ]
    assert tuples(searches.read_ranked_clusters(spark, output_dir)) == expected


def test_each_alert_is_emitted_once(spark, tmp_path, codebook):
    queries_df = make_df(
        spark, [(1, None, [descriptor(10)]), (2, None, None)], QUERIES_SCHEMA
    )
    output_dir = run_micro_batches(
        spark,
        tmp_path,
        lambda df, path: searches.start_saved_search_alerts(
            df, queries_df, codebook, path
        ),
    )
    assert tuples(searches.read_alerts(spark, output_dir)) == [(1, 1, "a", 0.5)]


def test_daily_metrics_include_rows_arriving_years_late(spark, tmp_path, codebook):
    output_dir = run_micro_batches(
        spark,
        tmp_path,
        lambda df, path: vocabulary.start_daily_fit_metrics(df, codebook, path),
    )
    assert tuples(vocabulary.read_daily_fit_metrics(spark, output_dir)) == [
        (date(2020, 1, 1), 10, 2, 1.0, 4.0),
        (date(2024, 3, 5), 10, 1, 0.5, 0.0),
        (date(2024, 3, 5), 20, 1, 0.5, 4.0),
    ]


def test_online_codebook_is_idempotent_on_batch_replay(spark, tmp_path, codebook):
    assert (
        tuples(
            vocabulary.read_online_codebook(spark, tmp_path / "output", codebook),
            "n_descriptors",
        )
        == [(0,)] * 3
    )
    output_dir = run_micro_batches(
        spark,
        tmp_path,
        lambda df, path: vocabulary.start_online_codebook(df, codebook, path),
    )
    # The first batch moves the centroids to 2/3 and 9, so 5 is no longer equidistant and is assigned to the second.
    expected = [
        (10, descriptor(1), 3),
        (20, descriptor(23 / 3), 2),
        (30, descriptor(200), 0),
    ]
    assert_same_rows(
        vocabulary.read_online_codebook(spark, output_dir, codebook), expected
    )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, codebook):
    inbox = Inbox(spark, tmp_path / "inbox", DESCRIPTORS_SCHEMA)
    inbox.deliver(FIRST_BATCH)
    inbox.deliver(SECOND_BATCH)
    backlog_df = inbox.stream(batch_bytes=1)
    query = searches.start_cluster_search(
        backlog_df, codebook, tmp_path / "output", "100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    assert len(list(tmp_path.glob("output/generation=*"))) == 2
    assert searches.read_ranked_clusters(spark, tmp_path / "output").count() == 5


def test_batch_log_compaction_limits_directories_read(spark, tmp_path):
    for batch_id in range(8):
        for value in (batch_id, -1):
            BatchLog(spark, tmp_path, "id long", fan_in=2).append(
                batch_id, spark.range(value, value + (batch_id != 2))
            )
    log = BatchLog(spark, tmp_path, "id long", fan_in=2)
    for n_batches in (0, 3, 6, 7, 8):
        assert tuples(log.before(n_batches)) == [
            (batch_id,) for batch_id in range(n_batches) if batch_id != 2
        ]
        assert (
            len({Path(file).parent for file in log.before(n_batches).inputFiles()})
            == n_batches.bit_count()
        )
    assert tuples(log.batch(7)) == [(7,)] and log.batch(2).isEmpty()


@pytest.mark.parametrize("fan_in", [16, 2])
def test_files_and_annotations_join_in_any_arrival_order(spark, tmp_path, fan_in):
    file_inbox = Inbox(spark, tmp_path / "files", IMAGE_FILES_SCHEMA)
    doc_inbox = Inbox(spark, tmp_path / "docs", ANNOTATION_DOCS_SCHEMA)
    first_doc = (
        1,
        EARLY,
        document({1: "a", 2: "b", 3: "b"}, None, [(2, 9), (3, 4), (3, 9), (8, 1)]),
    )
    second_doc = (2, LATE, document({7: "a", 8: "never"}, None, [(7, 5)]))
    output_dir = tmp_path / "output"
    for paths, docs in [
        (["x/a"], [first_doc]),
        (["x/b", "y/a"], [first_doc, second_doc, (3, LATE, None)]),
    ]:
        file_inbox.deliver([(path, LATE, None) for path in paths])
        doc_inbox.deliver(docs)
        run_and_replay_last_batch(
            lambda: pairing.start_file_annotation_join(
                file_inbox.stream(), doc_inbox.stream(), output_dir, fan_in=fan_in
            ),
            output_dir,
        )
    expected = [
        ("x/a", 1, []),
        ("x/a", 2, [5]),
        ("x/b", 1, [4, 9]),
        ("y/a", 1, []),
        ("y/a", 2, [5]),
    ]
    assert tuples(pairing.read_pairs(spark, output_dir)) == expected
