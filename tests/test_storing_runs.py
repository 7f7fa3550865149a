"""Tests for writing training runs in bulk."""

import pytest

from pixlex.sources.files import Location
from pixlex.sources.snapshots import read_history, write_runs
from tests import samples
from tests.support import assert_same_rows, recorded_events, settings


def history(spark, n_runs: int, iterations: tuple[int, ...]):
    snapshots = [(run, iteration) for run in range(n_runs) for iteration in iterations]
    rows = [
        (*snapshot, cluster, [1.0, 0.1], ["a", "a"], 1e-5)
        for snapshot in snapshots
        for cluster in range(3)
    ]
    return samples.make_df(spark, rows, samples.HISTORY_SCHEMA)


def test_overwrite_uses_fewer_jobs_than_runs(spark, tmp_path):
    write_runs(history(spark, 30, (0, 2, 5, 6)), tmp_path)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        with recorded_events(spark, "JobStart") as jobs:
            write_runs(history(spark, 30, (2, 5)), tmp_path)
    assert len(jobs) < 30
    assert_same_rows(read_history(spark, tmp_path), history(spark, 30, (2, 5)))
    assert {path.name for path in tmp_path.glob("run_id=*/*")} == {
        "Iteration-00002",
        "Iteration-00005",
    }


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "run_id=1").mkdir()
    (tmp_path / "run_id=1" / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_runs(history(spark, 2, (0,)), tmp_path)
    assert (tmp_path / "run_id=1" / "notes.txt").exists()


def test_overwrites_runs_when_tasks_cannot_open_filesystem(
    spark, tmp_path, monkeypatch
):
    write_runs(history(spark, 2, (0, 1)), tmp_path)
    monkeypatch.setattr(Location, "uri", lambda _: "unknown://store/runs")
    write_runs(history(spark, 2, (0,)), tmp_path)
    assert_same_rows(read_history(spark, tmp_path), history(spark, 2, (0,)))


def test_listing_avoids_per_snapshot_jvm_calls(spark, tmp_path, monkeypatch):
    folders = [tmp_path / f"Iteration-{iteration:05d}" for iteration in range(500)]
    for folder in folders:
        folder.mkdir()
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    assert Location(spark, tmp_path).matches("Iteration-*") == [
        f"file:{folder}" for folder in folders
    ]
    assert 0 < sum(calls) < 100
