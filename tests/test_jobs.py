"""Tests for the jobs and the CLI: argument validation, overwriting output and resuming after a failure."""

import logging
from pathlib import Path

import numpy as np
import pytest

from pixlex import cli
from pixlex.jobs import end_to_end, training
from pixlex.jobs.descriptors import load_text_vectors
from pixlex.jobs.images import extract, extract_files, pack
from pixlex.jobs.search import search_files
from pixlex.operators.history import postings, stored_clusters
from pixlex.schemas import IMAGES_SCHEMA, SNAPSHOT_SCHEMA, STORED_RUNS_SCHEMA
from pixlex.sources.descriptors import read_descriptors
from pixlex.sources.files import Location, decode_original_path, write_files
from pixlex.sources.images import read_image_pack, read_images, write_image_pack
from pixlex.sources.snapshots import (
    read_codebook,
    read_history,
    write_codebook,
    write_runs,
)
from tests import samples
from tests.samples import make_df, generate_image, png
from tests.support import assert_same_rows, get_physical_plan, tuples


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def list_snapshot_names(run_dir: Path) -> list[str]:
    return sorted(path.name for path in run_dir.iterdir() if path.is_dir())


@pytest.fixture(scope="module")
def photos(tmp_path_factory) -> Path:
    photos_dir = tmp_path_factory.mktemp("photos")
    (photos_dir / "fête, 2nd").mkdir()
    files = {
        "a.jpg": png(generate_image(1)),
        "fête, 2nd/b.jpg": png(generate_image(2)),
        "flat.png": png(np.zeros((20, 20))),
    }
    for name, content in {**files, "it's junk.jpg": b"made-up junk"}.items():
        (photos_dir / name).write_bytes(content)
    return photos_dir


@pytest.fixture(scope="module")
def annotations(tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("annotations") / "objects.json"
    path.write_text(samples.document(**samples.EXAMPLE_DOCUMENT))
    return path


@pytest.fixture(scope="module")
def descriptors(spark, tmp_path_factory) -> str:
    """Write a Parquet table with only the ``fileName`` and ``features`` columns and return its path."""
    path = str(tmp_path_factory.mktemp("descriptors") / "table")
    rng = np.random.default_rng(0)
    rows = [
        (
            f"{image}.jpg",
            [samples.descriptor(*rng.integers(0, 256, 2)) for _ in range(30)],
        )
        for image in range(10)
    ]
    make_df(
        spark, rows, "fileName string, features array<array<double>>"
    ).write.parquet(path)
    return path


def test_pack_replaces_previous_output(spark, photos, tmp_path):
    expected = [(f"file:{path}", path.read_bytes()) for path in photos.rglob("*.*")]
    write_image_pack(make_df(spark, [("stale", b"x")], IMAGES_SCHEMA), tmp_path)
    for generation, num_partitions in enumerate([6, 1], start=1):
        assert_same_rows(pack(spark, photos, tmp_path, num_partitions), expected)
        assert (
            len(list(tmp_path.glob(f"generation={generation}/part-*")))
            == num_partitions
        )
    with pytest.raises(FileExistsError):
        write_image_pack(read_images(spark, photos), tmp_path, mode="error")


def test_pack_writes_plain_sequence_file_and_logs_superseded_files(
    spark, tmp_path, caplog
):
    for content, expected_dir in [(b"first", "pack"), (b"second", "pack/generation=0")]:
        output_path = write_image_pack(
            make_df(spark, [("a", content)], IMAGES_SCHEMA), tmp_path / "pack", 1
        )
        assert output_path == f"file:{tmp_path}/{expected_dir}"
        assert spark.sparkContext.sequenceFile(output_path).collect() == [
            ("a", content)
        ]
    assert f"safe to remove: file:{tmp_path}/pack/part-00000" in caplog.text


def test_extraction_includes_underscore_prefixed_files_and_progressive_jpegs(
    spark, tmp_path
):
    valid_png = png(generate_image(1))
    input_dir = tmp_path / "card"
    progressive_jpeg = samples.reencode(spark, valid_png, "jpeg", progressive=True)
    valid_files = {
        "_DSC0001.png": valid_png,
        "_raw/_MG 2.jpg": progressive_jpeg,
        "IMG_3.png": valid_png,
    }
    (input_dir / "_raw").mkdir(parents=True)
    excluded_files = {
        "cut.jpg": progressive_jpeg[:-99],
        "blank": b"",
        "_SUCCESS": b"",
        ".hidden": valid_png,
    }
    for name, content in (valid_files | excluded_files).items():
        (input_dir / name).write_bytes(content)
    valid_paths = [(f"file:{input_dir}/{name}",) for name in valid_files]
    pack(spark, input_dir, tmp_path / "pack")
    extracted_df = extract(spark, tmp_path / "pack", tmp_path / "table")
    assert tuples(extracted_df, "status") == [
        ("corrupt",),
        ("empty",),
        ("ok",),
        ("ok",),
        ("ok",),
    ]
    assert_same_rows(
        extracted_df.filter("status = 'ok'").select("file_name"), valid_paths
    )
    jvm_extracted_df = extract_files(spark, input_dir, tmp_path / "table")
    assert set(valid_paths) <= set(
        tuples(jvm_extracted_df.filter("status = 'ok'"), "file_name")
    )
    write_codebook(
        samples.codebook(spark, {1: samples.descriptor(90)}), tmp_path / "words"
    )
    assert_same_rows(
        search_files(spark, input_dir, tmp_path / "words", tmp_path / "hits").select(
            "path"
        ),
        valid_paths,
    )
    assert tuples(read_images(spark, input_dir / "_DSC0001.png")) == [
        (*valid_paths[0], valid_png)
    ]


def test_empty_directory_produces_empty_pack(spark, tmp_path):
    (tmp_path / "photos").mkdir()
    assert pack(spark, tmp_path / "photos", tmp_path / "pack", 2).isEmpty()
    assert extract(spark, tmp_path / "pack", tmp_path / "table").isEmpty()


def test_load_text_vectors_rejects_malformed_and_non_finite_lines(spark, tmp_path):
    valid = {
        "7.75 1": (7, [1.0]),
        "-7.9e0 +2 1e3": (-7, [2.0, 1000.0]),
        "1" + " 0" * 5000: (1, [0.0] * 5000),
    }
    invalid = [
        "",
        "7",
        "1  2",
        " 1 2",
        "1 2 ",
        "1\t2",
        "1 2\r",
        "1 2,5",
        "1 nan",
        "1 1e999",
        "1 2d",
        f"{2**53} 1",
    ]
    (tmp_path / "vectors.txt").write_bytes(
        "".join(f"{line}\n" for line in [*valid, *invalid]).encode()
    )
    vectors_df = load_text_vectors(
        spark, tmp_path / "vectors.txt", tmp_path / "rejects"
    )
    assert_same_rows(vectors_df.select("id", "vec"), list(valid.values()))
    assert_same_rows(
        spark.read.text(f"{tmp_path}/rejects", lineSep="\n"), list(zip(invalid))
    )


def test_plain_sequence_files_can_be_read(spark, photos, tmp_path):
    spark.sparkContext.binaryFiles(f"{photos}/a.jpg").saveAsSequenceFile(
        f"{tmp_path}/pack"
    )
    assert tuples(read_image_pack(spark, tmp_path / "pack")) == [
        (f"file:{photos}/a.jpg", png(generate_image(1)))
    ]


def test_extraction_logs_status_counts_and_records_rejected_images(
    spark, photos, tmp_path, caplog
):
    pack(spark, photos, tmp_path / "pack", 2)
    with caplog.at_level(logging.INFO, "pixlex"):
        extracted_df = extract(spark, tmp_path / "pack", tmp_path / "table", 2)
    assert "read 4 images: {'featureless': 1, 'not_image': 1, 'ok': 2}" in caplog.text
    assert tuples(extracted_df, "status") == [
        ("featureless",),
        ("not_image",),
        ("ok",),
        ("ok",),
    ]
    assert read_descriptors(spark, tmp_path / "table").count() == 2


def test_jvm_decoder_gives_same_results_for_lossless_files(spark, photos, tmp_path):
    pack(spark, photos, tmp_path / "pack", 2)
    expected_df = extract(spark, tmp_path / "pack", tmp_path / "a", 2).drop(
        "status", "extracted_at"
    )
    assert_same_rows(
        extract_files(spark, photos, tmp_path / "b").drop("status", "extracted_at"),
        expected_df,
    )
    write_codebook(
        samples.codebook(
            spark, {1: samples.descriptor(90), 2: samples.descriptor(0, 90)}
        ),
        tmp_path / "c",
    )
    hits = tuples(search_files(spark, photos, tmp_path / "c", tmp_path / "hits"))
    assert (
        tuples(
            search_files(
                spark, photos, tmp_path / "c", tmp_path / "hits", any_format=True
            )
        )
        == hits
        != []
    )


def test_write_files_round_trips_arbitrary_paths(spark, tmp_path):
    paths = [
        "a/_hidden.jpg",
        ".dot",
        "../up",
        "/rooted",
        "a//b",
        "c:d",
        "50%+[x]*.jpg",
        "é/é.gz",
        "A",
        "a b",
    ]
    paths += [
        "a/" + "é" * 100,
        "a/b._COPYING_",
        "a/../../up",
        "trailing/",
        "a/k=v/c",
        "back\\slash",
        "two\nlines",
    ]
    files_df = make_df(spark, [(path, path.encode()) for path in paths], IMAGES_SCHEMA)
    output_dir = tmp_path / "o u t"
    write_files(files_df, output_dir)
    loaded_df = read_images(spark, output_dir)
    assert_same_rows(
        loaded_df.withColumn(
            "path", decode_original_path(loaded_df.path, Location(spark, output_dir))
        ),
        files_df,
    )
    assert list(tmp_path.iterdir()) == [output_dir]


def test_invalid_arguments_fail_before_writing_output(
    spark, photos, descriptors, tmp_path
):
    output_dir = tmp_path / "output"
    with pytest.raises(FileNotFoundError):
        pack(spark, tmp_path / "nowhere", output_dir)
    for job, arguments in [
        (pack, (photos, output_dir, 0)),
        (pack, (photos, "")),
        (pack, (photos, photos.parent)),
        (pack, (photos, photos / "inside")),
        (training.train, (descriptors, output_dir)),
        (training.train, (descriptors, output_dir, 2.5)),
    ]:
        with pytest.raises(ValueError):
            job(spark, *arguments)
    assert not output_dir.exists()


def test_training_does_not_overwrite_unrelated_directory(spark, descriptors, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="not a training run"):
        training.train(spark, descriptors, tmp_path, k=2)
    assert (tmp_path / "notes.txt").exists()


def test_rerun_with_fewer_iterations_removes_stale_snapshots(
    spark, descriptors, tmp_path
):
    training.train(spark, descriptors, tmp_path, k=5, max_iter=3)
    history_df = training.train(spark, descriptors, tmp_path, k=2, max_iter=2)
    assert list_snapshot_names(tmp_path) == ["Iteration-00000", "Iteration-00001"]
    assert spark.read.parquet(f"{tmp_path}/Iteration-00001").columns == [
        "cluster_id",
        "centroid",
        "images",
        "loss",
    ]
    assert_same_rows(
        stored_clusters(read_history(spark, tmp_path)).drop("run_id"),
        history_df.drop("sse"),
    )
    for path, iteration in [(tmp_path / "Iteration-00000", 0), (tmp_path, 1)]:
        codebook_df = read_codebook(spark, path)
        assert_same_rows(
            codebook_df,
            history_df.filter(f"iteration = {iteration}").select(
                "cluster_id", "centroid"
            ),
        )
        assert "images" not in get_physical_plan(codebook_df)


def test_interrupted_run_resumes_from_last_complete_snapshot(
    spark, descriptors, tmp_path, monkeypatch
):
    baseline_dir = tmp_path / "whole"
    interrupted_dir = tmp_path / "stopped"
    original_write = training.write_snapshot

    def fail_on_iteration_two(snapshot_df, run_dir, iteration):
        if iteration == 2:
            (run_dir / "Iteration-00002").mkdir()
            (run_dir / "Iteration-00002" / "part-0.parquet").write_bytes(
                b"PAR1 made-up torn file"
            )
            raise SimulatedJobFailure
        original_write(snapshot_df, run_dir, iteration)

    training.train(spark, descriptors, baseline_dir, k=5, max_iter=4)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(training, "write_snapshot", fail_on_iteration_two)
        training.train(spark, descriptors, interrupted_dir, k=5, max_iter=4)
    assert tuples(
        read_history(spark, interrupted_dir).select("iteration").distinct()
    ) == [(0,), (1,)]
    with pytest.raises(FileNotFoundError, match="no completely written snapshot"):
        read_codebook(spark, interrupted_dir / "Iteration-00002")

    snapshot_mtimes = get_file_mtimes(interrupted_dir / "Iteration-00001")
    resumed_df = training.train(
        spark, descriptors, interrupted_dir, k=5, max_iter=4, resume=True
    )
    assert (
        tuples(resumed_df.select("iteration").distinct()) == [(2,), (3,)]
        and snapshot_mtimes.items() <= get_file_mtimes(interrupted_dir).items()
    )
    for view in (stored_clusters, postings):
        assert tuples(view(read_history(spark, interrupted_dir))) == tuples(
            view(read_history(spark, baseline_dir))
        )

    final_mtimes = get_file_mtimes(interrupted_dir)
    assert training.train(
        spark, descriptors, interrupted_dir, k=5, max_iter=4, resume=True
    ).isEmpty()
    assert get_file_mtimes(interrupted_dir) == final_mtimes


def test_resuming_converged_run_is_a_no_op(spark, descriptors, tmp_path):
    training.train(spark, descriptors, tmp_path, k=1)
    assert training.train(spark, descriptors, tmp_path, k=1, resume=True).isEmpty()
    assert list_snapshot_names(tmp_path) == ["Iteration-00000", "Iteration-00001"]


def test_read_history_parses_iteration_from_directory_name(spark, tmp_path):
    snapshot_df = make_df(spark, [(4, [1.0], ["a"], "1e-05")], SNAPSHOT_SCHEMA)
    for iteration in (10, 2):
        snapshot_df.write.parquet(f"{tmp_path}/Iteration-{iteration:05d}")
    assert_same_rows(
        read_history(spark, tmp_path),
        [(0, iteration, 4, [1.0], ["a"], 1e-5) for iteration in (2, 10)],
    )


def test_overwriting_one_run_preserves_other_partitions(spark, tmp_path):
    def make_history_df(*snapshot_keys):
        return make_df(
            spark,
            [(*key, 0, [1.0], ["a"], 0.1) for key in snapshot_keys],
            samples.HISTORY_SCHEMA,
        )

    write_runs(make_history_df((1, 0), (1, 3), (1, 4), (2, 0), (2, 1)), tmp_path)
    other_run_mtimes = get_file_mtimes(tmp_path / "run_id=2")
    write_runs(
        read_history(spark, tmp_path).filter("run_id = 1 AND iteration < 4"), tmp_path
    )
    assert_same_rows(
        read_history(spark, tmp_path), make_history_df((1, 0), (1, 3), (2, 0), (2, 1))
    )
    assert (
        list_snapshot_names(tmp_path) == ["run_id=1", "run_id=2"]
        and get_file_mtimes(tmp_path / "run_id=2") == other_run_mtimes
    )
    assert list_snapshot_names(tmp_path / "run_id=1") == [
        "Iteration-00000",
        "Iteration-00003",
    ]
    assert spark.read.parquet(f"{tmp_path}/run_id=1/Iteration-*").count() == 2


def test_read_history_detects_runs_table_by_content_and_raises_without_runs(
    spark, descriptors, tmp_path
):
    make_df(
        spark, [(7, "Iteration-00002", 4, [1.0], ["a"], "0.5")], STORED_RUNS_SCHEMA
    ).write.parquet(f"{tmp_path}/runs_table")
    assert tuples(read_history(spark, tmp_path / "runs_table")) == [
        (7, 2, 4, [1.0], ["a"], 0.5)
    ]
    (tmp_path / "empty").mkdir()
    for path in (tmp_path / "empty", descriptors):
        with pytest.raises(FileNotFoundError, match="holds no training run"):
            read_history(spark, path)


def test_images_to_reports_skips_completed_stages(
    spark, photos, annotations, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(end_to_end, "build_labels", simulate_failure)
        end_to_end.images_to_reports(spark, photos, annotations, tmp_path, max_iter=2)
    mtimes_before = get_file_mtimes(tmp_path)
    report = end_to_end.images_to_reports(
        spark, photos, annotations, tmp_path, max_iter=2
    ).collect()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    num_descriptors = sum(
        len(row.features)
        for row in read_descriptors(spark, tmp_path / "descriptors").collect()
    )
    assert (
        len(report) == 6
        and sum(row.cluster_size for row in report) == 2 * num_descriptors
    )
    assert all(1 <= 2 * row.cluster_purity <= 3 for row in report)
    with pytest.raises(FileExistsError, match="other arguments"):
        end_to_end.images_to_reports(spark, photos, annotations, tmp_path, k=4)


def test_cli_commands_run_end_to_end(spark, photos, annotations, tmp_path, capsys):
    for command in [
        f"pack {photos} {tmp_path}/pack --partitions 2",
        f"extract {tmp_path}/pack {tmp_path}/descriptors",
        f"--show 3 train {tmp_path}/descriptors {tmp_path}/run --k 3 --max-iter 2 --seed 5",
        f"search {photos}/a.jpg {tmp_path}/run/Iteration-00001 {tmp_path}/hits --text",
        f"fit-projection {tmp_path}/descriptors {tmp_path}/model",
        f"build-labels {annotations} {tmp_path}/labels",
        f"analyze {tmp_path}/run {tmp_path}/labels/super_category_lists {tmp_path}/model {tmp_path}/reports",
        f"export-charts {tmp_path}/reports {tmp_path}/charts",
    ]:
        cli.main(command.split())
    assert "cluster_size" in capsys.readouterr().out
    (result_path,) = tmp_path.glob("hits/image=a.jpg-*/part-*")
    counts = [
        int(line.strip("()").split(", ")[1])
        for line in result_path.read_text().splitlines()
    ]
    assert len(counts) == 3 and counts == sorted(counts, reverse=True)
    assert spark.read.csv(f"{tmp_path}/charts/frames", header=True).count() == 6


def test_plan_command_writes_output_and_reports_unknown_analysis(
    spark, data_dir, tmp_path, capsys
):
    cli.main(["plan", "steps.features.count_images", data_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).first().n_images > 0
    with pytest.raises(SystemExit):
        cli.main(["plan", "search.nothing", data_dir, str(tmp_path)])
    assert "no analysis 'search.nothing'" in capsys.readouterr().err
