"""Resumable end-to-end pipeline from image files and annotations to cluster reports."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from pixlex.jobs.arguments import check_counts, check_paths
from pixlex.jobs.images import extract, pack
from pixlex.jobs.labels import build_labels
from pixlex.jobs.reports import analyze, read_reports
from pixlex.jobs.training import fit_projection, train
from pixlex.sources.files import Location
from pixlex.sources.labels import LIST_FOLDERS

log = logging.getLogger(__name__)


def images_to_reports(
    spark: SparkSession,
    images: str,
    annotations: str,
    output: str,
    k: int = 3,
    seed: int = 0,
    max_iter: int = 10,
    partitions: int | None = None,
) -> DataFrame:
    """Pack, extract, train, project, label and report, writing each stage to its own output subdirectory.

    On restart, completed stages and training iterations are skipped. An output directory cannot be reused
    with different arguments. Returns the joined visual and analysis reports.
    """
    check_counts(k=k, max_iter=max_iter, partitions=partitions)
    check_paths(spark, [images, annotations], output)
    inputs = [str(Location(spark, path)) for path in (images, annotations)]
    progress_root = Location(spark, output) / "_progress"
    progress_dir = (
        progress_root
        / hashlib.sha256(repr([*inputs, k, seed, max_iter]).encode()).hexdigest()[:16]
    )
    if set(progress_root.matches("*")) - {str(progress_dir)}:
        raise FileExistsError(f"{output} holds a run with other arguments")

    pack_dir, descriptors_dir, run_dir, model_dir, labels_dir, reports_dir = (
        f"{output}/{name}"
        for name in ("pack", "descriptors", "run", "projection", "labels", "reports")
    )
    stages = {
        "pack": lambda: pack(spark, images, pack_dir, partitions),
        "extract": lambda: extract(spark, pack_dir, descriptors_dir, partitions),
        "train": lambda: train(
            spark,
            descriptors_dir,
            run_dir,
            k,
            seed=seed,
            max_iter=max_iter,
            resume=True,
        ),
        "project": lambda: fit_projection(spark, descriptors_dir, model_dir),
        "label": lambda: build_labels(spark, annotations, labels_dir),
        "report": lambda: analyze(
            spark,
            run_dir,
            f"{labels_dir}/{LIST_FOLDERS['super_category']}",
            model_dir,
            reports_dir,
        ),
    }
    for name, stage in stages.items():
        if (progress_dir / name).is_complete():
            log.info("stage %s is already done", name)
        else:
            stage()
            (progress_dir / name).mark_complete()
    return read_reports(spark, reports_dir)
