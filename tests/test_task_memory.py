"""Tests that the memory usage of training and extraction tasks does not grow with partition size."""

import tracemalloc
import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pixlex.functions.arrays import from_matrix, to_matrix
from pixlex.jobs.images import extract
from pixlex.operators import extraction, kmeans
from pixlex.operators.blocks import Blocks, aggregate_sums
from pixlex.operators.centroids import cluster_members
from pixlex.operators.codebook import Codebook
from pixlex.sources.images import write_image_pack
from pixlex.workspace import BATCH_BYTES_SETTING, small_batches
from tests.support import settings

CENTRES = Codebook.numbered([np.zeros(128), np.full(128, 9)])


def run_iteration_task(batches) -> list[pa.RecordBatch]:
    """Run the partial aggregation task of a recorded k-means iteration in the current process."""
    return kmeans._compute_partial_aggregates(
        SimpleNamespace(mapInArrow=lambda task, _: list(task(batches))), CENTRES
    )


def test_member_names_do_not_retain_vector_buffers():
    batch = pa.record_batch(
        {"file_name": ["a"] * 100, "vec": from_matrix(np.ones((100, 128)))}
    )
    buffer_refs, live_buffer_counts = [], []

    def generate_batches():
        for _ in range(20):
            buffer = np.frombuffer(batch.serialize(), np.uint8).copy()
            buffer_refs.append(weakref.ref(buffer))
            live_buffer_counts.append(sum(ref() is not None for ref in buffer_refs))
            yield pa.ipc.read_record_batch(pa.py_buffer(buffer), batch.schema)

    (aggregates,) = run_iteration_task(generate_batches())
    assert aggregates["images"].to_pylist() == [["a"] * 2000]
    assert max(live_buffer_counts) <= 2


def test_cached_partition_is_read_in_bounded_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def accumulate_sums(sums, batch):
        sums += to_matrix(batch["vec"]).sum(axis=0)

    with Blocks(
        spark.range(150_000, numPartitions=1).selectExpr(
            "array_repeat(id % 3D, 128) AS vec"
        )
    ) as blocks:
        assert (
            aggregate_sums(blocks, (128,), accumulate_sums).tolist() == [150_000] * 128
        )
        assert (
            max(
                row.size
                for row in blocks._blocks.mapInArrow(
                    get_batch_sizes, "size long"
                ).collect()
            )
            < 8 << 20
        )


def test_uint8_descriptors_are_upcast_in_chunks():
    vectors = np.full((50_000, 128), 8, np.uint8)
    batch = pa.record_batch(
        {"file_name": ["a"] * len(vectors), "vec": from_matrix(vectors)}
    )
    tracemalloc.start()
    try:
        (aggregates,) = run_iteration_task([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert aggregates["sums"].to_pylist() == [[50_000, 50_000 * 128, *[400_000] * 128]]
    assert peak_bytes < 4 * vectors.nbytes


def test_file_names_are_not_duplicated_in_memory_per_descriptor():
    names = [f"{'folder/' * 30}{i // 100:03}.jpg" for i in range(10_000)]
    batch = pa.record_batch(
        {"file_name": names, "vec": from_matrix(np.arange(10_000.0)[:, None] % 20)}
    )
    points = SimpleNamespace(mapInArrow=lambda task, _: task([batch] * 25))
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []
    n_members = 0
    for aggregates in kmeans._compute_partial_aggregates(
        points, Codebook.numbered(np.arange(20.0)[:, None])
    ):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        n_members += len(aggregates["images"].flatten())
    assert n_members == 250_000
    assert max(allocated_bytes) < n_members * len(names[0]) / 3


def test_member_lists_are_complete_and_sorted_across_batches(spark):
    assignments_df = spark.range(70_000, numPartitions=1).selectExpr(
        "id % 7 * 10 AS cluster_id",
        "if(id % 1000 = 0, NULL, string(id * 31 % 15013)) AS file_name",
    )
    expected = {}
    for cluster_id, name in assignments_df.collect():
        expected.setdefault(cluster_id, []).append(name)
    assert cluster_members(assignments_df).collect() == [
        (cluster_id, sorted(names, key=lambda name: (name is None, name)))
        for cluster_id, names in sorted(expected.items())
    ]


def test_image_pack_is_decoded_in_bounded_batches(spark, tmp_path, monkeypatch):
    # Synthetic files: JPEG magic bytes followed only by spaces.
    files_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS path", "concat(X'FFD8FF', binary(space(100000))) AS content"
    )
    original_decode = extraction._decode

    def check_batch_size(batch):
        assert batch.nbytes < 2 << 20
        return batch

    monkeypatch.setattr(
        extraction,
        "_decode",
        lambda batches: original_decode(map(check_batch_size, batches)),
    )
    extracted_df = extract(
        spark,
        write_image_pack(files_df, tmp_path / "pack"),
        tmp_path / "descriptors",
        partitions=1,
    )
    assert extracted_df.groupBy("status").count().collect() == [("corrupt", 200)]


def test_small_batches_preserves_session_config(spark):
    with pytest.raises(OSError), small_batches(spark):
        raise OSError
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
    with settings(spark, {BATCH_BYTES_SETTING: "5m"}):
        with small_batches(spark):
            assert spark.conf.get(BATCH_BYTES_SETTING) == "5m"
        assert spark.conf.get(BATCH_BYTES_SETTING) == "5m"
