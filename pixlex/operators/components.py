"""Connected components of a graph, by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from pixlex.functions.arrays import coalesce_batches
from pixlex.operators.bounds import join_lookup
from pixlex.workspace import materialize_with_metrics


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in edges (``a``, ``b``) to the representative of its ``component``, ignoring self-loops.

    Each task contracts its locally connected nodes into a root. A node assigned to several roots creates edges between
    them, which are contracted in the same way until none remain. Choosing roots by random priority removes a constant
    fraction of the nodes per iteration, so even long chains converge quickly.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings = []

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, edges_per_task):
            endpoints = pa.concat_arrays(batch.columns).dictionary_encode()
            roots = component_labels(
                len(endpoints.dictionary), *np.split(endpoints.indices.to_numpy(), 2)
            )
            yield pa.record_batch(
                {"node": endpoints.dictionary, "root": endpoints.dictionary.take(roots)}
            )

    def sort_key(node: str) -> Column:
        return struct(
            xxhash64(lit(len(mappings)), node).alias("priority"),
            col(node).alias("node"),
        )

    while True:
        endpoints = least(sort_key("a"), sort_key("b")).alias("a"), greatest(
            sort_key("a"), sort_key("b")
        ).alias("b")
        # The first node seen becomes the root, so sort to keep the choice deterministic across task retries.
        sorted_edges = (
            edges.filter("a != b").select(*endpoints).sortWithinPartitions("a", "b")
        )
        stars = sorted_edges.selectExpr("a.node AS a", "b.node AS b").mapInArrow(
            contract, f"node {node_type}, root {node_type}"
        )
        roots = stars.groupBy("node").agg(
            sort_array(collect_set(sort_key("root")))["node"].alias("roots")
        )
        roots, (n_remaining,) = materialize_with_metrics(
            roots, F.sum(size("roots") - 1)
        )
        mappings.append(roots.selectExpr("node", "roots[0] AS component"))
        if not n_remaining:
            break
        root_edges = roots.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )
        edges = root_edges.distinct().repartition(-(-n_remaining // edges_per_task))

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, components.toDF("component", "target"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("target", "component").alias("component")
        )
    return components


def component_labels(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node id in its component. Node ids start at 0."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return labels
