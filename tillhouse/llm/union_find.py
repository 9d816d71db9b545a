"""Connected components using union-find within each task, then star contraction across tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.components import connected_components
from tillhouse.sources.scratch import materialize


def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to ``num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Given a two-column edge list, return each ``id`` and its ``root``, the smallest id in its component.

    Root nodes are omitted. A task buffers about ``links_per_task`` edges at a time, regardless of component size.
    """

    def build_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, endpoints = np.unique(
            np.hstack([[batch["a"], batch["b"]] for batch in batches]),
            return_inverse=True,
        )
        roots = ids[find_roots(len(ids), *endpoints.reshape(2, -1))]
        return pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield build_forest(buffer)
                buffer = []
        if buffer:
            yield build_forest(buffer)

    stored = materialize(edges.toDF("a", "b").filter("a <> b"), "links")
    num_tasks = max(1, math.ceil(stored.count() / links_per_task))
    return connected_components(
        stored.coalesce(num_tasks).mapInArrow(contract_partition, "id long, root long")
    ).toDF("id", "root")
