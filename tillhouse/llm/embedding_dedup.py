"""Embedding deduplication: bucket with a random-projection forest, verify pairs and find connected components.

Links (near-duplicate pairs) are counted locally without materializing an edge list. Each pair is
counted only in its first shared leaf, and each leaf emits one row per linked vector. Hyperplanes
cannot split dense clusters of near duplicates, so these *hubs* are detected up front. Vectors within
half the threshold angle of a hub's centre are guaranteed to be linked to each other, so they only
need to be compared with vectors outside the hub.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_offsets
from tillhouse.llm.batches import with_computed_columns
from tillhouse.llm.projection_forest import ProjectionForest
from tillhouse.llm.union_find import find_roots, find_connected_components
from tillhouse.llm.vectors import Vectors, as_matrix, paired_dot_products
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# Minimum sampled members per hub, and the sample size. Together they cap the number of hubs at 256.
_HUB_MEMBERS, _HUB_SAMPLE = 8, 2048
_NO_HUB = -1

# Well above the floating-point error of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-9

# Number of rows per chunk when computing a tile's similarity matrix.
_STRIP_ROWS = 256


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    leaf_rows: int = 2048,
    spill: float = 0.1,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    Vectors are linked if their cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability.
    The smallest id in each component is kept and used as the component id. Each split sends a
    fraction ``spill`` of its vectors to both children.

    Null vectors, zero vectors and vectors with null or non-finite elements have no links. Rows with
    a null id have no links and no component. Duplicate ids are counted once and share one result.
    Shorter vectors are zero-padded, other columns are ignored, and empty input gives empty output.
    """
    vectors = Vectors.usable(df, id_column, vector_column)
    width = vectors.width
    forest = ProjectionForest.plan(
        vectors.count, width, threshold, recall, leaf_rows, spill, seed
    )
    nearness = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    centres = _hub_centres(
        _l2_normalize(as_matrix(vectors.sample(_HUB_SAMPLE, seed)["vector"], width)),
        nearness,
    )
    assign_vectors = partial(_place, forest, centres, nearness, width)
    assigned_df = materialize(
        with_computed_columns(
            vectors.rows,
            F.col("vector"),
            assign_vectors,
            "hub long, leaves array<long>",
        ),
        "placed",
    )

    tiles = _assign_tiles(assigned_df, block_rows=2 * leaf_rows).groupBy(
        "leaf", "low", "high"
    )
    links_df = tiles.applyInArrow(
        lambda tile: _link_tile(tile, width, threshold),
        "id long, links long, root long",
    )
    hub_members_df = assigned_df.filter(F.col("hub") != _NO_HUB)
    hub_stats_df = hub_members_df.groupBy("hub").agg(
        F.expr("count(*) - 1 AS links"), F.min("id").alias("root")
    )
    links_df = materialize(
        links_df.union(
            hub_members_df.join(F.broadcast(hub_stats_df), "hub").select(
                "id", "links", "root"
            )
        ),
        "found",
    )
    return (
        df.select(F.col(id_column).cast("long").alias("id"))
        .join(links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(find_connected_components(links_df.select("id", "root")), "id", "left")
        .selectExpr(
            "id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
            "root IS NULL AS kept",
        )
        .withColumnRenamed("id", id_column)
    )


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    scaled = points / np.abs(points).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hub_centres(sample: np.ndarray, nearness: float) -> np.ndarray:
    adjacency = sample @ sample.T >= nearness
    unassigned = np.ones(len(sample), bool)
    centre_indices = []
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if unassigned[row] and (adjacency[row] & unassigned).sum() >= _HUB_MEMBERS:
            centre_indices.append(row)
            unassigned &= ~adjacency[row]
    return sample[centre_indices]


def _place(
    forest: ProjectionForest,
    centres: np.ndarray,
    nearness: float,
    width: int,
    vectors: pa.Array,
) -> list:
    unit_vectors = _l2_normalize(as_matrix(vectors, width))
    hub_ids = np.c_[
        unit_vectors @ centres.T >= nearness, np.ones(len(unit_vectors), bool)
    ].argmax(axis=1)
    leaves, counts = forest.leaves_of(unit_vectors)
    offsets = np.r_[0, counts.cumsum()].astype(np.int32)
    return [
        np.where(hub_ids < len(centres), hub_ids, _NO_HUB),
        pa.ListArray.from_arrays(offsets, leaves),
    ]


def _assign_tiles(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Explode vectors by leaf and tile, recording their ``earlier`` leaves. A tile is a (``low``, ``high``) block pair.

    Most leaves fit in one block. Oversized leaves are split into several, with the largest hub's
    rows in the last blocks. All block pairs are compared except those within that hub.
    """
    members_df = assigned_df.selectExpr("*", "posexplode(leaves) AS (turn, leaf)")
    members_df = members_df.selectExpr(
        "leaf", "id", "vector", "hub", "slice(leaves, 1, turn) AS earlier"
    )
    oversized_leaves_df = (
        members_df.groupBy("leaf", "hub")
        .count()
        .groupBy("leaf")
        .agg(
            F.sum("count").alias("size"),
            F.expr(f"max(struct(count, hub)) FILTER (WHERE hub <> {_NO_HUB}) AS main"),
        )
        .filter(F.col("size") > block_rows)
        .selectExpr(
            "leaf",
            "main.hub AS main_hub",
            f"ceil((size - coalesce(main.count, 0)) / {block_rows}) AS blocks",
            f"ceil(main.count / {block_rows}) AS hub_blocks",
        )
    )
    return (
        lookup(members_df, {"leaf": materialize(oversized_leaves_df, "crowded")})
        .fillna({"blocks": 1, "hub_blocks": 0})
        .filter("blocks > 0")
        .withColumn(
            "block",
            F.expr(
                "IF(hub = main_hub, blocks + pmod(hash(id), hub_blocks), pmod(hash(id), blocks))"
            ),
        )
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, blocks - 1 + IF(hub = main_hub, 0, hub_blocks)))"
            ),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("main_hub", "blocks", "hub_blocks", "other")
    )


def _link_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Return the new link count and local component root for each vector with new links in this tile."""
    ids = tile["id"].to_numpy()
    earlier_leaves = _LeafSets(tile["earlier"])
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left, right in _similar_pairs(tile, width, threshold):
        is_new = ~earlier_leaves.overlap(left, right)
        link_counts += np.bincount(
            np.r_[left[is_new], right[is_new]], minlength=len(ids)
        )
        roots = find_roots(len(ids), roots[left[is_new]], roots[right[is_new]])[roots]
    return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _similar_pairs(
    tile: pa.Table, width: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tile's unique pairs at or above the threshold in chunks, excluding pairs within the same hub."""
    points = as_matrix(tile["vector"], width)
    hub_ids = tile["hub"].to_numpy()
    block_ids = tile["block"].to_numpy()
    unit_vectors = _l2_normalize(points)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    low_rows = np.flatnonzero(block_ids == low)
    high_rows = np.flatnonzero(block_ids == high)
    for start in range(0, len(low_rows), _STRIP_ROWS):
        chunk = low_rows[start : start + _STRIP_ROWS]
        candidates = high_rows[start if low == high else 0 :]
        similarities = unit_vectors[chunk] @ unit_vectors[candidates].T
        rows, columns = np.nonzero(similarities >= threshold - _ROUNDING_TOLERANCE)
        left, right = chunk[rows], candidates[columns]
        is_linked = ((low < high) | (left < right)) & (
            (hub_ids[left] != hub_ids[right]) | (hub_ids[left] == _NO_HUB)
        )

        # Recheck borderline pairs using the original vectors so the result is consistent across tiles.
        if len(
            borderline := np.flatnonzero(
                similarities[rows, columns] < threshold + _ROUNDING_TOLERANCE
            )
        ):
            a, b = left[borderline], right[borderline]
            norm_products = np.sqrt(
                paired_dot_products(points, a, points, a)
            ) * np.sqrt(paired_dot_products(points, b, points, b))
            is_linked[borderline] &= (
                paired_dot_products(points, a, points, b) / norm_products >= threshold
            )
        yield left[is_linked], right[is_linked]


class _LeafSets:
    """The set of leaf ids for each row of a tile."""

    def __init__(self, leaves: pa.ChunkedArray) -> None:
        self._sizes = pc.list_value_length(leaves).to_numpy()
        self._codes = np.unique(
            pc.list_flatten(leaves).to_numpy(), return_inverse=True
        )[1]
        self._entries = np.sort(
            np.repeat(np.arange(len(leaves)), self._sizes) << 32 | self._codes
        )

    def overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the row pairs that share at least one leaf."""
        has_overlap = np.zeros(len(left), bool)
        starts = run_offsets(self._sizes)
        position = 0
        pending = np.flatnonzero(self._sizes[left] > 0)
        while len(pending):
            lookup_keys = (
                right[pending] << 32 | self._codes[starts[left[pending]] + position]
            )
            has_overlap[pending] = (
                self._entries[np.searchsorted(self._entries[:-1], lookup_keys)]
                == lookup_keys
            )
            position += 1
            pending = pending[
                ~has_overlap[pending] & (self._sizes[left[pending]] > position)
            ]
        return has_overlap
