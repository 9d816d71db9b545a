"""Approximate maximum inner product search using a k-means tree with a calibrated probe count.

Each row is assigned to a leaf, and adjacent leaves are packed into shards (the ``shelf`` column). A query
is routed once to each shard containing leaves it probes. Large or hot shards are split into tiles, so
each task holds a bounded number of rows and queries without skipping any row of a probed leaf.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_offsets
from tillhouse.llm.batches import with_computed_columns
from tillhouse.llm.frames import literal_table
from tillhouse.llm.kmeans_tree import KMeansTree
from tillhouse.llm.vectors import Vectors, as_matrix, paired_dot_products
from tillhouse.sources.scratch import materialize

_RESULT_SCHEMA = "query_id long, id long, score double"
_PROBE_SCHEMA = "stops array<struct<shelf: long, leaves: array<int>>>"

# A query's leaf list can be far larger than its vector, so queries are routed in small chunks.
_ROUTING_CHUNK_SIZE = 1 << 16

# Maximum number of dot products a task computes at once.
_MAX_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class NeighbourIndex:
    """A k-means tree and all valid rows, stored as ``id``, ``vector`` and ``leaf``."""

    tree: KMeansTree
    rows: DataFrame
    width: int


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` rows: ``query_id``, 1-based ``rank``, row id and exact ``score``.

    The probe count is calibrated to reach the target ``recall``. A query never matches the row with
    its own id and returns all other rows if there are fewer than ``k``. Ties go to the smaller id.
    Rows without an id, and vectors that are null, zero or contain a null or non-finite component,
    are excluded from both inputs. Ids are deduplicated, shorter vectors are zero-padded, and other
    columns are ignored. If either input is empty, the result is empty.
    """
    corpus_vectors, query_vectors = (
        Vectors.usable(df, id_column, vector_column) for df in (corpus, queries)
    )
    index = build_index(corpus_vectors, max(corpus_vectors.width, query_vectors.width))
    return search(
        index, query_vectors, k, calibrate_probes(index, query_vectors, k, recall)
    ).withColumnRenamed("id", id_column)


def build_index(
    vectors: Vectors,
    width: int,
    sample_rows: int = 40_000,
    branching: int = 16,
    leaf_rows: int = 64,
    seed: int = 0,
) -> NeighbourIndex:
    """Fit a tree on up to ``sample_rows`` samples, about ``leaf_rows`` per leaf, and assign every row to a leaf."""
    sample = (
        as_matrix(vectors.sample(sample_rows, seed)["vector"], width)
        if vectors.count
        else np.zeros((1, width))
    )
    tree = KMeansTree(sample, branching, leaf_rows, seed)
    indexed_df = with_computed_columns(
        vectors.rows,
        F.col("vector"),
        lambda chunk: [tree.leaves_of(as_matrix(chunk, width))],
        "leaf int",
    )
    return NeighbourIndex(tree, materialize(indexed_df, "index"), width)


def calibrate_probes(
    index: NeighbourIndex,
    queries: Vectors,
    k: int,
    recall: float,
    trials: int = 400,
    seed: int = 1,
) -> int:
    """Return the number of leaves to probe for ``recall``, measured by exact search on up to ``trials`` queries.

    The probe count grows until mean recall is two standard errors above the target, or reaches 1.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    sample = queries.sample(trials, seed)
    width = index.width
    query_ids = sample["id"].to_numpy()
    query_vectors = as_matrix(sample["vector"], width)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulator = _TopKAccumulator(query_ids, query_vectors, k)
        for batch in batches:
            accumulator.offer(
                np.arange(len(query_ids)),
                batch["id"].to_numpy(),
                as_matrix(batch["vector"], width),
            )
        yield from accumulator.table().to_batches()

    ground_truth_df = F.broadcast(
        _top_k(index.rows.mapInArrow(search_brute_force, _RESULT_SCHEMA), k)
    )
    true_leaves_by_query = dict(
        index.rows.join(ground_truth_df, "id")
        .groupBy("query_id")
        .agg(F.collect_list("leaf"))
        .collect()
    )
    probe_ranks = []
    for query_id, vector in zip(query_ids, query_vectors):
        if query_id in true_leaves_by_query:
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(index.tree.best_bins(vector))
            }
            probe_ranks.append(
                np.array(
                    [rank_by_leaf[leaf] for leaf in true_leaves_by_query[query_id]]
                )
            )

    def recall_lower_bound(visits: int) -> float:
        recalls = [np.mean(ranks < visits) for ranks in probe_ranks]
        return np.mean(recalls) - 2 * np.std(recalls) / math.sqrt(len(recalls))

    visits = 1
    while probe_ranks and recall_lower_bound(visits) < recall:
        visits = math.ceil(1.05 * visits)
    return visits


def search(
    index: NeighbourIndex, queries: Vectors, k: int, visits: int, tile_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` rows from each query's first ``visits`` leaves, probing more if they hold too few rows."""
    sizes = np.zeros(len(index.tree.children), np.int64)
    for leaf, size in index.rows.groupBy("leaf").count().collect():
        sizes[leaf] = size
    shard_by_leaf = run_offsets(sizes) // tile_rows

    route = partial(
        _route_queries,
        index.tree,
        index.width,
        sizes.tolist(),
        shard_by_leaf.tolist(),
        visits,
        k,
    )
    routed_df = with_computed_columns(
        queries.rows, F.col("vector"), route, _PROBE_SCHEMA, _ROUTING_CHUNK_SIZE
    )
    probes_df = materialize(routed_df, "routes").select(
        "id", "vector", F.inline("stops")
    )

    # Both broadcast tables have at most one row per leaf, and the tree's sample size bounds the leaf count.
    spark = probes_df.sparkSession
    shard_sizes = np.bincount(shard_by_leaf, sizes)
    shard_assignments = [
        {"leaf": leaf, "shelf": shard}
        for leaf, shard in enumerate(shard_by_leaf.tolist())
    ]
    block_counts = [
        {
            "shelf": shard,
            "row_blocks": _block_count(shard_sizes[shard], tile_rows),
            "query_blocks": _block_count(n, tile_rows),
        }
        for shard, n in probes_df.groupBy("shelf").count().collect()
    ]

    def group_by_tile(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> GroupedData:
        return (
            df.join(
                F.broadcast(
                    literal_table(
                        spark,
                        block_counts,
                        "shelf long, row_blocks int, query_blocks int",
                    )
                ),
                "shelf",
            )
            .withColumn(salt_column, F.pmod(F.hash("id"), f"{salt_column}s"))
            .withColumn(
                replica_column, F.expr(f"explode(sequence(0, {replica_column}s - 1))")
            )
            .groupBy("shelf", "row_block", "query_block")
        )

    sharded_df = index.rows.join(
        F.broadcast(literal_table(spark, shard_assignments, "leaf int, shelf long")),
        "leaf",
    )
    tiles = group_by_tile(sharded_df, "row_block", "query_block").cogroup(
        group_by_tile(probes_df, "query_block", "row_block")
    )
    width = index.width
    return _top_k(
        tiles.applyInArrow(
            lambda rows, tile_queries: _search_tile(rows, tile_queries, width, k),
            _RESULT_SCHEMA,
        ),
        k,
    )


def _block_count(row_count: float, tile_rows: int) -> int:
    return max(1, round(row_count / tile_rows))


def _route_queries(
    tree: KMeansTree,
    width: int,
    sizes: list[int],
    shelves: list[int],
    visits: int,
    k: int,
    queries: pa.Array,
) -> list[list]:
    routes = []
    for query in as_matrix(queries, width):
        ranked_leaves = tree.best_bins(query)
        leaves = list(islice(ranked_leaves, visits))
        row_count = sum(sizes[leaf] for leaf in leaves)
        while row_count <= k and (leaf := next(ranked_leaves, None)) is not None:
            leaves.append(leaf)
            row_count += sizes[leaf]
        non_empty_leaves = sorted(leaf for leaf in leaves if sizes[leaf])
        routes.append(
            [
                (shard, list(shard_leaves))
                for shard, shard_leaves in groupby(
                    non_empty_leaves, shelves.__getitem__
                )
            ]
        )
    return [routes]


def _search_tile(rows: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    accumulator = _TopKAccumulator(
        queries["id"].to_numpy(), as_matrix(queries["vector"], width), k
    )
    ids = rows["id"].to_numpy()
    vectors = as_matrix(rows["vector"], width)
    leaves = rows["leaf"].to_numpy()
    query_indices = np.repeat(
        np.arange(len(queries)), pc.list_value_length(queries["leaves"]).to_numpy()
    )
    probed_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    for leaf in np.intersect1d(leaves, probed_leaves):
        accumulator.offer(
            query_indices[probed_leaves == leaf],
            ids[leaves == leaf],
            vectors[leaves == leaf],
        )
    return accumulator.table()


def _top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


class _TopKAccumulator:
    """Tracks the ``k`` highest-scoring rows seen so far for each query."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._scores = np.full((len(queries), k), -np.inf)
        self._ids = np.zeros((len(queries), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Select top-k candidates with a matrix product, allowing for rounding error, then rescore them exactly."""
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(ids))
        max_norm = np.linalg.norm(vectors, axis=1).max()
        for start in range(0, len(query_indices), batch_size):
            batch_indices = query_indices[start : start + batch_size]
            queries = self._queries[batch_indices]
            approx_scores = np.where(
                self._query_ids[batch_indices, None] == ids,
                -np.inf,
                queries @ vectors.T,
            )
            threshold = np.partition(
                np.hstack([self._scores[batch_indices], approx_scores]),
                -self._k,
                axis=1,
            )[:, -self._k]
            rows, columns = np.nonzero(
                approx_scores
                > (threshold - 1e-11 * max_norm * np.linalg.norm(queries, axis=1))[
                    :, None
                ]
            )
            self._admit(
                batch_indices[rows],
                ids[columns],
                paired_dot_products(queries, rows, vectors, columns),
            )

    def _admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected_queries = np.unique(query_indices)
        query_indices = np.r_[np.repeat(affected_queries, self._k), query_indices]
        ids = np.r_[self._ids[affected_queries].ravel(), ids]
        scores = np.r_[self._scores[affected_queries].ravel(), scores]
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(self._k)
        ]
        self._ids[affected_queries], self._scores[affected_queries] = (
            ids[top_indices],
            scores[top_indices],
        )

    def table(self) -> pa.Table:
        has_score = self._scores > -np.inf
        query_ids = np.repeat(self._query_ids, has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "id": self._ids[has_score],
                "score": self._scores[has_score],
            }
        )
