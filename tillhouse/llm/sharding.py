"""Uniform shuffling into shards of exact sizes, using a hypergeometric communication matrix.

Based on Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003).
Rows are processed entirely by DataFrame functions; only per-partition counts are collected to the driver.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    with_working_columns,
    literal_table,
    restore_columns,
    lot,
)
from tillhouse.operators.skew import shuffle_partitions
from tillhouse.sources.scratch import materialize

# Spark stores a row's position within its partition in the low 33 bits of a monotonically increasing id.
_POSITION_MASK = (1 << 33) - 1

# Use several window partitions (shard sections) per task to reduce skew from hash partitioning.
_PARTITIONS_PER_TASK = 8


def shard_rows(
    df: DataFrame, shards: int, seed: int = 0, max_matrix_cells: int = 1 << 20
) -> DataFrame:
    """Permute rows uniformly at random, adding ``shard`` and ``slot``, a contiguous zero-based index per shard.

    Shard sizes differ by at most one row, with larger shards first. Rows cross the network once.
    The result is deterministic for the same input partitions and seed. Adjacent partitions are
    coalesced if the broadcast communication matrix would otherwise exceed ``max_matrix_cells``.

    Assignment ignores column values, so nulls and long texts get no special handling and duplicates are
    not co-located. With fewer rows than shards, the last shards are empty. Empty input yields empty output.
    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if not 1 <= shards <= max_matrix_cells:
        raise ValueError(f"shards must lie between 1 and {max_matrix_cells}")
    permuted = _permute_partitions(
        with_working_columns(df).coalesce(max_matrix_cells // shards), seed
    )
    partition_sizes = dict(sorted(permuted.groupBy("part").count().collect()))
    matrix = communication_matrix(
        list(partition_sizes.values()), shards, np.random.default_rng(seed)
    )

    boundaries = [
        {"part": part, "cuts": counts.cumsum().tolist()}
        for part, counts in zip(partition_sizes, matrix)
    ]
    assigned = (
        permuted.join(
            F.broadcast(
                literal_table(df.sparkSession, boundaries, "part int, cuts array<long>")
            ),
            "part",
        )
        .withColumn("shard", F.expr("size(filter(cuts, cut -> cut <= position))"))
        .drop("cuts")
    )
    return restore_columns(
        _permute_shards(assigned, shards, seed + 1), df, "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`shard_rows` to a new path, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    partition_sizes: list[int], shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard under a uniform permutation."""
    base_size, remainder = divmod(sum(partition_sizes), shards)
    capacity = base_size + (np.arange(shards) < remainder).astype(np.int64)
    matrix = np.zeros((len(partition_sizes), shards), np.int64)
    for shard_counts, size in zip(matrix, partition_sizes):
        shard_counts += _sample_hypergeometric(capacity, size, rng)
        capacity -= shard_counts
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw ``sample_size`` items without replacement, supporting populations above NumPy's limit of one billion.

    Binomial draws add or remove items until the sample size is reached. Each step treats all items
    symmetrically, so all subsets of that size are equally likely.
    """
    sampled = np.zeros_like(population)
    while delta := sample_size - int(sampled.sum()):
        pool = population - sampled if delta > 0 else sampled
        sampled = sampled + np.sign(delta) * rng.binomial(pool, abs(delta) / pool.sum())
    return sampled


def _permute_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Permute rows within each partition and materialize them, since a second read could be partitioned differently."""
    permuted = df.withColumn(
        "lot", lot(seed, F.monotonically_increasing_id())
    ).sortWithinPartitions("lot")
    index_cols = {
        "part": F.spark_partition_id(),
        "position": F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    return materialize(permuted.withColumns(index_cols).drop("lot"), "permuted")


def _permute_shards(df: DataFrame, shards: int, seed: int) -> DataFrame:
    """Shuffle rows and order each shard by a random key, in sections so that no task sorts a whole shard."""
    num_sections = math.ceil(
        _PARTITIONS_PER_TASK * shuffle_partitions(df.sparkSession) / shards
    )
    keyed = df.withColumn("lot", lot(seed, "part", "position"))
    keyed = keyed.withColumn("section", F.floor(F.col("lot") * num_sections))
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("section")
    ) - F.col("count")
    offsets = (
        keyed.groupBy("shard", "section")
        .count()
        .select("shard", "section", offset.alias("offset"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "section").orderBy("lot", "part", "position")
    )
    return keyed.join(F.broadcast(offsets), ["shard", "section"]).withColumn(
        "slot", F.col("offset") + rank - 1
    )
