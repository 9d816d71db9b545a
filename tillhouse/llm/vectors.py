"""Embedding loading and matrix helpers for the vector search and similarity operators."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import lot, sample_at_most
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Vectors:
    """A materialized table of ``id`` and ``vector``, with its row count and maximum vector dimension."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def usable(cls, df: DataFrame, id_column: str, vector_column: str) -> "Vectors":
        """Load rows with a non-null id and a finite, nonzero vector, keeping the minimum vector per id."""
        valid_df = (
            df.select(
                F.col(id_column).cast("long").alias("id"),
                F.col(vector_column).alias("vector"),
            )
            .filter(
                "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
            )
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        stored = materialize(valid_df, "vectors")
        count, dim = stored.agg(F.count("*"), F.max(F.size("vector"))).first()
        return cls(stored, count, dim or 1)

    def sample(self, max_rows: int, seed: int) -> pa.Table:
        """Sample up to ``max_rows`` rows deterministically by hashing their ids."""
        return sample_at_most(self.rows, max_rows, lot(seed, "id")).toArrow()


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[i] @ right[j]`` for each index pair.

    The summation order is fixed, so equal vectors give bitwise-identical results.
    """
    products = np.zeros(len(left_idx))
    for left_column, right_column in zip(left.T, right.T):
        products += left_column[left_idx] * right_column[right_idx]
    return products
