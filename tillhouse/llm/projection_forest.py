"""A forest of random-projection trees with spill (Liu et al., 2004; Dasgupta and Sinha, 2013)."""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from tillhouse.llm.arrays import splitmix64

# Nodes share a pool of this many directions, so the forest's size does not grow with its depth.
_NUM_DIRECTIONS = 2048


@dataclass(frozen=True)
class ProjectionForest:
    """Spill trees that split unit vectors by random hyperplanes, sending those within ``margin`` to both children.

    Each node is represented by a hash that determines its direction and children. The hyperplanes are
    data-independent, so the probability of finding a pair depends only on its cosine similarity.
    """

    roots: np.ndarray
    directions: np.ndarray
    depth: int
    margin: float

    @classmethod
    def plan(
        cls,
        num_rows: int,
        dim: int,
        cosine: float,
        recall: float,
        leaf_rows: int,
        spill: float,
        seed: int,
    ) -> "ProjectionForest":
        """Build a forest sized for ``leaf_rows`` rows per leaf and the target ``recall`` at similarity ``cosine``."""
        if not (0 < cosine < 1 and 0 < recall < 1 and 0 <= spill < 1):
            raise ValueError("The cosine, recall and spill must lie between 0 and 1")
        depth = math.ceil(math.log(max(num_rows / leaf_rows, 2), 2 / (1 + spill)))
        margin = NormalDist().inv_cdf(0.5 + spill / 2)
        miss_prob = max(
            1 - (1 - _separation_probability(cosine, margin)) ** depth, 1e-12
        )
        rng = np.random.default_rng(seed)
        roots = rng.integers(
            1 << 64, size=math.ceil(math.log(1 - recall, miss_prob)), dtype=np.uint64
        )
        return cls(roots, rng.standard_normal((_NUM_DIRECTIONS, dim)), depth, margin)

    def leaves_of(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each vector's sorted leaf ids, and the leaf count per vector."""
        per_tree = [self._descend(unit_vectors, root) for root in self.roots]
        rows = np.concatenate([rows for rows, _ in per_tree])
        leaves = np.concatenate([leaves for _, leaves in per_tree])
        return leaves[np.lexsort((leaves, rows))], np.bincount(rows)

    def _descend(
        self, unit_vectors: np.ndarray, root: np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(unit_vectors))
        nodes = np.full(len(unit_vectors), root)
        for _ in range(self.depth):
            projections = np.einsum(
                "ij,ij->i", unit_vectors[rows], self.directions[nodes % _NUM_DIRECTIONS]
            )
            left = projections < self.margin
            right = projections >= -self.margin
            rows = np.r_[rows[left], rows[right]]
            nodes = splitmix64(np.r_[nodes[left], ~nodes[right]])
        return rows, nodes.view(np.int64)


def _separation_probability(cosine: float, margin: float) -> float:
    """Return the probability that normal projections with correlation ``cosine`` exceed the margin on opposite sides."""
    normal = NormalDist()
    conditional_std = math.sqrt(1 - cosine**2)
    step = 0.005
    midpoints = np.arange(margin + step / 2, 6, step)
    return (
        2
        * step
        * sum(
            normal.pdf(x) * normal.cdf((-margin - cosine * x) / conditional_std)
            for x in midpoints
        )
    )
