"""Random hyperplane locality-sensitive hashing (LSH) for cosine similarity (Charikar 2002).

A random hyperplane through the origin separates two vectors with probability angle / pi. Each hash
table encodes which side of ``bits`` hyperplanes a vector lies on, and more tables increase recall.
The collision probability depends only on the pair's angle, so it holds for any data distribution.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

# Target bucket size for uniformly distributed vectors. Determines the number of bits per table.
BUCKET_ROWS = 1024

# Scale factors for quantizing vectors and hyperplanes to integers. This makes dot products exact,
# so every task computes the same hash for a vector regardless of summation order.
_VECTOR_STEPS = 2**16
_PLANE_STEPS = 2**10


@dataclass(frozen=True)
class HyperplaneIndex:
    """An LSH index for ``dims``-dimensional vectors. With zero bits, there is a single bucket."""

    dims: int
    bits: int = 0
    tables: int = 1

    @classmethod
    def sized(cls, dims: int, n_rows: int, similarity: float, recall: float) -> Self:
        """Build the index with the fewest tables that achieves ``recall`` at cosine ``similarity``.

        Falls back to a single bucket if the tables would not reduce the number of candidate pairs.
        """
        bits = max(0, math.ceil(math.log2(n_rows / BUCKET_ROWS)))
        collision_prob = cls(dims, bits).chance(similarity)
        if recall == 1 or collision_prob == 0:
            return cls(dims)
        tables = (
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        return cls(dims, bits, tables) if tables < 2 ** bits else cls(dims)

    def chance(self, similarity: float) -> float:
        """Return the probability that a pair at cosine ``similarity`` collides in any table."""
        return (
            1 - (1 - (1 - math.acos(similarity) / math.pi) ** self.bits) ** self.tables
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Bucket ids are unique across tables.

        Each vector must be scaled so that its largest absolute coordinate is about 1.
        """
        sign_bits = np.rint(vectors * _VECTOR_STEPS) @ self._planes > 0
        hash_codes = sign_bits.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )
        return hash_codes * self.tables + np.arange(self.tables)

    def earlier_buckets(self, vectors: np.ndarray, bucket: int) -> np.ndarray:
        """Return the vectors' bucket ids, with one row per table preceding that of ``bucket``."""
        return self.buckets(vectors).T[: bucket % self.tables]

    @cached_property
    def _planes(self) -> np.ndarray:
        normals = np.random.default_rng(0).standard_normal(
            (self.dims, self.tables * self.bits)
        )
        return np.rint(normals * _PLANE_STEPS)
