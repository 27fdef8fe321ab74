"""Embedding vectors and cosine similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from basisbook.functions import ColumnOrName


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Check that a vector is non-null and non-zero, with no null or non-finite elements."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


@dataclass(frozen=True)
class Vectors:
    """Non-zero vectors stored as rows of doubles, zero-padded to the largest dimension."""

    values: np.ndarray
    norms: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array | pa.ChunkedArray) -> "Vectors":
        """Load vectors, scaling each by a power of two to avoid overflow and preserve cosines."""
        dims = pc.list_value_length(embeddings).to_numpy()
        values = np.zeros((len(dims), dims.max(initial=1)))
        values[np.arange(values.shape[1]) < dims[:, None]] = pc.list_flatten(
            embeddings
        ).to_numpy()
        values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
        return cls(values, np.sqrt(np.einsum("nd,nd->n", values, values)), dims)

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.values[rows], self.norms[rows], self.widths[rows])

    def directions(self) -> np.ndarray:
        """Return the vectors scaled to unit length."""
        return self.values / self.norms[:, None]

    def cosine_table(self, other: "Vectors") -> np.ndarray:
        """Return pairwise cosine similarities with `other`, or -inf where dimensions differ.

        Unlike a matrix product, rounding is independent of row position, so equal vectors tie.
        """
        dot_products = np.einsum(
            "nd,md->nm", *_truncate_to_common_dimension(self.values, other.values)
        )
        similarities = dot_products / np.outer(self.norms, other.norms)
        return np.where(self.widths[:, None] == other.widths, similarities, -np.inf)


def _truncate_to_common_dimension(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return left[:, : right.shape[1]], right[:, : left.shape[1]]
