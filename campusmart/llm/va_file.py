"""Vector approximation file (VA-file): quantise vectors to a few bits per component and derive distance bounds.

Based on Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search methods in
high-dimensional spaces" (1998). Bounds use integer arithmetic only, so they are free of rounding error.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from campusmart.llm.arrays import from_binary, to_binary

# Cells evenly span this many standard deviations on each side of the mean. The two outer cells also cover the tails.
_GRID_SPREAD = 3.0


@dataclass(frozen=True)
class QuantisationGrid:
    """A scalar quantisation grid. In dimension j, cell c covers the integers in ``[edges[j, c], edges[j, c + 1])``."""

    edges: np.ndarray
    bits: int

    @classmethod
    def around(
        cls,
        minimum: np.ndarray,
        maximum: np.ndarray,
        mean: np.ndarray,
        stddev: np.ndarray,
        bits: int,
    ) -> Self:
        """Build a grid from per-dimension statistics."""
        low = np.maximum(mean - _GRID_SPREAD * stddev, minimum)
        high = np.minimum(mean + _GRID_SPREAD * stddev, maximum)
        inner_edges = (
            np.linspace(low, high + 1, 2**bits + 1, axis=1)[:, 1:-1]
            .round()
            .astype(np.int64)
        )
        return cls(np.column_stack([minimum, inner_edges, maximum + 1]), bits)

    def approximate(self, vectors: np.ndarray) -> pa.Array:
        """Quantise each vector and bit-pack its cell indices into one binary value."""
        cells = [
            np.searchsorted(edges, values, "right") - 1
            for edges, values in zip(self.edges, vectors.T, strict=True)
        ]
        cell_bits = np.unpackbits(
            np.column_stack(cells).astype(np.uint8)[..., None], -1, self.bits, "little"
        )
        return _rows_as_binary(
            np.packbits(cell_bits.reshape(len(vectors), -1), axis=1, bitorder="little")
        )

    def pack(self, vectors: np.ndarray) -> pa.Array:
        """Serialize each full vector to one binary value, using the narrowest integer type that covers the grid."""
        return _rows_as_binary(vectors.astype(self._component_type))

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Deserialize vectors produced by ``pack``."""
        return (
            from_binary(packed, self._component_type)[0]
            .reshape(-1, len(self.edges))
            .astype(np.int64)
        )

    def intervals(
        self, approximations: pa.Array, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each vector's squared distance to each centroid, minus that to their mean.

        The subtracted term is the same for all centroids, so it preserves their ranking. It also cancels most of the
        quantisation error, which the centroids share. The remainder is linear within a cell, so each dimension's
        lookup table only needs the two endpoints of each cell.
        """
        mean_centroid = centroids.sum(axis=0) // len(centroids)
        bounds = np.zeros(
            (len(approximations), 2, len(centroids)), self._distance_type(centroids)
        )
        for edges, cells, coords, mean in zip(
            self.edges,
            self._cells(approximations),
            centroids.T,
            mean_centroid,
            strict=True,
        ):
            at_start, at_end = (
                (points - coords) ** 2 - (points - mean) ** 2
                for points in (edges[:-1, None], edges[1:, None] - 1)
            )
            table = np.stack(
                [np.minimum(at_start, at_end), np.maximum(at_start, at_end)], axis=1
            ).astype(bounds.dtype)
            bounds += table.take(cells, axis=0)
        return bounds[:, 0], bounds[:, 1]

    def contenders(
        self, approximations: pa.Array, *centroid_sets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of each vector's candidate centroids, whose lower bound is at most the smallest upper bound.

        The nearest centroid is always a candidate. Multiple centroid sets of equal size are handled in one pass; each
        is pruned independently and gets its own mask.
        """
        bounds = self.intervals(approximations, np.vstack(centroid_sets))
        lower, upper = (
            bound.reshape(len(bound), len(centroid_sets), -1) for bound in bounds
        )
        return (lower <= upper.min(axis=2, keepdims=True)).swapaxes(0, 1)

    @property
    def _component_type(self) -> np.dtype:
        return np.min_scalar_type(
            min(int(self.edges.min()), -int(self.edges.max()), -1)
        ).newbyteorder("<")

    def _distance_type(self, centroids: np.ndarray) -> type:
        """Pick an overflow-safe dtype. No bound exceeds the squared diagonal of the cell and centroid bounding box."""
        extents = np.ptp(
            np.vstack([self.edges[:, 0] - 1, self.edges[:, -1], centroids]), axis=0
        )
        return np.int32 if extents @ extents < 2**31 else np.int64

    def _cells(self, approximations: pa.Array) -> np.ndarray:
        """Unpack the cell indices, one row per dimension. Each index spans at most two adjacent bytes."""
        data = (
            from_binary(approximations, np.uint8)[0]
            .reshape(len(approximations), -1)
            .T.astype(np.uint16, "C")
        )
        data[:-1] |= data[1:] << 8
        byte_index, shift = np.divmod(np.arange(len(self.edges)) * self.bits, 8)
        return (
            data[byte_index] >> shift[:, None].astype(np.uint16) & (1 << self.bits) - 1
        )


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest candidate centroid and the squared distance to it.

    Distances are computed only for candidates. Ties go to the lowest index.
    """
    distances = np.full(candidates.shape, np.iinfo(np.int64).max)
    for index in np.flatnonzero(candidates.any(axis=0)):
        diffs = vectors[candidates[:, index]] - centroids[index]
        distances[candidates[:, index], index] = np.einsum("ij,ij->i", diffs, diffs)
    return distances.argmin(axis=1), distances.min(axis=1)


def pack_flags(flags: np.ndarray) -> pa.Array:
    """Bit-pack each row of a boolean matrix into one binary value."""
    return _rows_as_binary(np.packbits(flags, axis=1))


def unpack_flags(packed: pa.Array, width: int) -> np.ndarray:
    """Unpack the output of ``pack_flags`` into a boolean matrix."""
    return np.unpackbits(
        from_binary(packed, np.uint8)[0].reshape(len(packed), -1), axis=1, count=width
    ).view(bool)


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
