"""Codebooks and sharding for an inner-product inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantized by its own codebook, and a cell is a pair of centroids. With the
negated inner product as distance, a query's distance to a cell is the sum of the distances of its
halves, so a heap can traverse cells in ascending distance without scanning all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from petalworks.llm.blocks import sizes_to_offsets, positions_within_groups

_LLOYD_STEPS, _ROWS_AT_ONCE = 12, 4096


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, truncated or zero-padded to `dimensions`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


@dataclass(frozen=True)
class Codebooks:
    """The centroids of both halves. Cell `i * len(second) + j` pairs `first[i]` and `second[j]`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        """Run k-means on each half of the vectors in `sample`, which must be in random order."""
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        return cls(*(_fit_k_means(half, n_centroids) for half in halves))

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a cell using the nearest centroid for each half."""
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def cell_distances(self, query: np.ndarray) -> np.ndarray:
        """Return the distance from `query` to every cell, for callers that need a full ranking."""
        return np.add.outer(*self._half_distances(query)).ravel()

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells by ascending distance. The heap holds the frontier of the sorted grid."""
        (row_distances, rows), (column_distances, columns) = map(
            _sort_distances, self._half_distances(query)
        )
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )

    def _half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = np.split(query, [self.first.shape[1]])
        return -(self.first @ first), -(self.second @ second)


class CellLayout:
    """Partitions consecutive cells into fixed-size shards, so a large cell spans several shards."""

    def __init__(self, sizes: np.ndarray, shard_rows: int) -> None:
        self.sizes = sizes
        self._offsets = sizes_to_offsets(sizes)
        self._shard_rows = shard_rows

    def shard_of(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Assign each entry to one of its cell's shards by hash."""
        return (self._offsets[cells] + hashes % self.sizes[cells]) // self._shard_rows

    def first_cells(self, traversal: Iterator[int], n_candidates: int) -> np.ndarray:
        """Take non-empty cells from `traversal` until they hold at least `n_candidates` entries."""
        cells = []
        for cell in traversal:
            if size := self.sizes.item(cell):
                cells.append(cell)
                n_candidates -= size
                if n_candidates <= 0:
                    break
        return np.array(cells, dtype=np.int32)

    def visits(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (shard, cell) pairs covering `cells` as parallel arrays, sorted by shard."""
        cells = np.sort(cells)
        first_shards = self._offsets[cells] // self._shard_rows
        n_shards = (self._offsets[cells + 1] - 1) // self._shard_rows - first_shards + 1
        return np.repeat(first_shards, n_shards) + positions_within_groups(
            n_shards
        ), np.repeat(cells, n_shards)


def _sort_distances(distances: np.ndarray) -> tuple[list[float], list[int]]:
    order = np.argsort(distances, kind="stable")
    return distances[order].tolist(), order.tolist()


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids * centroids).sum(axis=1) / 2
    batches = np.array_split(vectors, len(vectors) // _ROWS_AT_ONCE + 1)
    return np.concatenate(
        [(half_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_k_means(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run a fixed number of Lloyd iterations, initializing the centroids from distinct rows.

    Poorly converged centroids slow down the search but do not reduce recall.
    """
    if not sample.size:
        return np.zeros((1, sample.shape[1]))
    _, unique_indices = np.unique(sample, axis=0, return_index=True)
    centroids = sample[np.sort(unique_indices)[:n_centroids]]
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centroids(sample, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, x, len(centroids)) for x in sample.T]
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
