"""Partition space into tiles with equal point counts for nearest-neighbour search.

The same k-d tree partitioning is used at two levels: to distribute candidates across tasks, and
within a task to compare each query with at most a few hundred of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from petalworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF_POINTS = 256
_POINTS_PER_SPLIT = 128
_QUERIES_PER_STEP = 128


class NeighbourMatches(NamedTuple):
    """Parallel arrays of query indices, point indices and the distance between each pair."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray

    @classmethod
    def join(cls, batches: Iterator[NeighbourMatches]) -> NeighbourMatches:
        empty = cls(np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0))
        return cls(*map(np.concatenate, zip(empty, *batches, strict=True)))


@dataclass(frozen=True)
class Tiling:
    """A k-d tree in heap order: node i routes values >= `cuts[i]` on `axes[i]` to child 2i + 1."""

    axes: np.ndarray
    cuts: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Tiling:
        """Build `depth` levels of median splits. `members` lists each tile's point indices."""
        axes = np.zeros(2**depth, dtype=int)
        cuts = np.full(2**depth, np.inf)
        members = {1: np.arange(len(points))}
        for node in range(1, 2**depth):
            indices = members.pop(node)
            if len(indices) > 1:
                stride = len(indices) // _POINTS_PER_SPLIT + 1
                axes[node], cuts[node] = _find_best_split(points[indices[::stride]])
            is_right = points[indices, axes[node]] >= cuts[node]
            members[2 * node], members[2 * node + 1] = (
                indices[~is_right],
                indices[is_right],
            )
        return cls(axes, cuts, list(members.values()))

    @classmethod
    def whole_space(cls) -> Tiling:
        """Return a single-tile tiling, to be extended with `deepened`."""
        return cls(np.zeros(1, dtype=int), np.full(1, np.inf), [])

    def deepened(
        self, levels: int, subtrees: Iterable[tuple[int, Sequence, Sequence]]
    ) -> Tiling:
        """Return a tiling `levels` deeper, using a `(tile, axes, cuts)` subtree for each tile."""
        num_new_nodes = len(self.cuts) * (2**levels - 1)
        axes = np.pad(self.axes, (0, num_new_nodes))
        cuts = np.append(self.cuts, np.full(num_new_nodes, np.inf))
        subtree_nodes = np.arange(1, 2**levels)
        level_starts = 1 << np.log2(subtree_nodes).astype(int)
        for tile_id, subtree_axes, subtree_cuts in subtrees:
            nodes = (len(self.cuts) + tile_id - 1) * level_starts + subtree_nodes
            axes[nodes], cuts[nodes] = subtree_axes[1:], subtree_cuts[1:]
        return Tiling(axes, cuts, [])

    @property
    def depth(self) -> int:
        return len(self.cuts).bit_length() - 1

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with the ID of every tile that may lie within its radius."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            offsets = points[indices, self.axes[nodes]] - self.cuts[nodes]
            visit_left = offsets < radii[indices]
            visit_right = offsets >= -radii[indices]
            indices = np.concatenate([indices[visit_left], indices[visit_right]])
            nodes = np.concatenate([2 * nodes[visit_left], 2 * nodes[visit_right] + 1])
        return indices, nodes - len(self.cuts)


def _find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Return the median split with the best spread and balance, allowing for many tied values."""
    medians = np.partition(points, len(points) // 2, axis=0)[len(points) // 2]
    thresholds = np.stack([medians, np.nextafter(medians, np.inf)])
    right_fraction = (points[:, None, :] >= thresholds).mean(axis=0)
    scores = np.minimum(right_fraction, 1 - right_fraction) * np.abs(
        points - medians
    ).mean(axis=0)
    side, axis = np.unravel_index(scores.argmax(), scores.shape)
    return axis, thresholds[side, axis] if scores[side, axis] > 0 else np.inf


class PointIndex:
    """An in-memory nearest-neighbour index over one task's non-empty set of points."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.tiling = Tiling.fit(
            points, depth=(len(points) // LEAF_POINTS).bit_length()
        )

    def radii(self, queries: np.ndarray) -> np.ndarray:
        """Return a search radius per query, just beyond the closest point in its own tile."""
        radii = np.zeros(len(queries))
        matches = NeighbourMatches.join(self._closest_per_tile(queries, radii))
        radii[matches.query] = matches.distance * (1 + 1e-9)
        return radii

    def nearest(self, queries: np.ndarray, radii: np.ndarray) -> NeighbourMatches:
        """Return each query's closest points within its search radius, including ties."""
        radii = np.minimum(radii, self.radii(queries))
        matches = NeighbourMatches.join(self._closest_per_tile(queries, radii))
        np.minimum.at(radii, matches.query, matches.distance)
        return NeighbourMatches(
            *(column[matches.distance == radii[matches.query]] for column in matches)
        )

    def _closest_per_tile(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[NeighbourMatches]:
        query_indices, tile_ids = self.tiling.reach(queries, radii)
        order = np.argsort(tile_ids)
        query_indices = query_indices[order]
        tile_ids = tile_ids[order]
        # Each batch covers one tile and few enough queries for its distances to fit in CPU cache.
        tile_starts = np.unique(tile_ids, return_index=True)[1]
        batch_starts = np.union1d(
            tile_starts, np.arange(0, len(tile_ids), _QUERIES_PER_STEP)
        )
        for tile_id, batch_indices in zip(
            tile_ids[batch_starts],
            np.split(query_indices, batch_starts)[1:],
            strict=True,
        ):
            point_indices = self.tiling.members[tile_id]
            by_axis = zip(
                queries[batch_indices].T, self.points[point_indices].T, strict=True
            )
            sq_distances = sum(
                np.square(query_coords[:, None] - point_coords)
                for query_coords, point_coords in by_axis
            )
            row, column = np.nonzero(
                sq_distances == sq_distances.min(axis=1, keepdims=True)
            )
            yield NeighbourMatches(
                batch_indices[row],
                point_indices[column],
                np.sqrt(sq_distances[row, column]),
            )
