"""Byte-pair merging driven by a segment tree over the ranks of adjacent pairs.

Leaf `i` holds `rank * width + i` for the pair that starts at symbol `i`, and every internal node
holds the minimum of its children. The root is thus the leftmost pair of the lowest rank. A merge
updates three leaves, each in logarithmic time, so a word of `n` symbols costs `O(n log n)`.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np

from petalworks.llm.blocks import sizes_to_offsets, positions_within_groups

_REMOVED = -1
_SYMBOL_BITS = 32
# Below this many words of the same width, vectorization overhead outweighs the speedup.
_MIN_WORDS_IN_STEP, _LEAVES_AT_ONCE = 16, 2**17


class MergeTable:
    """A vocabulary's BPE merge rules, given as `(left, right, merged)` symbol ids in rank order."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]) -> None:
        left, right, self._merged = (
            np.array(list(merges), dtype=np.int64).reshape(-1, 3).T
        )
        self._no_rank = len(self._merged)
        # A trailing sentinel keeps binary searches in bounds. Duplicate pairs use their last rank.
        pairs = np.append(left << _SYMBOL_BITS | right, np.iinfo(np.int64).max)
        self._pairs, reversed_indices = np.unique(pairs[::-1], return_index=True)
        self._ranks = self._no_rank - reversed_indices

    def merge_words(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges within each concatenated word and return the new symbols and lengths."""
        merged = symbols.astype(np.int64)
        offsets = sizes_to_offsets(lengths)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        for width in np.unique(widths[widths > 1]).tolist():
            word_indices = np.flatnonzero(widths == width)
            batch_size = max(_LEAVES_AT_ONCE // width, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                rows = np.repeat(np.arange(len(batch)), lengths[batch])
                columns = positions_within_groups(lengths[batch])
                positions = offsets[batch][rows] + columns
                grid = np.full((len(batch), width + 1), _REMOVED)
                grid[rows, columns] = merged[positions]
                merged[positions] = self._merge_grid(grid)[rows, columns]
        keep_mask = merged != _REMOVED
        return merged[keep_mask], np.diff(sizes_to_offsets(keep_mask)[offsets])

    def _merge_grid(self, grid: np.ndarray) -> np.ndarray:
        """Merge one word per row. The last column is a sentinel for both ends of the word."""
        if len(grid) >= _MIN_WORDS_IN_STEP:
            return self._merge_in_step(grid)
        return np.array([self._merge_one(word) for word in grid.tolist()])

    def _merge_one(self, word: list[int]) -> list[int]:
        width = len(word) - 1
        get_rank = self._rank_by_pair.get
        no_rank = self._no_rank
        prev_pos = [width, *range(width)]
        next_pos = [*range(1, width + 1), width]

        def compute_leaf(pos: int) -> int:
            return (
                get_rank(word[pos] << _SYMBOL_BITS | word[next_pos[pos]], no_rank)
                * width
                + pos
            )

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            word[left], word[right] = int(self._merged[rank]), _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left] % width, left, right):
                node, minimum = width + pos, compute_leaf(pos)
                while node and tree[node] != minimum:
                    tree[node] = minimum
                    node, minimum = node // 2, min(minimum, tree[node ^ 1])
        return word

    def _merge_in_step(self, grid: np.ndarray) -> np.ndarray:
        """Vectorized `_merge_one`: one tree per row, one merge per unfinished word per step."""
        width = grid.shape[1] - 1
        rows = np.arange(len(grid))
        prev_pos = np.tile([width, *range(width)], (len(grid), 1))
        next_pos = np.tile([*range(1, width + 1), width], (len(grid), 1))
        levels = [self._rank(grid[:, :-1], grid[:, 1:]) * width + np.arange(width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()
        while len(rows := rows[trees[2 * width * rows + 1] < self._no_rank * width]):
            tree_offsets = 2 * width * rows
            rank, left = np.divmod(trees[tree_offsets + 1], width)
            right = next_pos[rows, left]
            grid[rows, left], grid[rows, right] = self._merged[rank], _REMOVED
            next_pos[rows, left] = successor = next_pos[rows, right]
            prev_pos[rows, successor] = left
            for pos in (prev_pos[rows, left] % width, left, right):
                node = width + pos
                minimum = (
                    self._rank(grid[rows, pos], grid[rows, next_pos[rows, pos]]) * width
                    + pos
                )
                for _ in levels:
                    trees[tree_offsets + node] = minimum
                    node, minimum = node >> 1, np.minimum(
                        minimum, trees[tree_offsets + (node ^ 1)]
                    )
        return grid

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << _SYMBOL_BITS | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist(), strict=True))
