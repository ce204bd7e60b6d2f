"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Ranks are precomputed only for suffixes sampled by the cover, 9 of every 64 positions. For any two
positions, some shift smaller than the period moves both into the cover. Two suffixes that match for
a full period can therefore be ordered by two sample ranks, regardless of their common prefix length.
The suffix array is generated one bucket at a time and is never fully materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from petalworks.llm.blocks import find_equal_runs, run_start_mask

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 2**15


def substrings(text: bytes, dtype: str) -> np.ndarray:
    """Return the fixed-width value at each byte offset of `text`, zero-padded past the end."""
    padded = text + bytes(np.dtype(dtype).itemsize)
    return np.ndarray(len(text), dtype, padded, strides=(1,))


class SuffixSorter:
    """Sorts the suffixes of a single text."""

    def __init__(self, text: bytes, max_bucket_size: int = BUCKET_SUFFIXES) -> None:
        self._heads = substrings(text, f"S{PERIOD}")
        self._leads = substrings(text, ">u2")
        self._bucket_suffixes = max_bucket_size
        self._random = np.random.default_rng(0)
        residues = np.arange(PERIOD)
        in_cover = np.isin((residues[:, None] + residues) % PERIOD, COVER)
        self._shifts = (in_cover[:, None] & in_cover).argmax(axis=2)
        self._slots = np.searchsorted(COVER, residues)
        self._ranks = self._rank_sample()

    def sorted_buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffixes at the distinct `starts` in ascending order, in bounded-size buckets."""
        prefixes = self._leads[starts].astype(np.uint16)
        bucket_ids = np.cumsum(np.bincount(prefixes)) * 2 // self._bucket_suffixes
        order = np.argsort(prefixes, kind="stable")
        pending = [
            starts[order[run]]
            for run in reversed(find_equal_runs(bucket_ids[prefixes[order]]))
        ]
        while pending:
            bucket = pending.pop()
            if len(bucket) > self._bucket_suffixes:
                pending += reversed(self._halves(bucket))
            elif len(bucket):
                yield self._sort(bucket)

    def _rank_sample(self) -> np.ndarray:
        """Rank sampled suffixes by prefix doubling. Past the end, later positions rank lower."""
        length = len(self._heads)
        sample = (np.arange(0, length + PERIOD, PERIOD)[:, None] + COVER).ravel()
        in_bounds = sample[sample < length]
        unique_keys, ranks = np.unique(self._heads[in_bounds], return_inverse=True)
        step = len(COVER)
        while len(unique_keys) < len(in_bounds):
            next_ranks = np.concatenate([ranks[step:], -1 - in_bounds[-step:]])
            unique_keys, ranks = np.unique(
                ranks * 2 * (length + 1) + next_ranks, return_inverse=True
            )
            step *= 2
        return np.concatenate([ranks, -1 - sample[len(in_bounds) :]])

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first `PERIOD` bytes, returning -1, 0 or 1."""
        shifts = self._shifts[left % PERIOD, right % PERIOD]
        return np.sign(
            self._sample_rank(left + shifts) - self._sample_rank(right + shifts)
        )

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // PERIOD * len(COVER) + self._slots[positions % PERIOD]
        ]

    def _halves(self, bucket: np.ndarray) -> list[np.ndarray]:
        """Partition an oversized bucket around a random pivot, even with long common prefixes."""
        pivot = self._random.choice(bucket, 1)
        pivot_prefix, masks = self._heads[pivot], []
        for batch in np.array_split(bucket, len(bucket) // self._bucket_suffixes + 1):
            prefixes = self._heads[batch]
            has_lower_rank = self._compare_tied(batch, pivot) < 0
            masks.append(
                np.where(
                    prefixes == pivot_prefix, has_lower_rank, prefixes < pivot_prefix
                )
            )
        is_below_pivot = np.concatenate(masks)
        return [bucket[is_below_pivot], bucket[~is_below_pivot]]

    def _sort(self, bucket: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then break ties with a vectorized quicksort."""
        prefixes = self._heads[bucket]
        order = np.argsort(prefixes, kind="stable")
        suffixes = bucket[order]
        is_group_start = run_start_mask(prefixes[order])
        indices = np.arange(len(bucket))
        while (
            is_tied := ~(is_group_start & np.append(is_group_start[1:], True))
        ).any():
            indices = indices[is_tied]
            is_group_start = is_group_start[is_tied]
            offsets = np.flatnonzero(is_group_start)
            group_ids = np.cumsum(is_group_start) - 1
            members = suffixes[indices]
            pivots = members[
                self._random.integers(offsets, np.append(offsets[1:], len(indices)))
            ]
            sort_keys = 3 * group_ids + self._compare_tied(members, pivots[group_ids])
            order = np.argsort(sort_keys, kind="stable")
            suffixes[indices], is_group_start = members[order], run_start_mask(
                sort_keys[order]
            )
        return suffixes


def find_repeated_starts(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a per-byte mask of the `starts` whose first `length` bytes match at another start.

    `length` must be at least 8. Suffixes with a common prefix are adjacent in the suffix array, so
    only adjacent pairs are compared.
    """
    windows = substrings(text, f"S{length}")
    words = substrings(text, "u8")
    is_repeated = np.zeros(len(text), dtype=bool)
    previous = starts[:0]
    for bucket in SuffixSorter(text).sorted_buckets(starts):
        suffixes = np.concatenate([previous, bucket])
        previous = bucket[-1:]
        candidates = np.flatnonzero(~run_start_mask(words[suffixes + length - 8]))
        left = suffixes[candidates - 1]
        right = suffixes[candidates]
        is_match = windows[left] == windows[right]
        is_repeated[left[is_match]] = is_repeated[right[is_match]] = True
    return is_repeated
