"""Golomb coding of sorted integers, with a power of two as the divisor (Rice codes).

`n` values spread over a range of `u` take about `log2(u / n) + 1.5` bits each. The remainders of
all gaps are stored before their unary quotients, so encoding and decoding can be vectorized.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, universe_size: int) -> bytes:
    """Encode ascending `values` from `range(universe_size)`. Duplicates are allowed."""
    width = _remainder_bits(len(values), universe_size)
    gaps = np.diff(values, prepend=0).astype(np.int64)
    remainders = np.unpackbits(gaps.astype(">u8").view(np.uint8)).reshape(-1, 64)[
        :, 64 - width :
    ]
    unary_lengths = (gaps >> width) + 1
    quotients = np.zeros(unary_lengths.sum(), dtype=np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(data: bytes, count: int, universe_size: int) -> np.ndarray:
    """Decode `count` values from `data` produced by `encode`."""
    width = _remainder_bits(count, universe_size)
    bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8))
    padded = np.pad(
        bits[: count * width].reshape(count, width), ((0, 0), (64 - width, 0))
    )
    remainders = np.packbits(padded).view(">u8").astype(np.int64)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)


def _remainder_bits(count: int, universe_size: int) -> int:
    mean_gap = universe_size // max(count, 1)
    return max(mean_gap.bit_length() - 1, 0)
