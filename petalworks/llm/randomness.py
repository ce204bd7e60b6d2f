"""Statistical tests of whether a token was drawn uniformly from the alphabet of its encoding."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

# Alphabets used to encode secret keys, smallest first, each split into character classes.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}

_CHAR_VALUES = {
    name: {c: i for i, c in enumerate("".join(parts))}
    for name, parts in ENCODINGS.items()
}
_CHAR_CLASSES = {
    name: {c: i for i, part in enumerate(parts) for c in part}
    for name, parts in ENCODINGS.items()
}


class RandomnessTestResults(NamedTuple):
    """One p-value per test. A small p-value is evidence that the token is not random."""

    between_classes: float
    within_classes: float
    runs: float
    serial_correlation: float

    def combined(self) -> float:
        """Combine the p-values by Fisher's method. They are nearly independent for random tokens."""
        return chi_squared_tail(
            -2 * sum(math.log(max(p, 1e-300)) for p in self), 2 * len(self)
        )


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding covering `token`, or None for a plain word or mixed alphabet."""
    if token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    chars = set(token)
    return next(
        (name for name, values in _CHAR_VALUES.items() if chars <= values.keys()), None
    )


def max_entropy_bits(token: str, encoding: str) -> float:
    """Return the entropy in bits of a random token with the same length and encoding."""
    return len(token) * math.log2(len(_CHAR_VALUES[encoding]))


def run_randomness_tests(token: str, encoding: str) -> RandomnessTestResults:
    """Test a token of at least two characters against independent, uniform draws.

    Pearson's chi-squared statistic is decomposed into between-class and within-class components.
    Most per-character counts are zero for a short token, so the character classes carry the signal.
    """
    alphabet_size = len(_CHAR_VALUES[encoding])
    length = len(token)
    class_probs = [len(part) / alphabet_size for part in ENCODINGS[encoding]]
    values = list(map(_CHAR_VALUES[encoding].get, token))
    classes = list(map(_CHAR_CLASSES[encoding].get, token))
    chi2_total = (
        sum(n * n for n in Counter(values).values()) * alphabet_size / length - length
    )
    chi2_between = (
        sum(n * n / class_probs[c] for c, n in Counter(classes).items()) / length
        - length
    )
    return RandomnessTestResults(
        chi_squared_tail(chi2_between, len(class_probs) - 1),
        chi_squared_tail(chi2_total - chi2_between, alphabet_size - len(class_probs)),
        _runs_test(classes, class_probs),
        _serial_correlation_test(values, alphabet_size),
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared upper tail for `dof` degrees of freedom using its finite series."""
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    tail = math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0
    for k in range(dof % 2, dof, 2):
        tail += math.exp(
            k / 2 * math.log(half_stat) - half_stat - math.lgamma(k / 2 + 1)
        )
    return min(tail, 1.0)


def _runs_test(classes: Sequence[int], class_probs: Sequence[float]) -> float:
    """Return the two-sided p-value for the number of runs of the same character class."""
    p_same_pair = sum(p**2 for p in class_probs)
    p_same_triple = sum(p**3 for p in class_probs)
    n_pairs = len(classes) - 1
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    n_transitions = sum(a != b for a, b in pairwise(classes))
    return _two_sided_p_value(
        (n_transitions - n_pairs * (1 - p_same_pair)) / math.sqrt(variance)
    )


def _serial_correlation_test(values: Sequence[int], alphabet_size: int) -> float:
    """Return the two-sided p-value for the lag-1 autocorrelation of the symbol values."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    product_sum = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return _two_sided_p_value(product_sum / variance / math.sqrt(len(values) - 1))


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
