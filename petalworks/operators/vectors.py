"""Statistics for feature matrices that are too wide for one column per feature.

Each position of an array column is a feature. Non-finite elements are ignored, and arrays may be
null or differ in length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.functions.numeric import z_score
from petalworks.functions.predicates import is_finite
from petalworks.operators.correlation import merge_correlations
from petalworks.operators.lookup import join_lookup
from petalworks.operators.moments import COLUMN_NAME, column_moments
from petalworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_PAIR_SCHEMA = {
    "position_a": "int",
    "position_b": "int",
    "n": "bigint",
    "mean_a": "double",
    "mean_b": "double",
    "m2_a": "double",
    "m2_b": "double",
    "co_moment": "double",
}


def standardize_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Return one row per finite element, with its `position` and z-score within that position."""
    other_cols = [column for column in df.columns if column != vector_col]
    exploded = F.posexplode(F.col(vector_col).cast("array<double>")).alias(
        "position", "_element"
    )
    elements = df.select(*other_cols, exploded).filter(is_finite("_element"))
    moments = column_moments(elements, ["_element"], ["position"]).drop(COLUMN_NAME)
    joined = join_lookup(elements, moments, ["position"], matches="row_count")
    score = z_score("_element", F.col("mean"), F.col("stddev"))
    return joined.select(*other_cols, "position", score.alias("standardized"))


def vector_correlations(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of positions, using vectors finite at both.

    Each task pre-aggregates its vectors with matrix products, so only one row per task and pair
    of positions is shuffled.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PAIR_SCHEMA.items()
    )
    partials = (
        df.select(vector_col)
        .filter(F.size(vector_col) > 1)
        .mapInArrow(_reduce_vectors, schema)
    )
    return merge_correlations(partials, ["position_a", "position_b"])


class _PairwiseMoments(NamedTuple):
    """Square matrices whose entry [a, b] describes position a over rows finite at both a and b."""

    n: np.ndarray
    mean: np.ndarray
    m2: np.ndarray
    co_moment: np.ndarray


def _reduce_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    acc = _PairwiseMoments(*np.zeros((4, 0, 0)))
    for batch in batches:
        for block in _group_vectors_by_length(batch.column(0)):
            is_complete = np.isfinite(block).all(axis=1)
            if is_complete.any():
                acc = _merge(acc, _compute_complete_moments(block[is_complete]))
            if not is_complete.all():
                acc = _merge(acc, _compute_masked_moments(block[~is_complete]))
    a, b = (indices.astype(np.int32) for indices in np.nonzero(np.triu(acc.n, k=1)))
    n, mean, m2, co_moment = acc
    columns = [
        a,
        b,
        n[a, b].astype(np.int64),
        mean[a, b],
        mean[b, a],
        m2[a, b],
        m2[b, a],
    ]
    yield pa.record_batch([*columns, co_moment[a, b]], names=list(_PAIR_SCHEMA))


def _group_vectors_by_length(vectors: pa.ListArray) -> Iterator[np.ndarray]:
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        elements = (
            vectors.filter(lengths == length).flatten().to_numpy(zero_copy_only=False)
        )
        yield elements.astype(np.float64).reshape(-1, length)


def _compute_complete_moments(block: np.ndarray) -> _PairwiseMoments:
    # Shift by the first row before averaging so that the mean of a constant feature is exact.
    mean = block[0] + (block - block[0]).mean(axis=0)
    centred = block - mean
    co_moment = centred.T @ centred
    per_position = (len(block), mean[:, None], np.diag(co_moment)[:, None])
    return _PairwiseMoments(
        *(np.broadcast_to(values, co_moment.shape) for values in per_position),
        co_moment,
    )


def _compute_masked_moments(block: np.ndarray) -> _PairwiseMoments:
    finite_mask = np.isfinite(block)
    values = np.where(finite_mask, block, 0.0)
    width = block.shape[1]
    moments = _PairwiseMoments(*np.zeros((4, width, width)))
    for a in range(width):
        pair_mask = finite_mask & finite_mask[:, [a]]
        values_a = values[:, [a]]
        offset = values_a[pair_mask.argmax(axis=0), 0]
        moments.n[a] = pair_mask.sum(axis=0)
        moments.mean[a] = offset + (pair_mask * (values_a - offset)).sum(
            axis=0
        ) / np.maximum(moments.n[a], 1)
    for a in range(width):
        centred = (finite_mask & finite_mask[:, [a]]) * (
            values[:, [a]] - moments.mean[a]
        )
        moments.m2[a] = (centred * centred).sum(axis=0)
        moments.co_moment[a] = (centred * (values - moments.mean[:, a])).sum(axis=0)
    return moments


def _merge(left: _PairwiseMoments, right: _PairwiseMoments) -> _PairwiseMoments:
    width = max(len(left.n), len(right.n))
    left, right = (
        _PairwiseMoments(
            *(np.pad(matrix, (0, width - len(matrix))) for matrix in moments)
        )
        for moments in (left, right)
    )
    n = left.n + right.n
    weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return _PairwiseMoments(
        n,
        left.mean + weight * delta,
        left.m2 + right.m2 + left.n * weight * delta * delta,
        left.co_moment + right.co_moment + left.n * weight * delta * delta.T,
    )
