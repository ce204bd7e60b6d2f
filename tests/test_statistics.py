"""Tests for numerical accuracy when merging partial aggregates or using large-magnitude values."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from petalworks import DatasetSpec
from petalworks.functions.literals import create_literal_df
from petalworks.operators.correlation import pearson_correlations
from petalworks.operators.moments import merge_moments, partial_moments, with_stddev
from petalworks.operators.outliers import sigma_clipped_moments
from petalworks.operators.vectors import vector_correlations
from tests.support import assert_rows_equal

SINGLE_MEASURE_SPEC = DatasetSpec("sizes", ("x",), "code", "label", {0: "only"})


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    """Return correlated columns centred on 10,000, with about 10% of values set to NaN."""
    rng = np.random.default_rng(3)
    values = 1e4 + rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4))
    return np.where(rng.random(values.shape) < 0.1, np.nan, values)


def pairwise(matrix: np.ndarray) -> list[tuple]:
    correlations = []
    for a, b in combinations(range(matrix.shape[1]), 2):
        pair = matrix[:, [a, b]]
        complete_rows = pair[np.isfinite(pair).all(axis=1)]
        correlations.append(
            (a, b, len(complete_rows), np.corrcoef(complete_rows.T)[0, 1])
        )
    return correlations


def test_pearson_correlations_use_pairwise_complete_rows(spark, matrix):
    rows = [[None if np.isnan(value) else value for value in row] for row in matrix]
    df = create_literal_df(
        spark, rows, "a double, b double, c double, d double"
    ).repartition(3)
    expected = [("abcd"[a], "abcd"[b], *stats) for a, b, *stats in pairwise(matrix)]
    assert_rows_equal(pearson_correlations(df, ["d", "b", "c", "a"]), expected)


def test_vector_correlations_do_not_depend_on_batches_or_partitions(
    spark, configure, matrix
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = create_literal_df(
        spark, zip(matrix.tolist()), "vector array<double>"
    ).repartition(3)
    assert_rows_equal(vector_correlations(df, "vector"), pairwise(matrix))


def test_merged_moments_preserve_precision_with_large_offset(spark):
    df = spark.range(1000).selectExpr("id % 13 AS part", "1e9D + id % 100 AS x")
    merged = with_stddev(
        merge_moments(partial_moments(df, ["part"], ["x"]), [])
    ).first()
    assert merged.record_count == 1000
    assert merged.stddev == pytest.approx(
        np.std(np.arange(1000) % 100, ddof=1), rel=1e-7
    )


@pytest.mark.parametrize("max_passes", [2, 20])
def test_sigma_clipping_handles_extreme_outliers(spark, max_passes):
    values = np.array([*np.linspace(1, 2, 60), 50.0, 1e6, 1e15])
    df = create_literal_df(
        spark, ((x, "only") for x in values), "x double, label string"
    )
    passes = 0
    while (
        passes < max_passes
        and (is_outlier := abs(values - values.mean()) > 3 * values.std(ddof=1)).any()
    ):
        values, passes = values[~is_outlier], passes + 1
    assert_rows_equal(
        sigma_clipped_moments(df, SINGLE_MEASURE_SPEC, max_passes=max_passes),
        [
            (
                "only",
                "x",
                passes,
                len(values),
                63 - len(values),
                values.mean(),
                values.std(ddof=1),
            )
        ],
    )
