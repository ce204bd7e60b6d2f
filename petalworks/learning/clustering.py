"""K-means and Gaussian mixtures initialized from the labelled classes.

Both methods improve monotonically, so the result fits at least as well as the classes themselves,
is deterministic, and converges in few passes. The `pyspark.ml` estimators do not accept an initial
model. Each iteration here is one aggregation over `df`, which should be staged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.functions.aggregates import mean_sql
from petalworks.functions.literals import quote_identifiers, nested_literal
from petalworks.learning.gaussians import (
    Gaussian,
    centred_sql,
    dot_sql,
    fit_class_gaussians,
    symmetric_from_lower_triangle,
    pool_gaussians,
    with_argmax,
    with_softmax,
)


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within `max_iterations`."""


def _neg_squared_distance_sql(
    columns: Sequence[str], centroid: np.ndarray, weights: np.ndarray
) -> str:
    """Build SQL for the negative weighted squared distance to `centroid`."""
    return dot_sql(
        -weights, [f"{offset} * {offset}" for offset in centred_sql(columns, centroid)]
    )


def k_means(
    df: DataFrame,
    columns: Sequence[str],
    label_column: str,
    num_clusters: int,
    order_by: str,
    tolerance: float = 0.005,
    max_iterations: int = 1000,
) -> DataFrame:
    """Assign each row a `cluster` by distance in standardized `columns`.

    Clusters are numbered by their mean of `order_by`. Iteration stops when the fraction of rows
    closer to another cluster's centroid than to their own is at most `tolerance`.
    """
    class_gaussians = sorted(
        fit_class_gaussians(df, columns, label_column).values(), key=lambda g: -g.weight
    )
    if not class_gaussians:
        return df.withColumn("cluster", F.lit(0))
    pooled = pool_gaussians(class_gaussians).as_sample()
    weights = 1 / np.where(pooled.stddev > 0, pooled.stddev**2, np.inf)

    def assign_clusters(
        points_df: DataFrame, centroids: Sequence[np.ndarray], output_column: str
    ) -> DataFrame:
        return with_argmax(
            points_df,
            [_neg_squared_distance_sql(columns, c, weights) for c in centroids],
            output_column,
        )

    means_sql = f"array({', '.join(map(mean_sql, columns))})"
    # `centroids` are the means of the clusters assigned by `prev_centroids`, unless a centroid
    # was just added.
    prev_centroids, centroids = None, [g.mean for g in class_gaussians[:num_clusters]]
    for _ in range(max_iterations):
        assigned_df = assign_clusters(
            assign_clusters(df, prev_centroids or centroids, "_before"),
            centroids,
            "_now",
        )
        moved_count = F.expr("count_if(_before != _now) AS moved")
        cluster_stats = (
            assigned_df.groupBy("_now")
            .agg(F.expr(f"{means_sql} AS means"), moved_count)
            .collect()
        )
        if (
            prev_centroids
            and sum(row.moved for row in cluster_stats) <= tolerance * pooled.weight
        ):
            break
        means = [np.array(row.means) for row in sorted(cluster_stats)]
        new_seeds = (
            _find_farthest_point(df, columns, means, weights)
            if len(means) < num_clusters
            else []
        )
        same_clusters = len(means) == len(centroids) and not new_seeds
        prev_centroids, centroids = (
            centroids if same_clusters else None
        ), means + new_seeds
    else:
        raise ConvergenceError(
            f"k-means has not settled after {max_iterations} iterations"
        )

    cluster_ids = np.argsort(
        np.argsort([c[columns.index(order_by)] for c in centroids], kind="stable")
    )
    cluster_id = F.get(nested_literal(cluster_ids.tolist(), "array<int>"), "cluster")
    return assign_clusters(df, prev_centroids or centroids, "cluster").withColumn(
        "cluster", cluster_id
    )


def _find_farthest_point(
    df: DataFrame,
    columns: Sequence[str],
    centroids: Sequence[np.ndarray],
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Find the point farthest from its nearest centroid, to seed an empty cluster.

    Return it in a list, which is empty if every point coincides with a centroid.
    """
    neg_distances_sql = ", ".join(
        _neg_squared_distance_sql(columns, c, weights) for c in centroids
    )
    candidate_sql = f"struct(array_max(array({neg_distances_sql})), array({quote_identifiers(columns)}))"
    neg_distance, point = df.agg(F.expr(f"min({candidate_sql})")).first()[0]
    return [np.array(point)] if neg_distance < 0 else []


def gaussian_mixture(
    df: DataFrame,
    columns: Sequence[str],
    label_column: str,
    num_components: int,
    tolerance: float = 1e-3,
    max_iterations: int = 1000,
) -> list[Gaussian]:
    """Fit a Gaussian mixture by expectation maximization (EM), with weights that sum to 1.

    Iteration stops when the mean log-likelihood per row improves by less than `tolerance`.
    The result is empty if `df` has no rows.
    """
    class_gaussians = sorted(
        fit_class_gaussians(df, columns, label_column).values(), key=lambda g: -g.weight
    )
    if not class_gaussians:
        return []
    variance_floor = _compute_variance_floor(class_gaussians)
    mixture = [
        _apply_variance_floor(g, variance_floor)
        for g in class_gaussians[:num_components]
    ]
    while len(mixture) < num_components:
        mixture = sorted([*_halves(mixture[0]), *mixture[1:]], key=lambda g: -g.weight)

    log_likelihood = -math.inf
    for _ in range(max_iterations):
        prev_log_likelihood = log_likelihood
        log_likelihood, refitted = _run_em_step(
            df, columns, _normalize_weights(mixture)
        )
        mixture = [
            _apply_variance_floor(component, variance_floor) for component in refitted
        ]
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    else:
        raise ConvergenceError(
            f"the mixture has not settled after {max_iterations} iterations"
        )
    return _normalize_weights(mixture)


def _run_em_step(
    df: DataFrame, columns: Sequence[str], mixture: Sequence[Gaussian]
) -> tuple[float, list[Gaussian]]:
    """Return the mean log-likelihood and the components refitted from their responsibilities."""

    def build_weighted_sums_sql(index: int, component: Gaussian) -> str:
        responsibility = f"_share_{index}"
        offsets = centred_sql(columns, component.mean)
        first_order_sql = ", ".join(
            f"sum({responsibility} * {offset})" for offset in offsets
        )
        second_order_sql = ", ".join(
            f"array({', '.join(f'sum({responsibility} * {a} * {b})' for b in offsets[: i + 1])})"
            for i, a in enumerate(offsets)
        )
        return f"struct(sum({responsibility}), array({first_order_sql}), array({second_order_sql})) AS component_{index}"

    responsibilities_df = with_softmax(
        df, [component.log_score_sql(columns) for component in mixture]
    )
    sum_exprs = (build_weighted_sums_sql(*item) for item in enumerate(mixture))
    log_likelihood, *totals = responsibilities_df.selectExpr(
        "avg(_log_total)", *sum_exprs
    ).first()
    refitted = []
    for component, (weight, first_order, second_order) in zip(
        mixture, totals, strict=True
    ):
        # A component with no assigned rows keeps its mean and gets a negligible weight.
        weight = max(weight, 1e-100)
        shift = np.array(first_order) / weight
        covariance = symmetric_from_lower_triangle(second_order) / weight - np.outer(
            shift, shift
        )
        refitted.append(Gaussian(weight, component.mean + shift, covariance))
    return log_likelihood, refitted


def _compute_variance_floor(class_gaussians: Sequence[Gaussian]) -> float:
    """Return a minimum variance that prevents collapse without affecting non-singular classes."""
    total_variance = float(np.trace(pool_gaussians(class_gaussians).covariance)) or 1.0
    min_eigenvalues = (np.linalg.eigvalsh(g.covariance)[0] for g in class_gaussians)
    return min(
        [
            1e-7 * total_variance,
            *(v for v in min_eigenvalues if v > 1e-13 * total_variance),
        ]
    )


def _apply_variance_floor(component: Gaussian, variance_floor: float) -> Gaussian:
    eigenvalues, eigenvectors = np.linalg.eigh(component.covariance)
    covariance = (
        eigenvectors * np.maximum(eigenvalues, variance_floor)
    ) @ eigenvectors.T
    return replace(component, covariance=(covariance + covariance.T) / 2)


def _halves(component: Gaussian) -> list[Gaussian]:
    """Split a component into two of half the weight, slightly offset along its principal axis."""
    eigenvalues, eigenvectors = np.linalg.eigh(component.covariance)
    offset = 0.5 * math.sqrt(eigenvalues[-1]) * eigenvectors[:, -1]
    covariance = component.covariance - np.outer(offset, offset)
    return [
        Gaussian(component.weight / 2, component.mean + shift, covariance)
        for shift in (-offset, offset)
    ]


def _normalize_weights(mixture: Sequence[Gaussian]) -> list[Gaussian]:
    total = sum(component.weight for component in mixture)
    return [
        replace(component, weight=component.weight / total) for component in mixture
    ]
