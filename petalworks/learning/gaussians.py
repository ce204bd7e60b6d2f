"""Fit and score multivariate normal distributions using per-group means and covariances."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.functions.literals import double_literal, identifier
from petalworks.operators.correlation import WIDE_AGGREGATE_CONF, compute_covariances
from petalworks.runtime import default_settings


@dataclass(frozen=True)
class Gaussian:
    """The size, mean and population covariance of a group of rows."""

    weight: float
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def stddev(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    def as_sample(self) -> Gaussian:
        """Return a copy with the sample covariance, which divides by n - 1."""
        return replace(
            self, covariance=self.covariance * self.weight / max(self.weight - 1, 1)
        )

    def correlation(self) -> np.ndarray:
        """Return the correlation matrix, with zeros in the row and column of a constant feature."""
        scale = np.where(self.stddev > 0, self.stddev, 1.0)
        return self.covariance / np.outer(scale, scale)

    def log_score_sql(self, columns: Sequence[str]) -> str:
        """Build SQL for `log(weight * density)` at each row."""
        cholesky = np.linalg.cholesky(self.covariance)
        offsets = centred_sql(columns, self.mean)
        whitened = [dot_sql(row, offsets) for row in np.tril(np.linalg.inv(cholesky))]
        log_normalizer = np.log(np.diag(cholesky)).sum() + len(columns) / 2 * math.log(
            math.tau
        )
        sum_squares_sql = " + ".join(f"{z} * {z}" for z in whitened)
        return f"({double_literal(math.log(self.weight) - log_normalizer)} - 0.5D * ({sum_squares_sql}))"


def centred_sql(columns: Sequence[str], centre: Sequence[float]) -> list[str]:
    """Build SQL for each column's signed offset from `centre`."""
    pairs = zip(columns, centre, strict=True)
    return [
        f"({identifier(column)} - {double_literal(value)})" for column, value in pairs
    ]


def dot_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
    """Build SQL for a weighted sum of SQL terms."""
    products = [
        f"{double_literal(w)} * {t}" for w, t in zip(weights, terms, strict=True) if w
    ]
    return f"({' + '.join(products) or '0D'})"


def symmetric_from_lower_triangle(rows: Sequence[Sequence[float]]) -> np.ndarray:
    """Build a symmetric matrix from its lower triangle."""
    size = len(rows)
    return np.array(
        [[rows[max(i, j)][min(i, j)] for j in range(size)] for i in range(size)]
    )


def fit_gaussians(
    df: DataFrame,
    columns: Sequence[str],
    group_columns: Sequence[str] = (),
    max_groups: int = 10_000,
) -> dict[tuple, Gaussian]:
    """Fit one Gaussian per non-empty group in a single pass. `columns` must hold finite values.

    The result is collected to the driver, so more than `max_groups` groups raise a `ValueError`.
    """
    with default_settings(df.sparkSession, WIDE_AGGREGATE_CONF):
        group_stats = (
            compute_covariances(df, group_columns, columns)
            .filter("n > 0")
            .orderBy(*group_columns, "n")
            .take(max_groups + 1)
        )
    if len(group_stats) > max_groups:
        raise ValueError(
            f"more than {max_groups} distinct values of {', '.join(group_columns)}"
        )
    return {
        tuple(key): Gaussian(
            n, np.array(means), symmetric_from_lower_triangle(covariances)
        )
        for *key, n, means, covariances in group_stats
    }


def fit_class_gaussians(
    df: DataFrame, columns: Sequence[str], label_column: str
) -> dict[str, Gaussian]:
    """Fit one Gaussian per class, ordered by label."""
    return {
        label: gaussian
        for (label,), gaussian in fit_gaussians(df, columns, [label_column]).items()
    }


def pool_gaussians(gaussians: Iterable[Gaussian]) -> Gaussian:
    """Merge per-group Gaussians into one over all rows. Constant columns stay exactly constant."""
    gaussians = list(gaussians)
    total_weight = sum(g.weight for g in gaussians)
    base_mean = gaussians[0].mean
    mean = (
        base_mean
        + sum(g.weight * (g.mean - base_mean) for g in gaussians) / total_weight
    )
    scatter = sum(
        g.weight * (g.covariance + np.outer(g.mean - mean, g.mean - mean))
        for g in gaussians
    )
    return Gaussian(total_weight, mean, scatter / total_weight)


def with_argmax(
    df: DataFrame, score_exprs: Sequence[str], output_column: str
) -> DataFrame:
    """Add the index of the highest SQL score, ignoring nulls. Ties resolve to the lowest index."""
    score_columns = [f"_score_{i}" for i in range(len(score_exprs))]
    when_clauses = " ".join(
        f"WHEN {name} THEN {i}" for i, name in enumerate(score_columns)
    )
    argmax = F.expr(
        f"CASE greatest(NULL, {', '.join(score_columns)}) {when_clauses} END"
    )
    scored_df = df.selectExpr(
        "*",
        *(f"{s} AS {name}" for s, name in zip(score_exprs, score_columns, strict=True)),
    )
    return scored_df.withColumn(output_column, argmax).drop(*score_columns)


def with_softmax(df: DataFrame, log_scores: Sequence[str]) -> DataFrame:
    """Add the softmax probabilities as `_share_<i>` and the log-sum-exp as `_log_total`.

    The maximum score is subtracted first to avoid underflow for rows far from every group.
    """
    indices = range(len(log_scores))
    return (
        df.selectExpr(
            "*", *(f"{score} AS _log_{i}" for i, score in enumerate(log_scores))
        )
        .selectExpr(
            "*", f"greatest(NULL, {', '.join(f'_log_{i}' for i in indices)}) AS _top"
        )
        .selectExpr("*", *(f"exp(_log_{i} - _top) AS _part_{i}" for i in indices))
        .selectExpr("*", f"{' + '.join(f'_part_{i}' for i in indices)} AS _sum")
        .selectExpr(
            *map(identifier, df.columns),
            *(f"_part_{i} / _sum AS _share_{i}" for i in indices),
            "_top + ln(_sum) AS _log_total",
        )
    )
