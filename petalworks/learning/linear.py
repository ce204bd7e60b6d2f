"""Least squares, imputation and principal components, each solved from one covariance pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.functions.literals import (
    double_literal,
    identifier,
    create_literal_df,
    text_literal,
)
from petalworks.learning.gaussians import (
    Gaussian,
    dot_sql,
    fit_class_gaussians,
    fit_gaussians,
)
from petalworks.operators.moments import COLUMN_NAME

# Singular values of a correlation matrix below this fraction of the largest are rounding noise.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. If not `unique`, it has the minimum-norm standardized slopes."""

    intercept: float
    slopes: np.ndarray
    rmse: float
    unique: bool


def fit_least_squares(stats: Gaussian, target: int) -> LinearFit:
    """Regress the column at index `target` on all other columns, with an intercept."""
    feature_indices = [i for i in range(len(stats.mean)) if i != target]
    correlation = stats.correlation()
    feature_corr = correlation[np.ix_(feature_indices, feature_indices)]
    target_corr = correlation[feature_indices, target]
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        feature_corr, target_corr, rcond=_RANK_TOLERANCE
    )
    feature_stddev = stats.stddev[feature_indices]
    slopes = (
        scaled_slopes
        * stats.stddev[target]
        / np.where(feature_stddev > 0, feature_stddev, np.inf)
    )
    return LinearFit(
        intercept=float(stats.mean[target] - slopes @ stats.mean[feature_indices]),
        slopes=slopes,
        rmse=float(stats.stddev[target])
        * math.sqrt(max(1 - scaled_slopes @ target_corr, 0.0)),
        unique=bool(
            rank == len(feature_indices) and stats.weight > len(feature_indices)
        ),
    )


def fit_linear_regression(
    df: DataFrame, target: str, terms: Sequence[str]
) -> DataFrame:
    """Return one row per term, including the intercept, with coefficient, row count and RMSE."""
    result = []
    for stats in fit_gaussians(df, [*terms, target]).values():
        fit = fit_least_squares(stats, target=len(terms))
        coefficients = zip(
            ["intercept", *terms], [fit.intercept, *fit.slopes], strict=True
        )
        result = [(term, value, stats.weight, fit.rmse) for term, value in coefficients]
    schema = "term string, coefficient double, row_count bigint, rmse double"
    return create_literal_df(df.sparkSession, result, schema)


def impute_single_nulls(
    df: DataFrame, training_df: DataFrame, columns: Sequence[str], label_column: str
) -> DataFrame:
    """Return rows with exactly one null column, adding its name and a regression-imputed value.

    A separate model is fitted on `training_df` for each class and column, using the other columns
    as features. `imputed_value` is null where that fit has no unique solution.
    """
    quoted_columns = [identifier(column) for column in columns]
    when_clauses = []
    for label, stats in fit_class_gaussians(training_df, columns, label_column).items():
        for target, target_column in enumerate(quoted_columns):
            fit = fit_least_squares(stats, target)
            if fit.unique:
                estimate_sql = dot_sql(
                    fit.slopes, [c for c in quoted_columns if c != target_column]
                )
                condition_sql = f"{identifier(label_column)} = {text_literal(label)} AND {target_column} IS NULL"
                when_clauses.append(
                    f"WHEN {condition_sql} THEN {double_literal(fit.intercept)} + {estimate_sql}"
                )
    null_count_sql = " + ".join(f"int({column} IS NULL)" for column in quoted_columns)
    return df.filter(f"{null_count_sql} = 1").withColumns(
        {
            COLUMN_NAME: F.coalesce(
                *(F.when(F.isnull(column), column) for column in columns)
            ),
            "imputed_value": F.expr(
                f"CASE {' '.join(when_clauses)} END" if when_clauses else "double(NULL)"
            ),
        }
    )


def compute_principal_components(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the eigenvalues and unit eigenvectors of the correlation matrix, largest first.

    Each vector is signed so that its largest-magnitude entry, the first on a tie, is positive.
    The result is empty if a column is constant, since its correlations are then undefined.
    """
    result = []
    for stats in fit_gaussians(df, columns).values():
        if not stats.stddev.all():
            continue
        eigenvalues, eigenvectors = np.linalg.eigh(stats.correlation())
        for variance, vector in zip(
            np.maximum(eigenvalues[::-1], 0), eigenvectors.T[::-1], strict=True
        ):
            sign = np.sign(vector[np.abs(vector).round(12).argmax()])
            result.append(
                (len(result) + 1, variance, variance / len(columns), *(sign * vector))
            )
    loading_fields = ", ".join(
        f"{identifier(f'loading_{column}')} double" for column in columns
    )
    schema = f"component int, variance double, explained_share double, {loading_fields}"
    return create_literal_df(df.sparkSession, result, schema)
