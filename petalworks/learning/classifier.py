"""Classifiers that model each class as a normal distribution.

Training takes a single aggregation regardless of row count, and scoring uses SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.functions.literals import identifier, create_literal_df, nested_literal
from petalworks.learning.gaussians import (
    Gaussian,
    fit_class_gaussians,
    fit_gaussians,
    pool_gaussians,
    with_argmax,
    with_softmax,
)
from petalworks.operators.features import computed_once
from petalworks.sources.catalog import TableNotes, scan_table
from petalworks.sources.publish import overwrite_table

_MODEL_SCHEMA = (
    "label string, columns array<string>, weight double, mean array<double>, "
    "covariance array<array<double>>"
)


@dataclass(frozen=True)
class GaussianClassifier:
    """Quadratic discriminant analysis: each class has its own mean and covariance."""

    columns: Sequence[str]
    classes: Mapping[str, Gaussian]

    @classmethod
    def train(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label_column: str,
        prior_weight: float = 10.0,
    ) -> GaussianClassifier:
        """Fit a Gaussian to each class present in `df`.

        Each covariance is shrunk towards a spherical prior that counts as `prior_weight` rows.
        This is negligible for a large class, while a very small class is scored by distance alone.
        """
        gaussians = fit_class_gaussians(df, columns, label_column)
        row_count = sum(gaussian.weight for gaussian in gaussians.values())
        variance = (
            sum(g.weight / row_count * np.mean(g.stddev**2) for g in gaussians.values())
            or 1.0
        )
        prior = prior_weight * variance * np.eye(len(columns))

        def shrink_covariance(gaussian: Gaussian) -> Gaussian:
            covariance = (gaussian.weight * gaussian.covariance + prior) / (
                gaussian.weight + prior_weight
            )
            return replace(gaussian, covariance=covariance)

        return cls(
            tuple(columns),
            {label: shrink_covariance(g) for label, g in gaussians.items()},
        )

    def save(self, spark: SparkSession, table: str) -> None:
        """Store the model as a table with one row per class."""
        rows = (
            (
                label,
                list(self.columns),
                g.weight,
                g.mean.tolist(),
                g.covariance.tolist(),
            )
            for label, g in self.classes.items()
        )
        metadata = TableNotes(
            "A classifier: the training rows, mean and covariance of each class."
        )
        overwrite_table(create_literal_df(spark, rows, _MODEL_SCHEMA), table, metadata)

    @classmethod
    def load(cls, spark: SparkSession, table: str) -> GaussianClassifier:
        rows = sorted(scan_table(spark, table).collect())
        classes = {
            r.label: Gaussian(r.weight, np.array(r.mean), np.array(r.covariance))
            for r in rows
        }
        return cls(tuple(rows[0].columns) if rows else (), classes)

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the most probable class and its `probability`. An empty model returns no rows."""
        if not self.classes:
            null_columns = {
                output_column: F.expr("string(NULL)"),
                "probability": F.expr("double(NULL)"),
            }
            return df.withColumns(null_columns).limit(0)
        probability_columns = [f"_share_{i}" for i in range(len(self.classes))]
        score_exprs = [
            gaussian.log_score_sql(self.columns) for gaussian in self.classes.values()
        ]
        prediction = F.get(
            nested_literal(list(self.classes), "array<string>"), output_column
        )
        return (
            with_argmax(
                with_softmax(df, score_exprs), probability_columns, output_column
            )
            .withColumns(
                {
                    output_column: prediction,
                    "probability": F.greatest(F.lit(None), *probability_columns),
                }
            )
            .drop(*probability_columns, "_log_total")
            .transform(computed_once, [output_column, "probability"])
        )


def cross_predict_naive_bayes(
    df: DataFrame,
    columns: Sequence[str],
    label_column: str,
    fold_column: str,
    output_column: str,
) -> DataFrame:
    """Add each row's out-of-fold Gaussian naive Bayes prediction.

    Folds are numbered from 0. All models come from one aggregation, by pooling the training
    folds' statistics. A class can only be predicted if it has a positive standard deviation in
    every column; `output_column` is null if no class does.
    """
    gaussians = fit_gaussians(df, columns, [fold_column, label_column])
    folds, labels = (
        sorted({key[position] for key in gaussians}) for position in (0, 1)
    )

    def compute_parameters(label: str, held_out: int) -> list[float] | None:
        """Return the means, the inverse standard deviations and the log of the constant factor."""
        training_stats = [
            g
            for (fold, name), g in gaussians.items()
            if name == label and fold != held_out
        ]
        model = pool_gaussians(training_stats).as_sample() if training_stats else None
        if model is None or not model.stddev.all():
            return None
        return [
            *model.mean,
            *1 / model.stddev,
            np.log(model.weight) - np.log(model.stddev).sum(),
        ]

    num_features = len(columns)
    model_columns = {}
    score_exprs = []
    for label in labels:
        model_column = f"_model_{len(model_columns)}"
        params_by_fold = [
            compute_parameters(label, held_out) for held_out in range(folds[-1] + 1)
        ]
        model_columns[model_column] = F.get(
            nested_literal(params_by_fold, "array<array<double>>"), fold_column
        )
        z_scores = (
            f"(({identifier(column)} - get({model_column}, {i})) * get({model_column}, {num_features + i}))"
            for i, column in enumerate(columns)
        )
        sum_squares_sql = " + ".join(f"{z} * {z}" for z in z_scores)
        score_exprs.append(
            f"get({model_column}, {2 * num_features}) - 0.5D * ({sum_squares_sql})"
        )
    predicted_df = with_argmax(
        df.withColumns(model_columns), score_exprs or ["double(NULL)"], output_column
    ).drop(*model_columns)
    return predicted_df.withColumn(
        output_column, F.get(nested_literal(labels, "array<string>"), output_column)
    )
