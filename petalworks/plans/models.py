"""ML jobs that train on clean rows whose measures are all within the plausible range."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.datasets import FLOWERS
from petalworks.functions.literals import create_literal_df
from petalworks.functions.predicates import all_finite, all_present
from petalworks.learning import clustering, linear, selection
from petalworks.learning.classifier import GaussianClassifier, cross_predict_naive_bayes
from petalworks.learning.neighbours import nearest_neighbours
from petalworks.learning.selection import Candidate
from petalworks.operators.cleaning import has_known_class, filter_valid_rows
from petalworks.operators.features import (
    add_derived,
    add_interactions,
    add_products,
    add_totals,
    one_hot,
    with_label,
)
from petalworks.operators.ordering import assign_record_id
from petalworks.plans.selections import (
    MEASURES,
    all_plausible,
    read_clean_flowers,
    read_measurements,
    deduplicate_readings,
    read_samples,
)
from petalworks.runtime import stage, temporary_stages
from petalworks.sources.catalog import TableNotes
from petalworks.sources.namespace import open_namespace
from petalworks.sources.publish import new_version_path, overwrite_table

log = logging.getLogger(__name__)

NUM_CLUSTERS = 3
NUM_FOLDS = 5
SUSPECT_PROBABILITY = 0.99
MODEL_PROPERTY = "petalworks.best_model"

# Exclude one-hot labels and within-species ranks from all feature sets to avoid target leakage.
FEATURE_SETS = {
    "measures": MEASURES,
    "engineered": (*FLOWERS.features, *FLOWERS.totals, *FLOWERS.interactions),
}
MODEL_SETTINGS = (
    ("logistic_regression", {"regParam": 0.01}),
    ("logistic_regression", {"regParam": 0.0001}),
    ("decision_tree", {"maxDepth": 4}),
    ("decision_tree", {"maxDepth": 8}),
    ("random_forest", {"numTrees": 12, "maxDepth": 6}),
)


def cluster_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the flowers into three k-means clusters for comparison with the species labels."""
    training_df = stage(_read_training_rows(spark, data_dir).drop("target"))
    return clustering.k_means(
        training_df, MEASURES, "species", NUM_CLUSTERS, order_by="petal_length_cm"
    )


def fit_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component Gaussian mixture and return its weights, means and covariances."""
    with temporary_stages(spark):
        training_df = stage(_read_training_rows(spark, data_dir).drop("target"))
        components = clustering.gaussian_mixture(
            training_df, MEASURES, "species", NUM_CLUSTERS
        )
    components.sort(
        key=lambda component: component.mean[MEASURES.index("petal_length_cm")]
    )
    mean_cols_ddl = ", ".join(f"mean_{measure} double" for measure in MEASURES)
    return create_literal_df(
        spark,
        (
            (i, c.weight, *c.mean, c.covariance.ravel().tolist())
            for i, c in enumerate(components)
        ),
        f"component int, weight double, {mean_cols_ddl}, covariance array<double>",
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run principal component analysis (PCA) on the standardized measures."""
    return linear.compute_principal_components(
        _read_training_rows(spark, data_dir), MEASURES
    )


def petal_width_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress petal width on the other measures, the sepal-petal length interaction and species."""
    training_df = add_products(
        _read_training_rows(spark, data_dir), FLOWERS.interactions
    )
    feature_cols = (
        *MEASURES[:3],
        "sepal_length_x_petal_length",
        "is_versicolor",
        "is_virginica",
    )
    return linear.fit_linear_regression(
        one_hot(training_df, "species", FLOWERS.labels), "petal_width_cm", feature_cols
    )


def impute_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute values for readings missing exactly one measure, which cleaning would drop."""
    needs_imputation = has_known_class(FLOWERS) & ~all_present(MEASURES)
    incomplete_df = read_measurements(spark, data_dir).filter(needs_imputation)
    for measure in MEASURES:
        incomplete_df = incomplete_df.filter(
            F.isnull(measure) | all_plausible([measure])
        )
    readings = with_label(deduplicate_readings(incomplete_df), FLOWERS)
    training_df = _read_training_rows(spark, data_dir)
    imputed_df = linear.impute_single_nulls(readings, training_df, MEASURES, "species")
    return imputed_df.select(
        "measurement_id", "species", "column_name", "imputed_value"
    )


def train_species_classifier(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Train and save a species classifier, then score the new samples with the saved model."""
    table = open_namespace(spark, schema).table("species_classifier")
    model = GaussianClassifier.train(
        _read_training_rows(spark, data_dir), MEASURES, "species"
    )
    model.save(spark, table)
    unlabelled_df = (
        read_samples(spark, data_dir).drop("target").filter(all_plausible(MEASURES))
    )
    predictions = GaussianClassifier.load(spark, table).predict(
        unlabelled_df, "predicted_species"
    )
    return predictions.select("sample_id", "predicted_species", "probability")


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose species label disagrees with a high-confidence prediction."""
    model = GaussianClassifier.train(
        _read_training_rows(spark, data_dir), MEASURES, "species"
    )
    labelled_df = with_label(
        filter_valid_rows(read_measurements(spark, data_dir), FLOWERS, all_plausible),
        FLOWERS,
    )
    return (
        model.predict(labelled_df, "suggested_species")
        .filter(
            f"suggested_species != species AND probability >= {SUSPECT_PROBABILITY}"
        )
        .select("measurement_id", "species", "suggested_species", "probability")
        .distinct()
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a Gaussian naive Bayes classifier and return a confusion matrix per fold."""
    indexed_df = assign_record_id(
        stage(_read_training_rows(spark, data_dir)), [*MEASURES, "target"], 0
    )
    folds_df = stage(
        indexed_df.selectExpr(*FLOWERS.key, f"int(record_id % {NUM_FOLDS}) AS fold")
    )
    return (
        cross_predict_naive_bayes(
            folds_df, MEASURES, "species", "fold", "predicted_species"
        )
        .fillna({"predicted_species": "unknown"})
        .groupBy("fold", "species", "predicted_species")
        .agg(F.count("*").alias("record_count"))
    )


def nearest_neighbour_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the species of each unlabelled sample from its nearest labelled neighbour."""
    unlabelled_df = read_samples(spark, data_dir).filter(
        ~has_known_class(FLOWERS) & all_plausible(MEASURES)
    )
    labelled_df = stage(_read_training_rows(spark, data_dir).drop("target"))
    return nearest_neighbours(
        unlabelled_df, labelled_df, MEASURES, "sample_id"
    ).selectExpr(
        "sample_id",
        *(f"neighbour.{c} AS neighbour_{c}" for c in FLOWERS.key),
        "distance",
    )


def tune_species_classifier(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Compare model families, hyperparameters and feature sets; save the ranking and best model.

    The ranking table's property `petalworks.best_model` is the path for `PipelineModel.load`.
    """
    namespace = open_namespace(spark, schema)
    table = namespace.table("species_model_ranking")
    candidates = [
        Candidate(family, feature_set, feature_cols, params)
        for feature_set, feature_cols in FEATURE_SETS.items()
        for family, params in MODEL_SETTINGS
    ]
    with temporary_stages(spark):
        features_df = _build_training_features(spark, data_dir)
        ranking_df, best_model = selection.compare_candidates(
            features_df, candidates, "target"
        )
    properties = {}
    if best_model is not None:
        properties[MODEL_PROPERTY] = new_version_path(spark, table, "_model")
        best_model.save(properties[MODEL_PROPERTY])
        log.info("saved the best species classifier to %s", properties[MODEL_PROPERTY])
    metadata = TableNotes(
        "Species classifiers by validation accuracy.", properties=properties
    )
    overwrite_table(ranking_df, table, metadata)
    return namespace.read("species_model_ranking").orderBy("place")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures, areas, ratios and interactions by random forest feature importance."""
    family, params = MODEL_SETTINGS[-1]
    random_forest = Candidate(family, "engineered", FEATURE_SETS["engineered"], params)
    with temporary_stages(spark):
        return selection.feature_importances(
            _build_training_features(spark, data_dir), random_forest, "target"
        )


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean_flowers(spark, data_dir, all_plausible)


def _build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the label-independent gold features and an evaluation split to the training rows."""
    return (
        stage(_read_training_rows(spark, data_dir).drop("species"))
        .transform(selection.in_small_partitions)
        .transform(add_derived, FLOWERS)
        .filter(all_finite(FLOWERS.ratios))
        .transform(add_totals, FLOWERS.totals)
        .transform(add_interactions, FLOWERS.interactions)
        .transform(selection.with_split, MEASURES)
    )
