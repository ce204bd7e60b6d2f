"""Jobs that fit, build and validate features for the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalworks.datasets import FLOWERS
from petalworks.functions.predicates import all_finite
from petalworks.learning.featurizer import Featurizer
from petalworks.operators import moments, ordering, ranking
from petalworks.operators.features import add_derived, with_label
from petalworks.operators.profiling import readiness_report
from petalworks.operators.vectors import standardize_vectors
from petalworks.plans.selections import (
    MEASURES,
    read_clean_flowers,
    read_measurements,
    deduplicate_readings,
    read_samples,
)
from petalworks.runtime import stage
from petalworks.sources.inputs import read_input
from petalworks.sources.namespace import open_namespace


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each measure over the clean rows."""
    return moments.column_moments(read_clean_flowers(spark, data_dir), MEASURES)


def assign_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic sequential IDs to readings by measurement time, starting at 1."""
    readings = deduplicate_readings(read_measurements(spark, data_dir)).select(
        "measurement_id", "measured_at"
    )
    return ordering.assign_record_id(stage(readings), ["measured_at", "measurement_id"])


def group_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent rank of each reading's measures, partitioned by site."""
    raw_df = read_measurements(spark, data_dir).select(
        "measurement_id", "site_id", *MEASURES
    )
    readings = stage(deduplicate_readings(raw_df))
    ranked_df = ranking.group_percent_rank(readings, ["site_id"], FLOWERS.percentiles)
    return ranked_df.drop(*MEASURES)


def featurize_new_samples(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Fit and save statistics on the clean rows, then featurize new samples without refitting."""
    featurizer = Featurizer(open_namespace(spark, schema), FLOWERS)
    featurizer.fit(read_clean_flowers(spark, data_dir, all_finite))
    features_df = featurizer.transform(
        with_label(read_samples(spark, data_dir), FLOWERS)
    )
    return features_df.drop(*MEASURES, FLOWERS.code)


def wide_vector_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each embedding dimension, returning one row per finite element."""
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    z_scores = standardize_vectors(vectors, "embedding")
    return z_scores.select("vec_id", "position", "label", "standardized")


def feature_readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feature of the clean rows for nulls, non-finite values and zero variance."""
    return readiness_report(
        add_derived(read_clean_flowers(spark, data_dir), FLOWERS), FLOWERS.features
    )
