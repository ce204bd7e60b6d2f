"""Jobs that run a single pipeline transformation in isolation to inspect its output."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from petalworks.datasets import FLOWERS
from petalworks.operators import cleaning, features, layers, moments, ordering
from petalworks.plans.selections import (
    MEASURES,
    read_clean_flowers,
    read_landed,
    read_measurements,
    read_samples,
)


def unpack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the first four elements of each feature vector into measure columns."""
    return read_samples(spark, data_dir).select("sample_id", *MEASURES, "target")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row's class code to its species name."""
    codes_df = read_measurements(spark, data_dir).select("measurement_id", "target")
    return features.decode_labels(codes_df, "target", FLOWERS.classes, "species")


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ingestion timestamp, source name and source version to each raw row."""
    lineage = {
        layers.INGESTED_AT: datetime.now(UTC),
        layers.SOURCE: "iris_measurements",
        layers.SOURCE_VERSION: layers.DEFAULT_SOURCE_VERSION,
    }
    df = read_measurements(spark, data_dir).select(
        "measurement_id", *MEASURES, "target"
    )
    return features.stamp_lineage(df, lineage)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop landed rows with a null measure or species."""
    return cleaning.drop_null_rows(read_landed(spark, data_dir), FLOWERS.key)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a z-score for each measure to the clean rows."""
    return moments.standardize(read_clean_flowers(spark, data_dir), MEASURES)


def add_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sepal and petal areas to the landed rows."""
    return features.add_products(
        _read_landed_measures(spark, data_dir), FLOWERS.products
    )


def add_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sepal-to-petal ratios to the landed rows."""
    return features.add_ratios(_read_landed_measures(spark, data_dir), FLOWERS.ratios)


def add_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rounded sepal-petal interaction terms for length and width to the landed rows."""
    return features.add_interactions(
        _read_landed_measures(spark, data_dir), FLOWERS.interactions
    )


def add_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sepal and petal areas and their rounded sum to the landed rows."""
    return features.add_totals(add_products(spark, data_dir), FLOWERS.totals)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the known species in the landed rows."""
    return features.one_hot(
        _read_landed_measures(spark, data_dir), "species", FLOWERS.labels
    )


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the uncleaned landed rows by source and raw species name."""
    df = features.add_derived(read_landed(spark, data_dir), FLOWERS)
    return moments.group_summary(
        df, [layers.SOURCE, "species"], MEASURES, FLOWERS.derived
    )


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the clean rows by class code, then by their measures."""
    return ordering.order_rows(
        read_clean_flowers(spark, data_dir), ["target", *MEASURES]
    )


def _read_landed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir).select(*FLOWERS.key)
