"""Shared readers and filters for flower readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from petalworks.datasets import FLOWERS
from petalworks.functions.predicates import (
    all_finite,
    all_strictly_between,
    all_present,
)
from petalworks.operators.cleaning import (
    MeasurePredicate,
    clean_rows,
    filter_valid_rows,
)
from petalworks.operators.features import unpack_features, with_label
from petalworks.sources.inputs import read_input

MEASURES = FLOWERS.measures
MAX_PLAUSIBLE_CM = 20.0
MM_PER_CM = 10.0


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw rows from the main source, including duplicates from retries."""
    return read_input(spark, data_dir, "iris_measurements")


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read loads from external collections, which already use the bronze schema."""
    return read_input(spark, data_dir, "iris_landed")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature vectors and unpack their leading elements into measure columns."""
    return unpack_features(
        read_input(spark, data_dir, "iris_vectors"), "features", MEASURES
    )


def deduplicate_readings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by `measurement_id`. Rows sharing an ID are identical, so any can be kept."""
    return raw_df.dropDuplicates(["measurement_id"])


def get_finite_readings(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated readings with finite measures and a known species."""
    return with_label(
        deduplicate_readings(filter_valid_rows(raw_df, FLOWERS, all_finite)), FLOWERS
    )


def read_clean_flowers(
    spark: SparkSession, data_dir: str, predicate: MeasurePredicate = all_present
) -> DataFrame:
    """Return the distinct combinations of measures satisfying `predicate` and a known species."""
    return clean_rows(read_measurements(spark, data_dir), FLOWERS, predicate)


def all_plausible(columns: Sequence[str]) -> Column:
    """Build a flower size range check that rejects missing, zero and millimetre-scale values."""
    return all_strictly_between(columns, 0.0, MAX_PLAUSIBLE_CM)
