"""Approximate jobs that accept a bounded error to greatly reduce shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalworks.datasets import FLOWERS
from petalworks.functions.predicates import all_finite
from petalworks.operators import sketches
from petalworks.operators.layers import INGESTED_AT, SOURCE
from petalworks.plans.selections import (
    MEASURES,
    read_clean_flowers,
    read_landed,
    read_measurements,
    deduplicate_readings,
)
from petalworks.sources.catalog import TableNotes
from petalworks.sources.namespace import open_namespace
from petalworks.sources.publish import overwrite_table

SITE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
MIN_SUPPORT = 0.001


def approx_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clean rows' percent ranks per species, accurate to one percentage point."""
    clean_df = read_clean_flowers(spark, data_dir, all_finite).drop("target")
    return sketches.approx_percent_rank(clean_df, FLOWERS)


def approx_site_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each measure per site to detect miscalibrated instruments."""
    readings = deduplicate_readings(
        read_measurements(spark, data_dir).filter("site_id IS NOT NULL")
    )
    return sketches.approx_quantiles(readings, ["site_id"], MEASURES, SITE_QUANTILES)


def approx_row_funnel(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Write sketches for each load and use them to estimate the row counts after cleaning."""
    namespace = open_namespace(spark, schema)
    load_sketches = sketches.build_funnel_sketches(
        read_landed(spark, data_dir), [SOURCE, INGESTED_AT], FLOWERS.key
    )
    metadata = TableNotes(
        "Per load: its row count, and sketches of its distinct and complete rows."
    )
    overwrite_table(load_sketches, namespace.table("load_sketches"), metadata)
    return sketches.estimate_funnel(
        namespace.read("load_sketches"), SOURCE, level="source"
    )


def approx_frequent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the readings that occur in at least 0.1% of rows, such as form defaults."""
    readings = read_measurements(spark, data_dir).filter(all_finite(MEASURES))
    return sketches.find_frequent_rows(readings, MEASURES, MIN_SUPPORT)
