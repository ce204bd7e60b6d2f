"""Analytics jobs that summarize the cleaned readings for reports and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.datasets import FLOWERS
from petalworks.functions.instants import utc_month
from petalworks.functions.predicates import all_finite
from petalworks.operators import correlation, outliers
from petalworks.operators.cleaning import filter_valid_rows
from petalworks.operators.distribution import exact_quantiles, histograms, period_drift
from petalworks.operators.features import (
    add_derived,
    add_products,
    add_totals,
    with_label,
)
from petalworks.operators.moments import (
    COLUMN_NAME,
    merge_moments,
    partial_moments,
    separability,
    with_stddev,
)
from petalworks.operators.ranking import top_n_per_group
from petalworks.operators.vectors import vector_correlations
from petalworks.plans.selections import (
    MEASURES,
    read_clean_flowers,
    get_finite_readings,
    read_measurements,
)
from petalworks.runtime import stage
from petalworks.sources.inputs import read_input

OUTLIER_Z_THRESHOLD = 3.0
BIN_WIDTH_CM = 0.25
TOP_N_FLOWERS = 10
QUARTILES = {"min_value": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max_value": 1.0}


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of measures, areas and ratios, overall and within each species."""
    features_df = add_derived(read_clean_flowers(spark, data_dir), FLOWERS)
    return correlation.class_and_overall_correlations(
        features_df, FLOWERS.features, "species"
    )


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures' Spearman correlations per species, which are robust to unit errors."""
    clean_df = stage(read_clean_flowers(spark, data_dir, all_finite))
    renames = {"pair_count": "record_count", "corr": "rank_corr"}
    return correlation.spearman_correlations(
        clean_df, MEASURES, ["species"]
    ).withColumnsRenamed(renames)


def wide_vector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of positions of a wide feature matrix."""
    return vector_correlations(read_input(spark, data_dir, "embeddings"), "embedding")


def feature_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each feature's variance explained by species."""
    features_df = add_derived(read_clean_flowers(spark, data_dir, all_finite), FLOWERS)
    return separability(features_df, "species", FLOWERS.features)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean values more than three standard deviations from their species' mean."""
    clean_df = read_clean_flowers(spark, data_dir, all_finite).drop("target")
    return outliers.find_class_outliers(clean_df, FLOWERS, OUTLIER_Z_THRESHOLD)


def sigma_clipped_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' means and standard deviations after iterative sigma clipping."""
    clean_df = read_clean_flowers(spark, data_dir, all_finite)
    return outliers.sigma_clipped_moments(clean_df, FLOWERS, OUTLIER_Z_THRESHOLD)


def species_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of each measure per species."""
    clean_df = read_clean_flowers(spark, data_dir, all_finite)
    return exact_quantiles(clean_df, ["species"], MEASURES, QUARTILES)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the clean rows for each species and measure, with 0.25 cm bins."""
    clean_df = read_clean_flowers(spark, data_dir, all_finite)
    return histograms(clean_df, ["species"], MEASURES, BIN_WIDTH_CM)


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift from the full-season baseline to detect stale scaling parameters."""
    readings = get_finite_readings(
        read_measurements(spark, data_dir).filter("measured_at IS NOT NULL")
    )
    monthly = readings.withColumn("month", utc_month("measured_at"))
    return period_drift(monthly, ["species"], "month", MEASURES).selectExpr(
        "month",
        "species",
        "column_name",
        "row_count AS reading_count",
        "period_mean AS month_mean",
        "baseline_mean",
        "baseline_stddev",
        "ks_distance",
    )


def largest_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten readings by total area for each site and species."""
    site_readings = read_measurements(spark, data_dir).filter("site_id IS NOT NULL")
    group_cols = ["site_id", "species"]
    area_col = "total_area_cm2"
    areas_df = (
        with_label(filter_valid_rows(site_readings, FLOWERS, all_finite), FLOWERS)
        .transform(add_products, FLOWERS.products)
        .transform(add_totals, FLOWERS.totals)
        .select(*group_cols, "measurement_id", area_col)
    )
    largest = top_n_per_group(
        areas_df, group_cols, area_col, "measurement_id", TOP_N_FLOWERS
    )
    return largest.select(*group_cols, "place", "measurement_id", area_col)


def region_species_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flower areas by region and species, with subtotals for each and a grand total."""
    readings = add_products(
        get_finite_readings(read_measurements(spark, data_dir)), FLOWERS.products
    )
    site_moments = partial_moments(
        readings, ["site_id", "species"], list(FLOWERS.products)
    )
    regions = read_input(spark, data_dir, "field_sites").select(
        "site_id", "region_name"
    )
    joined = site_moments.join(regions, "site_id", "left").fillna(
        {"region_name": "unknown"}
    )
    group_cols = ["level", "region_name", "species"]
    levels_sql = """stack(4,
        'region_species', region_name, species,
        'region', region_name, NULL,
        'species', NULL, species,
        'total', NULL, NULL)"""
    partials = joined.select(
        F.expr(levels_sql).alias(*group_cols), *site_moments.drop("species").columns
    )
    merged = with_stddev(
        merge_moments(partials, group_cols, F.count_distinct("site_id").alias("sites"))
    )
    aggregates = [F.max("n").alias("reading_count"), F.max("sites").alias("site_count")]
    for area_col in FLOWERS.products:
        for prefix, moment in (("avg", "mean"), ("std", "stddev")):
            area_stat = F.when(F.col(COLUMN_NAME) == area_col, F.col(moment))
            aggregates.append(F.max(area_stat).alias(f"{prefix}_{area_col}"))
    return merged.groupBy(*group_cols).agg(*aggregates)
