"""Transformations that build the bronze, silver and gold layers of a dataset."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks.functions.aggregates import mean_sql, stddev_sql
from petalworks.functions.literals import identifier
from petalworks.functions.predicates import all_finite, all_present
from petalworks.operators.cleaning import deduplicate
from petalworks.operators.conform import conform_schema
from petalworks.operators.features import (
    add_derived,
    add_interactions,
    add_totals,
    one_hot,
    stamp_lineage,
    with_label,
)
from petalworks.operators.moments import ScalingStats, group_summary, standardize
from petalworks.operators.ordering import BucketOffsets
from petalworks.operators.quality import QUALITY_SCORE
from petalworks.operators.ranking import (
    GroupSizes,
    group_percent_rank,
    percent_rank_lookup,
)
from petalworks.runtime import default_settings, run_in_parallel, stage
from petalworks.spec import DatasetSpec

log = logging.getLogger(__name__)

# Lineage column names and version values for the published tables.
INGESTED_AT = "_ingestion_timestamp"
SOURCE = "_source"
SOURCE_VERSION = "_source_version"
CLEANED_AT = "_silver_processed_timestamp"
CLEANING_VERSION = "_transformation_version"
PUBLISHED_AT = "_gold_processed_timestamp"
SUMMARY_VERSION = "_aggregation_version"
FEATURES_VERSION = "_feature_engineering_version"
ML_READY = "_is_ml_ready"
ORIGIN = "origin"
DEFAULT_SOURCE_VERSION = "1.0"
LOGIC_VERSION = "1.0.0"

# A record takes a few bytes on disk but on the order of a hundred during deduplication. A split
# of Spark's default size would not fit in task memory, and every row would spill to disk.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}


def build_bronze_layer(
    source: DataFrame,
    spec: DatasetSpec,
    run_time: datetime | Column,
    source_name: str | Column,
    source_version: str = DEFAULT_SOURCE_VERSION,
    ids: Sequence[str] = (),
) -> DataFrame:
    """Return all source rows with class label and lineage columns, with any `ids` columns first."""
    lineage = {
        INGESTED_AT: run_time,
        SOURCE: source_name,
        SOURCE_VERSION: source_version,
    }
    return stamp_lineage(
        with_label(source.select(*ids, *spec.measures, spec.code), spec), lineage
    )


@dataclass(frozen=True)
class CleaningReport:
    """Row and null counts from cleaning bronze, and the statistics used for standardization."""

    loaded: int
    deduplicated: int
    complete: int
    null_counts: dict[str, int]
    scales: dict[str, ScalingStats]

    def log(self) -> None:
        log.info("nulls before cleaning: %s", self.null_counts)
        row_counts = (self.loaded, self.deduplicated, self.complete)
        log.info("rows: %d loaded, %d deduplicated, %d complete", *row_counts)
        for measure, stats in self.scales.items():
            log.info("%s has mean %s and deviation %s", measure, *stats)


def silver_schema(spec: DatasetSpec) -> StructType:
    """Return the schema of the silver table."""
    columns = dict.fromkeys(
        [*spec.measures, *spec.standardized, *spec.derived], "double"
    ) | {
        spec.code: "int",
        spec.label: "string",
        INGESTED_AT: "timestamp",
        CLEANED_AT: "timestamp",
        QUALITY_SCORE: "double",
        CLEANING_VERSION: "string",
        SOURCE: "string",
    }
    return StructType.fromDDL(
        ", ".join(f"{identifier(c)} {dtype}" for c, dtype in columns.items())
    )


def build_silver_layer(
    bronze: DataFrame, spec: DatasetSpec, run_time: datetime, one_load: bool = False
) -> tuple[DataFrame, CleaningReport]:
    """Return deduplicated, complete rows with z-scores, products and ratios, and a cleaning report.

    The earliest ingested duplicate supplies the class code and lineage. Bronze is scanned and
    shuffled once, and the result is reused for the rows and the report. Set `one_load` when all
    rows share the same lineage to deduplicate by hash aggregation instead of sorting.
    """
    if one_load:
        grouped = bronze.groupBy(*spec.key, INGESTED_AT, SOURCE)
        deduped_df = grouped.agg(
            F.min(spec.code).alias(spec.code), F.count("*").alias("copies")
        )
    else:
        extra_cols = [INGESTED_AT, SOURCE, spec.code]
        deduped_df = deduplicate(
            bronze.select(*spec.key, *extra_cols), spec.key, extra_cols, "copies"
        )
    return _finalize_silver(
        deduped_df, all_present(spec.key), silver_schema(spec), spec, run_time
    )


def build_consolidated_silver_layer(
    bronze: DataFrame, spec: DatasetSpec, run_time: datetime
) -> tuple[DataFrame, CleaningReport]:
    """Like `build_silver_layer`, but for multiple origins, adding `times_seen` and `origins`.

    Labels are derived from the class code because sources spell class names differently.
    Measures must be finite.
    """
    # Rows compress much better when sorted by their measures than by a hash prefix.
    deduped_df = (
        with_label(bronze, spec)
        .groupBy(*spec.key)
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(INGESTED_AT, SOURCE, spec.code)).alias("_first"),
            F.array_join(F.sort_array(F.collect_set(ORIGIN)), ",").alias("origins"),
        )
        .select(
            *spec.key,
            "_first.*",
            "copies",
            F.col("copies").alias("times_seen"),
            "origins",
        )
    )
    is_valid = all_finite(spec.measures) & F.isnotnull(spec.label)
    schema = silver_schema(spec).add("times_seen", "long").add("origins", "string")
    return _finalize_silver(deduped_df, is_valid, schema, spec, run_time)


def _finalize_silver(
    deduped_df: DataFrame,
    is_valid: Column,
    columns: StructType,
    spec: DatasetSpec,
    run_time: datetime,
) -> tuple[DataFrame, CleaningReport]:
    with default_settings(deduped_df.sparkSession, _SMALL_SPLITS_CONF):
        deduped_df = stage(deduped_df)
    report = _build_cleaning_report(deduped_df, is_valid, spec)
    # The quality score is 1.0 because every output row has passed all checks.
    lineage = {
        CLEANED_AT: run_time,
        QUALITY_SCORE: 1.0,
        CLEANING_VERSION: LOGIC_VERSION,
    }
    silver = (
        deduped_df.filter(is_valid)
        .transform(standardize, spec.measures, report.scales)
        .transform(add_derived, spec)
        .transform(stamp_lineage, lineage)
    )
    return conform_schema(silver, columns), report


def _build_cleaning_report(
    deduped_df: DataFrame, is_valid: Column, spec: DatasetSpec
) -> CleaningReport:
    valid_measures = {
        f"_kept_{m}": F.expr(f"IF(_complete, {identifier(m)}, NULL)")
        for m in spec.measures
    }
    null_exprs = (
        f"coalesce(sum(IF({identifier(c)} IS NULL, copies, 0)), 0)" for c in spec.key
    )
    stat_exprs = (
        f"array({mean_sql(column)}, {stddev_sql(column)})" for column in valid_measures
    )
    *row_counts, null_counts, moments = (
        deduped_df.withColumn("_complete", is_valid)
        .withColumns(valid_measures)
        .selectExpr(
            "coalesce(sum(copies), 0)",
            "count(*)",
            "count_if(_complete)",
            f"array({', '.join(null_exprs)}) AS nulls",
            f"array({', '.join(stat_exprs)}) AS scales",
        )
        .first()
    )
    return CleaningReport(
        *row_counts,
        null_counts=dict(zip(spec.key, null_counts, strict=True)),
        scales={
            m: ScalingStats(*pair)
            for m, pair in zip(spec.measures, moments, strict=True)
        },
    )


def summarize_classes(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Compute the row count, measure statistics, and product and ratio means for each class."""
    return group_summary(rows, [spec.label, spec.code], spec.measures, spec.derived)


def build_summary_layer(
    silver: DataFrame, spec: DatasetSpec, run_time: datetime
) -> DataFrame:
    """Build the gold table of per-class statistics."""
    lineage = {PUBLISHED_AT: run_time, SUMMARY_VERSION: LOGIC_VERSION}
    return stamp_lineage(summarize_classes(silver, spec), lineage)


def build_ml_features(
    silver: DataFrame,
    spec: DatasetSpec,
    scales: Mapping[str, ScalingStats] | None = None,
) -> DataFrame:
    """Add record IDs, per-class percent ranks, one-hot labels and derived features to silver rows.

    IDs are ordered by the measures and class label, so they are deterministic for the same rows.
    Columns that can be derived from the measures are excluded from the shuffle: products, ratios,
    lookup-based ranks, and z-scores if the `scales` used to standardize silver are provided.
    """
    df = silver.select(
        spec.label, spec.code, *spec.measures, *spec.standardized, *spec.derived
    )
    sizes = GroupSizes.measure(df, [spec.label], spec.measures)
    lookup_ranks = (
        sizes.tied(silver.sparkSession, spec.percentiles) if sizes.all_large else {}
    )
    sort_ranks = {
        measure: rank
        for measure, rank in spec.percentiles.items()
        if measure not in lookup_ranks
    }
    pruned_df = _drop_computed_columns(df, spec, scales)
    ranked_df, add_lookup_ranks, offsets = run_in_parallel(
        silver.sparkSession,
        lambda: group_percent_rank(pruned_df, [spec.label], sort_ranks, sizes=sizes),
        lambda: percent_rank_lookup(df, [spec.label], lookup_ranks),
        lambda: BucketOffsets.plan(df, spec.key, sizes.rows),
    )
    features_df = (
        offsets.apply(ranked_df)
        .transform(add_lookup_ranks)
        .transform(_restore_computed_columns, spec, scales)
        .transform(add_totals, spec.totals)
        .transform(add_interactions, spec.interactions)
        .transform(one_hot, spec.label, spec.labels)
    )
    id_cols = ("record_id", spec.label, spec.code)
    derived_cols = (*spec.products, *spec.totals, *spec.ratios, *spec.interactions)
    class_cols = (*spec.percentiles.values(), *spec.indicators)
    return features_df.select(
        *id_cols, *spec.measures, *spec.standardized, *derived_cols, *class_cols
    )


def _drop_computed_columns(
    rows: DataFrame, spec: DatasetSpec, scales: Mapping[str, ScalingStats] | None
) -> DataFrame:
    """Drop recomputable columns, saving them in `_stored` where recomputed values would differ."""
    columns = _computed_column_names(spec, scales)
    values = F.struct(*columns)
    recomputed_df = _add_computed_columns(
        rows.withColumn("_stored", values), spec, scales
    )
    overrides = F.when(~F.col("_stored").eqNullSafe(values), F.col("_stored"))
    return recomputed_df.withColumn("_stored", overrides).drop(*columns)


def _restore_computed_columns(
    rows: DataFrame, spec: DatasetSpec, scales: Mapping[str, ScalingStats] | None
) -> DataFrame:
    """Restore the columns removed by `_drop_computed_columns`."""
    restored_cols = {
        column: F.when(F.isnull("_stored"), F.col(column)).otherwise(
            F.col("_stored")[column]
        )
        for column in _computed_column_names(spec, scales)
    }
    return (
        _add_computed_columns(rows, spec, scales)
        .withColumns(restored_cols)
        .drop("_stored")
    )


def _computed_column_names(
    spec: DatasetSpec, scales: Mapping[str, ScalingStats] | None
) -> tuple[str, ...]:
    return (*spec.standardized, *spec.derived) if scales else spec.derived


def _add_computed_columns(
    rows: DataFrame, spec: DatasetSpec, scales: Mapping[str, ScalingStats] | None
) -> DataFrame:
    return add_derived(
        standardize(rows, spec.measures, scales) if scales else rows, spec
    )


def build_features_layer(
    silver: DataFrame,
    spec: DatasetSpec,
    run_time: datetime,
    scales: Mapping[str, ScalingStats] | None = None,
) -> DataFrame:
    """Build the gold table of ML features."""
    lineage = {PUBLISHED_AT: run_time, FEATURES_VERSION: LOGIC_VERSION, ML_READY: True}
    return stamp_lineage(build_ml_features(silver, spec, scales), lineage)
