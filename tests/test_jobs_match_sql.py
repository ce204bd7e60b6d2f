"""Test that every job with a SQL equivalent matches DuckDB's result on the same input tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from petalworks.operators.layers import CLEANED_AT, INGESTED_AT, PUBLISHED_AT
from petalworks.plans import (
    analytics,
    analytics_sql,
    estimates,
    estimates_sql,
    features,
    features_sql,
    increments,
    increments_sql,
    layers,
    layers_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    layers.refresh_layers: layers_sql.LAYER_SIZES,
    layers.layer_reconciliation: layers_sql.LAYER_RECONCILIATION,
    layers.build_bronze: layers_sql.BRONZE_ROWS,
    layers.build_bronze_from_vectors: layers_sql.BRONZE_ROWS_OF_VECTORS,
    layers.build_bronze_from_csv: layers_sql.BRONZE_ROWS_OF_CSV,
    layers.build_bronze_from_json: layers_sql.BRONZE_ROWS_OF_JSON,
    layers.build_bronze_from_sheets: layers_sql.BRONZE_ROWS_OF_SHEETS,
    layers.build_silver: layers_sql.SILVER_ROWS,
    layers.build_gold_summary: layers_sql.SPECIES_SUMMARY,
    layers.build_gold_features: layers_sql.FLOWER_FEATURES,
    layers.lineitem_gold_summary: layers_sql.RETURN_FLAG_SUMMARY,
    layers.lineitem_gold_features: layers_sql.LINE_ITEM_FEATURES,
    layers.consolidate_sources: layers_sql.CLEAN_ROWS_OF_ALL_SOURCES,
    upkeep.run_layer_tasks: upkeep_sql.SIZES_AFTER_EACH_TASK,
    tables.ingest_source: tables_sql.RAW_ROWS,
    tables.scan_table: tables_sql.LANDED_ROWS,
    tables.table_report: tables_sql.COLUMN_LISTING,
    steps.unpack_features: steps_sql.NAMED_MEASURES,
    steps.decode_labels: steps_sql.DECODED_SPECIES,
    steps.stamp_lineage: steps_sql.ROWS_WITH_LINEAGE,
    steps.drop_null_rows: steps_sql.COMPLETE_ROWS,
    steps.standardize: steps_sql.Z_SCORES,
    steps.add_products: steps_sql.LANDED_AREAS,
    steps.add_ratios: steps_sql.LANDED_RATIOS,
    steps.add_interactions: steps_sql.LANDED_INTERACTIONS,
    steps.add_totals: steps_sql.LANDED_TOTAL_AREAS,
    steps.one_hot: steps_sql.LANDED_INDICATORS,
    steps.group_summary: steps_sql.SOURCE_SUMMARY,
    steps.order_rows: steps_sql.SORTED_CLEAN_ROWS,
    quality.null_profile: quality_sql.NULL_COUNTS,
    quality.row_funnel: quality_sql.STAGE_COUNTS,
    quality.deduplicate: quality_sql.DEDUPLICATED_READINGS,
    quality.quality_score: quality_sql.READING_SCORES,
    quality.conform_schema: quality_sql.TYPED_ENTRIES,
    quality.infer_column_types: quality_sql.SHEET_COLUMN_TYPES,
    quality.quarantine_rejected_rows: quality_sql.REJECTED_ROWS,
    quality.batch_quality_gate: quality_sql.BATCH_QUALITY_RESULTS,
    quality.repair_unit_slips: quality_sql.READINGS_IN_MILLIMETRES,
    quality.schema_drift_report: quality_sql.JSON_SCHEMA_DRIFT,
    quality.duplicate_groups: quality_sql.DUPLICATE_GROUPS,
    quality.label_code_audit: quality_sql.LABEL_CODE_AUDIT,
    quality.load_diff: quality_sql.LOAD_CHANGES,
    features.column_moments: features_sql.MEASURE_MOMENTS,
    features.assign_record_id: features_sql.READING_ROW_NUMBERS,
    features.group_percent_rank: features_sql.SITE_PERCENT_RANKS,
    features.featurize_new_samples: features_sql.SAMPLE_FEATURES,
    features.wide_vector_standardize: features_sql.ELEMENT_Z_SCORES,
    features.feature_readiness_report: features_sql.FEATURE_READINESS,
    analytics.feature_correlations: analytics_sql.FEATURE_CORRELATIONS,
    analytics.rank_correlations: analytics_sql.RANK_CORRELATIONS,
    analytics.wide_vector_correlations: analytics_sql.POSITION_CORRELATIONS,
    analytics.feature_separability: analytics_sql.EXPLAINED_VARIANCE,
    analytics.zscore_outliers: analytics_sql.OUTLIER_VALUES,
    analytics.sigma_clipped_moments: analytics_sql.CLIPPED_MOMENTS,
    analytics.species_quartiles: analytics_sql.QUARTILES,
    analytics.measure_histograms: analytics_sql.HISTOGRAM_BINS,
    analytics.measure_drift: analytics_sql.MONTHLY_DRIFT,
    analytics.largest_flowers: analytics_sql.LARGEST_PER_SITE,
    analytics.region_species_rollup: analytics_sql.AREAS_BY_REGION,
    estimates.approx_frequent_readings: estimates_sql.FREQUENT_READINGS,
    increments.merge_silver_increments: increments_sql.MERGED_SILVER_ROWS,
    increments.extend_record_ids: increments_sql.STABLE_RECORD_IDS,
    increments.backfill_daily_summary: increments_sql.DAILY_SUMMARY,
    increments.upsert_corrections: increments_sql.CORRECTED_READINGS,
    increments.propagate_corrections_to_summary: increments_sql.CORRECTED_STATISTICS,
    increments.reading_history: increments_sql.READING_VERSIONS,
    streams.stream_bronze_ingest: streams_sql.STREAMED_BRONZE_ROWS,
    streams.stream_silver_clean: streams_sql.STREAMED_CLEAN_ROWS,
    streams.stream_species_summary: streams_sql.SPECIES_STATISTICS,
    streams.stream_null_profile: streams_sql.HOURLY_PROFILE,
    streams.stream_outlier_alerts: streams_sql.OUTLIER_ALERTS,
    streams.stream_corrections_upsert: streams_sql.LATEST_CORRECTIONS,
    models.cross_validate_classifier: models_sql.CONFUSION_MATRIX,
}

RUN_TIME_COLUMNS = {
    layers.build_bronze: INGESTED_AT,
    layers.build_bronze_from_vectors: INGESTED_AT,
    layers.build_bronze_from_csv: INGESTED_AT,
    layers.build_bronze_from_json: INGESTED_AT,
    layers.build_bronze_from_sheets: INGESTED_AT,
    layers.build_silver: CLEANED_AT,
    layers.build_gold_summary: PUBLISHED_AT,
    layers.build_gold_features: PUBLISHED_AT,
    steps.stamp_lineage: INGESTED_AT,
    streams.stream_bronze_ingest: INGESTED_AT,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run concurrently because each mostly waits on Spark."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (job, data): pool.submit(
                run_job, job, request.getfixturevalue(f"{data}_dir")
            )
            for job, data in map(itemgetter("job", "data"), cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["typical", "awkward", "empty"])
@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(results, request, job, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    result = results[job, data].result()
    assert_matches_sql(result, data_dir, EXPECTED_SQL[job], RUN_TIME_COLUMNS.get(job))
