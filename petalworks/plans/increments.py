"""Jobs that load source data into tables incrementally.

When rerun with the same `schema`, each job ingests only the data added since its last run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from petalworks.datasets import FLOWERS
from petalworks.functions.instants import period_conditions
from petalworks.incremental import corrections, loads
from petalworks.incremental.coverage import get_pending_increments
from petalworks.incremental.history import ReadingHistory
from petalworks.incremental.summary import CorrectedSummary
from petalworks.operators.cleaning import clean_rows
from petalworks.operators.layers import INGESTED_AT
from petalworks.plans import merged
from petalworks.plans.selections import (
    MEASURES,
    get_finite_readings,
    read_landed,
    read_measurements,
    deduplicate_readings,
)
from petalworks.sources.inputs import read_input
from petalworks.sources.namespace import open_namespace

THREE_BATCH_CUTOFFS = (
    datetime(2025, 5, 15, tzinfo=UTC),
    datetime(2025, 7, 1, tzinfo=UTC),
)
TWO_BATCH_CUTOFFS = (datetime(2025, 6, 1, tzinfo=UTC),)
CORRECTION_BATCH_CUTOFFS = (datetime(2025, 9, 10, tzinfo=UTC),)
STATISTICS = ("mean", "stddev", "min_value", "max_value")


def merge_silver_increments(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    cuts: Sequence[datetime] = THREE_BATCH_CUTOFFS,
) -> DataFrame:
    """Merge landed data into silver in batches, producing the same result as a full refresh."""
    table = open_namespace(spark, schema).table(merged.SILVER)
    bronze_df = read_landed(spark, data_dir)
    for run_no, batch_df, coverage in get_pending_increments(
        bronze_df, INGESTED_AT, table, cuts
    ):
        loads.merge_silver(batch_df, table, FLOWERS, run_no, coverage)
    return loads.read_merged_silver(spark, table, FLOWERS)


def extend_record_ids(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    cuts: Sequence[datetime] = TWO_BATCH_CUTOFFS,
) -> DataFrame:
    """Assign sequential surrogate IDs to each batch's new clean rows, preserving existing IDs."""
    namespace = open_namespace(spark, schema)
    raw_df = read_measurements(spark, data_dir)
    for run_no, cumulative_filter in enumerate(
        accumulate(period_conditions("received_at", cuts), or_), start=1
    ):
        clean_df = clean_rows(raw_df.filter(cumulative_filter), FLOWERS)
        loads.append_with_surrogate_ids(
            clean_df, namespace.table("iris_record_ids"), [*MEASURES, "target"], run_no
        )
    return namespace.read("iris_record_ids").select("record_id", *FLOWERS.key, "run_no")


def backfill_daily_summary(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    cuts: Sequence[datetime] = TWO_BATCH_CUTOFFS,
) -> DataFrame:
    """Incrementally update the daily species summary, rewriting only the affected days."""
    namespace = open_namespace(spark, schema)
    raw_df = read_measurements(spark, data_dir)
    table = namespace.table("daily_species_summary")
    for run_no, batch_df, coverage in get_pending_increments(
        raw_df, "received_at", table, cuts
    ):
        readings = get_finite_readings(batch_df.filter("measured_at IS NOT NULL"))
        loads.merge_daily_summary(
            readings, table, FLOWERS, "measured_at", run_no, coverage
        )
    summary_df = namespace.read("daily_species_summary")
    return summary_df.select("day", *summary_df.drop("day").columns)


def upsert_corrections(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Load the readings, then merge the corrections into them as updates, inserts and deletes."""
    table = open_namespace(spark, schema).table(merged.READINGS)
    columns = ("measurement_id", "site_id", *MEASURES, "target")
    readings = deduplicate_readings(read_measurements(spark, data_dir)).select(*columns)
    changes = read_input(spark, data_dir, "iris_corrections")
    corrections.merge_versions(
        corrections.readings_to_versions(readings), table, FLOWERS
    )
    corrections.merge_versions(
        corrections.get_latest_changes(changes, FLOWERS), table, FLOWERS
    )
    current_df = corrections.open_version_table(spark, table, FLOWERS).read()
    return current_df.filter("NOT is_deleted").select(*columns, "correction_id")


def propagate_corrections_to_summary(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Write the clean rows and species statistics, then apply the corrections to both."""
    summary = CorrectedSummary(open_namespace(spark, schema), FLOWERS)
    raw_df = read_measurements(spark, data_dir)
    summary.load(raw_df)
    summary.apply(raw_df, read_input(spark, data_dir, "iris_corrections"))
    return summary.read()


def reading_history(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    cuts: Sequence[datetime] = CORRECTION_BATCH_CUTOFFS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of readings; return all versions or a snapshot at `as_of`."""
    table = open_namespace(spark, schema).table(merged.HISTORY)
    history = ReadingHistory(spark, table, FLOWERS)
    history.add_readings(read_measurements(spark, data_dir))
    changes = read_input(spark, data_dir, "iris_corrections")
    for period_filter in period_conditions("received_at", cuts):
        history.add_changes(changes.filter(period_filter))
    return history.versions() if as_of is None else history.as_of(as_of)
