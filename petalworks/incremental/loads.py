"""Incremental loads for the bronze, silver, surrogate id and daily summary tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.functions.instants import utc_date
from petalworks.functions.literals import identifier
from petalworks.incremental.merging import MergedTable, merge_by_partition
from petalworks.operators.cleaning import drop_null_rows
from petalworks.operators.layers import INGESTED_AT
from petalworks.operators.lookup import bloom_anti_join
from petalworks.operators.moments import standardize
from petalworks.operators.ordering import assign_record_id
from petalworks.runtime import stage, temporary_stages
from petalworks.sources.catalog import scan_table
from petalworks.sources.publish import append_load
from petalworks.sources.registry import get_stored_table
from petalworks.spec import DatasetSpec


def append_bronze(bronze: DataFrame, table: str, load_no: int) -> None:
    """Append bronze rows tagged with `load_no`, skipping the load if it is already stored."""
    append_load(bronze, table, "load_no", load_no)


def open_silver_table(
    spark: SparkSession, table: str, spec: DatasetSpec
) -> MergedTable:
    """Open the `merge_silver` table of clean rows with occurrence counts and ingestion times."""
    return MergedTable(spark, table, spec.key, _aggregate_ingestion_stats)


def merge_silver(
    bronze: DataFrame,
    table: str,
    spec: DatasetSpec,
    increment: int,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Upsert an increment's clean rows, updating occurrence counts and ingestion times."""
    occurrences_df = drop_null_rows(bronze, spec.key).select(
        *spec.key,
        F.lit(1).alias("times_seen"),
        F.col(INGESTED_AT).alias("first_ingested"),
        F.col(INGESTED_AT).alias("last_ingested"),
    )
    silver = open_silver_table(bronze.sparkSession, table, spec)
    silver.merge(
        _aggregate_ingestion_stats(occurrences_df, spec.key), increment, properties
    )


def read_merged_silver(spark: SparkSession, table: str, spec: DatasetSpec) -> DataFrame:
    """Read the `merge_silver` table, with z-scores matching those of a full rebuild.

    Every increment changes the table's means. Storing z-scores would force each merge to rewrite
    all rows, so they are computed on read.
    """
    return standardize(open_silver_table(spark, table, spec).read(), spec.measures)


def append_with_surrogate_ids(
    rows: DataFrame, table: str, keys: Sequence[str], min_run_no: int = 1
) -> None:
    """Append rows with new keys, assigning surrogate ids in key order after the highest stored id.

    `rows` must have unique, non-null keys. New rows get the next `run_no`, at least `min_run_no`.
    Writes are append-only, so existing ids are stable. A run without new rows appends nothing.
    """
    spark = rows.sparkSession
    max_id = 0
    run_no = min_run_no
    if (existing_table := get_stored_table(spark, table)) is not None:
        stored_df = scan_table(spark, table)
        max_id = stored_df.agg(F.max("record_id")).first()[0] or 0
        run_no = max(min_run_no, *(last + 1 for _, last in existing_table.loads))
        rows = bloom_anti_join(rows, stored_df, keys)
    with temporary_stages(spark):
        new_df = stage(rows)
        if existing_table is None or not new_df.isEmpty():
            append_load(
                assign_record_id(new_df, keys, max_id + 1), table, "run_no", run_no
            )


def merge_daily_summary(
    readings: DataFrame,
    table: str,
    spec: DatasetSpec,
    timestamp_col: str,
    run_no: int,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Merge new readings, including late arrivals, into a summary by UTC date and class.

    Counts and means are merged with the stored aggregates, so earlier readings are not rescanned
    and only the affected daily partitions are rewritten.
    """
    mean_cols = {measure: identifier(f"avg_{measure}") for measure in spec.measures}

    def merge_aggregates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        weighted_means = (
            f"sum(reading_count * {m}) / sum(reading_count) AS {m}"
            for m in mean_cols.values()
        )
        return rows.groupBy(*keys).agg(
            F.expr("sum(reading_count) AS reading_count"),
            *map(F.expr, weighted_means),
            run_no_col,
        )

    run_no_col = F.lit(run_no).alias("written_in_run")
    daily_df = readings.groupBy(utc_date(timestamp_col).alias("day"), spec.label).agg(
        F.expr("count(*) AS reading_count"),
        *(
            F.expr(f"avg({identifier(measure)}) AS {alias}")
            for measure, alias in mean_cols.items()
        ),
        run_no_col,
    )
    merge_by_partition(
        daily_df, table, "day", [spec.label], merge_aggregates, run_no, properties
    )


def _aggregate_ingestion_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("times_seen").alias("times_seen"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
    )
