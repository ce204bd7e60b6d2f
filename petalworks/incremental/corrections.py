"""Apply upserts and deletes that may be duplicated or arrive out of order.

A reading's state is its latest version by `corrected_at`, then `correction_id`. Both are null for
the original, so it sorts first. Deletes are retained as tombstones, so an older, late-arriving
upsert cannot restore the reading. Selecting the latest version is idempotent and order-independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.functions.literals import identifier
from petalworks.incremental.merging import MergedTable
from petalworks.operators.lookup import bloom_anti_join
from petalworks.spec import DatasetSpec

READING_ID = "measurement_id"


def readings_to_versions(readings: DataFrame) -> DataFrame:
    """Convert readings to initial versions, which any correction supersedes."""
    return readings.selectExpr(
        "*",
        "CAST(NULL AS timestamp) AS corrected_at",
        "CAST(NULL AS bigint) AS correction_id",
        "false AS is_deleted",
    )


def changes_to_versions(changes: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Convert upserts and deletes to versions, ignoring other change types."""
    value_cols = (identifier(column) for column in (*spec.measures, spec.code))
    return changes.filter("change_type IN ('upsert', 'delete')").selectExpr(
        READING_ID,
        "corrected_at",
        "correction_id",
        "change_type = 'delete' AS is_deleted",
        *(
            f"IF(change_type = 'upsert', {column}, NULL) AS {column}"
            for column in value_cols
        ),
    )


def get_latest_changes(changes: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the latest upsert or delete for each reading, as a version."""
    return newest(changes_to_versions(changes, spec), [READING_ID], spec)


def versioned_columns(spec: DatasetSpec) -> tuple[str, ...]:
    """Return the versioned column names, with the ordering columns first."""
    return ("corrected_at", "correction_id", "is_deleted", *spec.measures, spec.code)


def newest(versions: DataFrame, keys: Sequence[str], spec: DatasetSpec) -> DataFrame:
    """Return the latest version per key, preserving unversioned columns (e.g. site) via `max`."""
    versioned_cols = [
        column for column in versioned_columns(spec) if column not in keys
    ]
    static_cols = [
        column for column in versions.columns if column not in (*keys, *versioned_cols)
    ]
    latest_df = versions.groupBy(*keys).agg(
        F.max(F.struct(*versioned_cols)).alias("_newest"),
        *(F.max(c).alias(c) for c in static_cols),
    )
    return latest_df.select(*keys, *static_cols, "_newest.*")


def open_version_table(
    spark: SparkSession, table: str, spec: DatasetSpec
) -> MergedTable:
    """Open a merge-on-read table that returns the latest version of each reading."""
    return MergedTable(spark, table, [READING_ID], partial(newest, spec=spec))


def merge_versions(versions: DataFrame, table: str, spec: DatasetSpec) -> None:
    """Merge one version per reading into a version table, skipping versions already stored."""
    target = open_version_table(versions.sparkSession, table, spec)
    if target.ledger.exists:
        versions = bloom_anti_join(
            versions, target.increments(), [READING_ID, "correction_id"]
        )
    target.merge_next(versions)
