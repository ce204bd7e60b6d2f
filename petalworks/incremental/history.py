"""SCD Type 2 history of readings, with support for late-arriving corrections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalworks.functions.instants import timestamp_literal
from petalworks.incremental.corrections import (
    READING_ID,
    changes_to_versions,
    newest,
    readings_to_versions,
)
from petalworks.incremental.merging import INCREMENT, MergedTable
from petalworks.operators.lookup import join_on, split_by_bloom_filter
from petalworks.runtime import stage, temporary_stages
from petalworks.spec import DatasetSpec

_HISTORY_KEYS = (READING_ID, "corrected_at")


@dataclass(frozen=True)
class ReadingHistory:
    """A history table with a version number and validity interval per reading and change time.

    Deletes are stored too, since a late change may fall before or after one. Each increment writes
    only new entries and those whose `version_no` or `valid_to` changed, with a higher `revision`.
    """

    spark: SparkSession
    table: str
    spec: DatasetSpec

    def add_readings(self, readings: DataFrame) -> None:
        """Ingest original readings, deduplicated by id. They are ordered before all changes."""
        values_df = readings.select(READING_ID, *self.spec.measures, self.spec.code)
        originals_df = readings_to_versions(values_df.dropDuplicates([READING_ID]))
        if self._entries.ledger.exists:
            self._add(originals_df)
        else:
            initial_exprs = (
                "1 AS version_no",
                "CAST(NULL AS timestamp) AS valid_to",
                "1 AS revision",
            )
            self._entries.merge_next(originals_df.selectExpr("*", *initial_exprs))

    def add_changes(self, changes: DataFrame) -> None:
        """Ingest upserts and deletes, breaking timestamp ties by the highest `correction_id`."""
        self._add(changes_to_versions(changes, self.spec))

    def versions(self) -> DataFrame:
        """Return one row per original or upsert, valid until the reading's next change."""
        entries_df = self._entries.read().filter("NOT is_deleted")
        return entries_df.select(
            READING_ID,
            "version_no",
            "correction_id",
            F.col("corrected_at").alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
            *self.spec.measures,
            self.spec.code,
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each reading valid at `timestamp`; `valid_from` is inclusive."""
        has_started = F.isnull("valid_from") | (
            F.col("valid_from") <= timestamp_literal(timestamp)
        )
        not_expired = F.isnull("valid_to") | (
            F.col("valid_to") > timestamp_literal(timestamp)
        )
        return self.versions().filter(has_started & not_expired)

    def fold(self) -> None:
        """Compact the table, keeping only the latest revision of each entry."""
        self._entries.fold()

    @property
    def _entries(self) -> MergedTable:
        return MergedTable(self.spark, self.table, _HISTORY_KEYS, _get_latest_revisions)

    def _add(self, versions: DataFrame) -> None:
        increment_log = self._entries.ledger
        with temporary_stages(self.spark):
            if increment_log.exists:
                stored_df = self._entries.increments().drop(INCREMENT)
                candidates_df, _ = split_by_bloom_filter(
                    stored_df, versions, [READING_ID]
                )
                existing_df = stage(
                    _get_latest_revisions(candidates_df, _HISTORY_KEYS).drop("revision")
                )
                versions = versions.unionByName(existing_df.select(*versions.columns))
            changed_df = _add_version_columns(
                stage(newest(versions, _HISTORY_KEYS, self.spec))
            )
            if increment_log.exists:
                changed_df = changed_df.subtract(
                    existing_df.select(*changed_df.columns)
                )
            self._entries.merge_next(
                changed_df.withColumn("revision", F.lit(increment_log.last + 1))
            )


def _get_latest_revisions(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = entries.drop(*keys).columns
    latest_df = entries.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "revision").alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")


def _add_version_columns(entries: DataFrame) -> DataFrame:
    """Add `version_no` and `valid_to`. `entries` must hold the full history of each reading in it.

    Changes may be heavily skewed toward one reading, so the row-level window is partitioned by
    reading and hour. Only hourly aggregates are sorted across a reading's full history.
    """
    bucketed_df = entries.withColumn(
        "_hour", F.floor(F.unix_seconds("corrected_at") / 3600)
    )
    version_count = F.count_if(~F.col("is_deleted"))
    reading_window = Window.partitionBy(READING_ID).orderBy("_hour")
    offsets_df = (
        bucketed_df.groupBy(READING_ID, "_hour")
        .agg(version_count.alias("_versions"), F.min("corrected_at").alias("_first"))
        .select(
            READING_ID,
            "_hour",
            (F.sum("_versions").over(reading_window) - F.col("_versions")).alias(
                "_before"
            ),
            F.lead("_first").over(reading_window).alias("_next"),
        )
    )
    hour_window = Window.partitionBy(READING_ID, "_hour").orderBy("corrected_at")
    return join_on(bucketed_df, offsets_df, [READING_ID, "_hour"], "inner").select(
        *entries.columns,
        (F.col("_before") + version_count.over(hour_window))
        .cast("int")
        .alias("version_no"),
        F.coalesce(F.lead("corrected_at").over(hour_window), "_next").alias("valid_to"),
    )
