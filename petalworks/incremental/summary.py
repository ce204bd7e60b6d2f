"""Incrementally maintain clean rows and class statistics from new readings and corrections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from petalworks.functions.predicates import all_finite
from petalworks.incremental.corrections import (
    READING_ID,
    get_latest_changes,
    merge_versions,
    readings_to_versions,
    open_version_table,
    versioned_columns,
)
from petalworks.incremental.coverage import Watermark, get_pending_increments
from petalworks.incremental.merging import INCREMENT, MergedTable
from petalworks.operators.cleaning import filter_valid_rows
from petalworks.operators.features import with_label
from petalworks.operators.lookup import join_on, split_by_bloom_filter
from petalworks.operators.moments import COLUMN_NAME
from petalworks.sources.namespace import Namespace
from petalworks.sources.publish import overwrite_table
from petalworks.spec import DatasetSpec

_APPLIED_THROUGH_PROPERTY = "petalworks.corrections_applied_through"
_COUNT_COLUMNS = ("n", "added", "removed")


@dataclass(frozen=True)
class CorrectedSummary:
    """A chain of materialized tables, each updated incrementally from its upstream table.

    1. `applied_table` stores the corrections.
    2. `rows_table` stores each clean row's `support`: the number of source rows and corrections
       that currently have its values. A correction decrements the support of the old row and
       increments that of the new row.
    3. `counts_table` stores clean row counts per class, measure and value. Unlike a minimum, a
       count can be retracted exactly.
    4. `statistics_table` stores the statistics computed from those counts.

    Every table records its progress, so the next run completes an interrupted one.
    `source_df` is always the full source, in which rows with the same reading ID are duplicates.
    """

    namespace: Namespace
    spec: DatasetSpec
    arrival: str = "received_at"
    applied_table: str = "applied_corrections"
    rows_table: str = "clean_rows"
    counts_table: str = "clean_value_counts"
    statistics_table: str = "class_statistics"

    def load(self, source_df: DataFrame) -> None:
        """Ingest the readings that have arrived since the last load."""
        self._follow_corrections(source_df)
        for increment, batch_df, coverage in get_pending_increments(
            source_df, self.arrival, self._rows.name
        ):
            self._rows.merge(self._support_from(batch_df), increment, coverage)
        self._follow_rows()

    def apply(self, source_df: DataFrame, changes_df: DataFrame) -> None:
        """Apply any unprocessed changes. Call this after a `load` of the same source."""
        merge_versions(
            get_latest_changes(changes_df, self.spec), self._applied.name, self.spec
        )
        self._follow_corrections(source_df)
        self._follow_rows()

    def read(self) -> DataFrame:
        """Return clean row statistics and added/removed row counts per class and measure."""
        return self.namespace.read(self.statistics_table)

    def fold(self) -> None:
        """Compact each table whose increments have all been processed downstream."""
        rows_ledger = self._rows.ledger
        if (
            int(rows_ledger.properties.get(_APPLIED_THROUGH_PROPERTY, 0))
            == self._applied.ledger.last
        ):
            self._applied.fold()
        if self._counts.ledger.last == rows_ledger.last:
            self._rows.fold()
        self._counts.fold()

    @property
    def _applied(self) -> MergedTable:
        table_name = self.namespace.table(self.applied_table)
        return open_version_table(self.namespace.spark, table_name, self.spec)

    @property
    def _rows(self) -> MergedTable:
        table_name = self.namespace.table(self.rows_table)
        keys = [*self.spec.measures, self.spec.code]
        return MergedTable(self.namespace.spark, table_name, keys, _aggregate_support)

    @property
    def _counts(self) -> MergedTable:
        table_name = self.namespace.table(self.counts_table)
        keys = [self.spec.label, COLUMN_NAME, "value"]
        return MergedTable(self.namespace.spark, table_name, keys, _aggregate_counts)

    def _by_clean_row(self, rows: DataFrame) -> GroupedData:
        return filter_valid_rows(rows, self.spec, all_finite).groupBy(*self._rows.keys)

    def _originals(self, readings_df: DataFrame) -> DataFrame:
        """Deduplicate by reading ID, keeping each reading's row count as `support`."""
        value_exprs = (F.any_value(c).alias(c) for c in self._rows.keys)
        return readings_df.groupBy(READING_ID).agg(
            *value_exprs, F.count("*").alias("support")
        )

    def _support_from(self, readings_df: DataFrame) -> DataFrame:
        """Compute the support new readings add per clean row. Already corrected ones add none."""
        df = readings_df.select(READING_ID, *self._rows.keys, F.lit(1).alias("support"))
        if self._applied.ledger.exists:
            corrected_ids_df = self._applied.increments().select(READING_ID).distinct()
            maybe_corrected_df, uncorrected_df = split_by_bloom_filter(
                df, corrected_ids_df, [READING_ID]
            )
            flags_df = corrected_ids_df.withColumn("corrected", F.lit(True))
            joined_df = join_on(
                self._originals(maybe_corrected_df), flags_df, [READING_ID]
            )
            joined_df = joined_df.withColumn(
                "support", F.expr("IF(corrected, 0, support)")
            )
            df = uncorrected_df.unionByName(joined_df.drop("corrected"))
        support_df = self._by_clean_row(df).agg(F.sum("support").alias("support"))
        return support_df.withColumn("in_original", F.lit(True))

    def _follow_corrections(self, source_df: DataFrame) -> None:
        rows_ledger = self._rows.ledger
        last_applied = self._applied.ledger.last
        last_processed = int(rows_ledger.properties.get(_APPLIED_THROUGH_PROPERTY, 0))
        if last_processed < last_applied:
            loaded_df = source_df.filter(
                Watermark.of(rows_ledger).includes(self.arrival)
            )
            deltas_df = self._support_differences(loaded_df, last_processed)
            self._rows.merge(
                deltas_df,
                rows_ledger.last + 1,
                {_APPLIED_THROUGH_PROPERTY: str(last_applied)},
            )

    def _support_differences(
        self, loaded_df: DataFrame, last_processed: int
    ) -> DataFrame:
        """Compute per-row support deltas for the corrections after increment `last_processed`."""
        is_processed = F.col(INCREMENT) <= last_processed
        corrections_df = self._applied.increments().withColumn("support", F.lit(1))
        maybe_affected_df, _ = split_by_bloom_filter(
            loaded_df, corrections_df.filter(~is_processed), [READING_ID]
        )
        originals_df = readings_to_versions(
            self._originals(maybe_affected_df)
        ).withColumn(INCREMENT, F.lit(0))
        version = F.struct(*versioned_columns(self.spec), "support")
        signed_df = (
            originals_df.unionByName(corrections_df)
            .groupBy(READING_ID)
            .agg(
                F.max(F.when(is_processed, version)).alias("_before"),
                F.max(version).alias("_after"),
            )
            .filter("NOT _before <=> _after")
            .selectExpr("stack(2, _before, -1, _after, 1) AS (version, sign)")
        )
        grouped = self._by_clean_row(signed_df.select("version.*", "sign"))
        deltas_df = grouped.agg(F.expr("sum(sign * support) AS support")).filter(
            "support != 0"
        )
        return deltas_df.withColumn("in_original", F.lit(False))

    def _follow_rows(self) -> None:
        for increment in range(
            self._counts.ledger.last + 1, self._rows.ledger.last + 1
        ):
            self._counts.merge(self._count_differences(increment), increment)
        stats_df = _compute_class_stats(
            self._counts.read(), [self.spec.label, COLUMN_NAME]
        )
        overwrite_table(stats_df, self.namespace.table(self.statistics_table))

    def _count_differences(self, increment: int) -> DataFrame:
        """Compute value count deltas: the clean rows after `increment` minus those before it."""
        increments_df = self._rows.increments()
        keys = self._rows.keys
        changes_df = increments_df.filter(F.col(INCREMENT) == increment)
        states_df = changes_df.withColumn("sign", F.lit(1))
        if increment > 1:
            previous_df = increments_df.filter(F.col(INCREMENT) < increment)
            maybe_affected_df, _ = split_by_bloom_filter(previous_df, changes_df, keys)
            before_and_after_df = maybe_affected_df.withColumn(
                "sign", F.explode(F.lit([1, -1]))
            )
            states_df = _aggregate_support(
                states_df.union(before_and_after_df), [*keys, "sign"]
            )
        signed_df = with_label(states_df, self.spec).selectExpr(
            "*",
            "sign * int(support > 0) AS n",
            "sign * int(support > 0 AND NOT in_original) AS added",
            "sign * int(support = 0 AND in_original) AS removed",
        )
        id_columns = [self.spec.label, *_COUNT_COLUMNS]
        unpivoted_df = signed_df.unpivot(
            id_columns, self.spec.measures, COLUMN_NAME, "value"
        )
        return _aggregate_counts(unpivoted_df, self._counts.keys).filter(
            "n != 0 OR added != 0 OR removed != 0"
        )


def _aggregate_support(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("support").alias("support"), F.bool_or("in_original").alias("in_original")
    )


def _aggregate_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _compute_class_stats(
    counts_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute statistics for each class and measure that still has rows.

    There is one mean per class and measure, which bounds the size of the broadcast.
    """
    means_df = (
        counts_df.filter("n > 0")
        .groupBy(*group_columns)
        .agg(
            F.expr(
                "IF(min(value) = max(value), min(value), sum(n * value) / sum(n)) AS mean"
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    sum_squares_sql = "sum(IF(n > 0, n * (value - mean) * (value - mean), 0))"
    count_aliases = ("record_count", "added", "removed")
    return (
        counts_df.join(F.broadcast(means_df), list(group_columns))
        .groupBy(*means_df.columns)
        .agg(
            *(
                F.sum(column).alias(alias)
                for column, alias in zip(_COUNT_COLUMNS, count_aliases, strict=True)
            ),
            F.expr(f"sqrt(try_divide({sum_squares_sql}, sum(n) - 1)) AS stddev"),
        )
        .select(
            *group_columns, *count_aliases, "mean", "stddev", "min_value", "max_value"
        )
    )
