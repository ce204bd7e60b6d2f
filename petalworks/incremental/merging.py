"""Merge increments into stored tables at a cost proportional to the increment size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.operators.lookup import split_by_bloom_filter
from petalworks.runtime import shuffle_partitions, stage, temporary_stages
from petalworks.sources.catalog import scan_table, table_properties
from petalworks.sources.publish import append_load, replace_loads, replace_partitions
from petalworks.sources.registry import get_stored_table

INCREMENT = "increment"

_FIRST = "petalworks.first_increment"
_LAST = "petalworks.last_increment"
_COMPACTED_INCREMENT_PROPERTY = "petalworks.folded_increment"

CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Reduces rows to one per value of the given columns, keeping the schema."""


@dataclass(frozen=True)
class IncrementLog:
    """Tracks which increments have been merged into a table.

    The log is stored in table properties, which are published together with the rows. Increment
    numbers must be consecutive, so a gap raises an error instead of silently losing data.
    """

    table: str
    exists: bool
    properties: Mapping[str, str]

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> IncrementLog:
        exists = get_stored_table(spark, table) is not None
        return cls(table, exists, table_properties(spark, table) if exists else {})

    @property
    def last(self) -> int:
        """The latest increment number, or 0 if there is none."""
        return int(self.properties.get(_LAST, 0))

    def contains(self, increment: int) -> bool:
        """Return whether `increment` is merged. Raise if neither merged nor next in sequence."""
        if _LAST not in self.properties:
            return False
        if not int(self.properties[_FIRST]) <= increment <= self.last + 1:
            raise ValueError(
                f"{self.table} expects increment {self.last + 1}, not {increment}"
            )
        return increment <= self.last

    def recording(self, increment: int) -> dict[str, str]:
        """Return the table properties that mark `increment` as merged."""
        return {
            _FIRST: self.properties.get(_FIRST, str(increment)),
            _LAST: str(increment),
        }


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one logical row per key, stored as a sequence of increments.

    Each merge only appends its rows, tagged with their `increment`. `read` applies `combine`, and
    `fold` compacts the increments into that result, for use when reads become expensive.
    """

    spark: SparkSession
    name: str
    keys: Sequence[str]
    combine: CombineFn

    @property
    def ledger(self) -> IncrementLog:
        return IncrementLog.of(self.spark, self.name)

    def merge(
        self,
        changes: DataFrame,
        increment: int,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Append `changes` (one row per key), unless this increment is already merged."""
        increment_log = self.ledger
        if not increment_log.contains(increment):
            commit_properties = {
                **(properties or {}),
                **increment_log.recording(increment),
            }
            append_load(changes, self.name, INCREMENT, increment, commit_properties)

    def merge_next(self, changes: DataFrame) -> None:
        """Append `changes` as the next increment. No-op if it is empty and the table exists."""
        increment_log = self.ledger
        with temporary_stages(self.spark):
            if not increment_log.exists or not (changes := stage(changes)).isEmpty():
                self.merge(changes, increment_log.last + 1)

    def increments(self) -> DataFrame:
        """Return the stored rows of all increments without combining them."""
        return scan_table(self.spark, self.name)

    def read(self) -> DataFrame:
        """Return one row per key. Base rows are shuffled only if they may have later updates."""
        stored_df, (first, last) = self.increments(), self._stored_range()
        if first == last:
            return stored_df.drop(INCREMENT)
        base_df = stored_df.filter(F.col(INCREMENT) == first).drop(INCREMENT)
        updates_df = stored_df.filter(F.col(INCREMENT) > first).drop(INCREMENT)
        candidates_df, unchanged_df = split_by_bloom_filter(
            base_df, updates_df, self.keys
        )
        return unchanged_df.unionByName(
            self.combine(candidates_df.union(updates_df), self.keys)
        )

    def fold(self) -> None:
        """Compact all increments into one. The log still reports each of them as merged."""
        first, last = self._stored_range()
        if first < last:
            compacted_df = self.read().withColumn(INCREMENT, F.lit(last))
            replace_loads(
                compacted_df, self.name, {_COMPACTED_INCREMENT_PROPERTY: str(last)}
            )

    def _stored_range(self) -> tuple[int, int]:
        increment_log = self.ledger
        return (
            int(
                increment_log.properties.get(
                    _COMPACTED_INCREMENT_PROPERTY,
                    increment_log.properties.get(_FIRST, 0),
                )
            ),
            increment_log.last,
        )


def merge_by_partition(
    changes: DataFrame,
    table: str,
    partition_col: str,
    keys: Sequence[str],
    combine: CombineFn,
    increment: int,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Merge `changes` (one row per partition value and key) by overwriting affected partitions.

    Intended for summary tables with a few small partitions.
    """
    spark = changes.sparkSession
    increment_log = IncrementLog.of(spark, table)
    if increment_log.contains(increment):
        return
    with temporary_stages(spark):
        input_df = (
            _union_affected_partitions(stage(changes), table, partition_col)
            if increment_log.exists
            else changes
        )
        merged_df = combine(
            input_df.repartition(shuffle_partitions(spark), partition_col),
            [partition_col, *keys],
        )
        commit_properties = {**(properties or {}), **increment_log.recording(increment)}
        replace_partitions(merged_df, table, partition_col, commit_properties)


def _union_affected_partitions(
    changes: DataFrame, table: str, partition_col: str
) -> DataFrame:
    """Union `changes` with the stored rows of the affected partitions."""
    partition_values = [
        value for (value,) in changes.select(partition_col).distinct().collect()
    ]
    stored_df = scan_table(changes.sparkSession, table).filter(
        F.col(partition_col).isin(partition_values)
    )
    return stored_df.unionByName(changes)
