"""Watermark tracking for append-only sources, so that each run ingests only new rows."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalworks.functions.instants import period_conditions
from petalworks.incremental.merging import IncrementLog

_WATERMARK_PROPERTY = "petalworks.coverage"
# 0001-01-01T00:00:00Z in epoch microseconds, used for rows with a null arrival time.
_MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000


class SourceChanged(RuntimeError):
    """Source rows were added to or removed from a period that has already been ingested."""


@dataclass(frozen=True)
class Watermark:
    """A table's latest ingested arrival time, in epoch microseconds, and the row count up to it."""

    until: int | None = None
    rows: int = 0

    @classmethod
    def of(cls, increment_log: IncrementLog) -> Watermark:
        if increment_log.exists and _WATERMARK_PROPERTY not in increment_log.properties:
            raise ValueError(
                f"{increment_log.table} does not record which source rows it holds"
            )
        return cls(
            **json.loads(increment_log.properties.get(_WATERMARK_PROPERTY, "{}"))
        )

    def includes(self, arrival_col: str) -> Column:
        """Return a predicate for rows covered by the watermark. It never evaluates to null."""
        if self.until is None:
            return F.lit(False)
        return F.isnull(arrival_col) | (
            F.col(arrival_col) <= F.timestamp_micros(F.lit(self.until))
        )


class Increment(NamedTuple):
    """Source rows to merge, and the table `properties` that must be published with them."""

    number: int
    rows: DataFrame
    properties: dict[str, str]


def get_pending_increments(
    source: DataFrame, arrival_col: str, table: str, cutoffs: Sequence[datetime] = ()
) -> Iterator[Increment]:
    """Yield the rows past the table's watermark, as one increment per period defined by `cutoffs`.

    For already ingested rows, only `arrival_col` is read, to count them. Raises `SourceChanged`
    if that differs from the recorded count, since merging would silently miss inserts or deletes.
    """
    increment_log = IncrementLog.of(source.sparkSession, table)
    watermark = Watermark.of(increment_log)
    increment_no = increment_log.last
    is_ingested = watermark.includes(arrival_col)
    conditions = [
        period & ~is_ingested for period in period_conditions(arrival_col, cutoffs)
    ]
    arrival_micros = F.coalesce(
        F.unix_micros(arrival_col), F.lit(_MIN_TIMESTAMP_MICROS)
    )
    period_aggs = (
        F.struct(F.count_if(cond), F.max(F.when(cond, arrival_micros)))
        for cond in conditions
    )
    ingested_count, *period_stats = source.agg(
        F.count_if(is_ingested), *period_aggs
    ).first()
    if ingested_count != watermark.rows:
        raise SourceChanged(
            f"{table} took in {watermark.rows} rows, but the source now has {ingested_count} for the same "
            f"period of {arrival_col}; rebuild the table"
        )
    # Empty periods before the last non-empty one keep their increment numbers; later ones stay open.
    nonempty_periods = [
        period_no for period_no, (count, _) in enumerate(period_stats, start=1) if count
    ]
    last_period_no = max(nonempty_periods, default=1)
    for period_no, (cond, (count, max_arrival)) in enumerate(
        zip(conditions, period_stats, strict=True), start=1
    ):
        if count:
            watermark = Watermark(max_arrival, watermark.rows + count)
        if count or increment_no < period_no <= last_period_no:
            increment_no += 1
            yield Increment(
                increment_no,
                source.filter(cond),
                {_WATERMARK_PROPERTY: json.dumps(asdict(watermark))},
            )
