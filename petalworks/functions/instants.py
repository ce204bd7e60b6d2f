"""UTC date and timestamp expressions, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Reject naive datetimes, which depend on the host time zone."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp} has no time zone")
    return F.lit(timestamp)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def period_conditions(column: str, cutoffs: Sequence[datetime]) -> list[Column]:
    """Return one predicate per period: before the first cutoff, between each pair, and the rest.

    Periods are half-open, so every row matches exactly one. Null timestamps match the first.
    """
    if not cutoffs:
        return [F.lit(True)]
    ts = F.col(column)
    bounds = [timestamp_literal(cutoff) for cutoff in sorted(cutoffs)]
    between = [(ts >= start) & (ts < end) for start, end in pairwise(bounds)]
    return [ts.isNull() | (ts < bounds[0]), *between, ts >= bounds[-1]]
