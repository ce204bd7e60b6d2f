"""Row-level predicates over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from petalworks.functions.literals import double_literal, identifier


def _all_columns_satisfy(columns: Iterable[str], template: str) -> Column:
    return F.expr(
        " AND ".join(template.format(identifier(c)) for c in columns) or "true"
    )


def all_present(columns: Iterable[str]) -> Column:
    """Check that no column is null. Unlike `dropna`, this does not treat NaN as missing."""
    return _all_columns_satisfy(columns, "{0} IS NOT NULL")


def all_finite(columns: Iterable[str]) -> Column:
    """Check that no column is null, NaN or infinite. Spark orders NaN above infinity."""
    return _all_columns_satisfy(
        columns, "{0} IS NOT NULL AND abs({0}) < double('infinity')"
    )


def is_finite(column: str) -> Column:
    """Check that `column` is not null, NaN or infinite."""
    return all_finite([column])


def all_strictly_between(columns: Iterable[str], low: float, high: float) -> Column:
    """Check that every column is strictly between `low` and `high`."""
    return _all_columns_satisfy(
        columns, f"{{0}} > {double_literal(low)} AND {{0}} < {double_literal(high)}"
    )
