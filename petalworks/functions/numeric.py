"""Arithmetic on doubles that gives the same results with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petalworks.functions.literals import double_literal, identifier


def round_half_up(column: str, scale: int) -> Column:
    """Round a double column with the same result as `F.round`, at a fraction of the cost.

    `F.round` converts every value to a decimal string. That only matters near a rounding tie, so
    values far enough from one use a floating-point fast path.
    """
    quoted_col = identifier(column)
    factor = double_literal(10.0**scale)
    scaled = f"({quoted_col} * {factor})"
    not_near_tie = f"abs({scaled}) < 1e9D AND abs({scaled} - rint({scaled})) < 0.499D"
    use_fast_path = not_near_tie if 0 <= scale <= 15 else "false"
    return F.expr(
        f"IF({use_fast_path}, rint({scaled}) / {factor} + 0D, round({quoted_col}, {scale}))"
    )


def floor_to(column: str, width: float) -> Column:
    """Round a double column down to a multiple of `width`, without overflowing on large values."""
    quoted_col = identifier(column)
    step = double_literal(width)
    may_have_fraction = f"abs({quoted_col} / {step}) < {double_literal(2.0**52)}"
    return F.expr(
        f"IF({may_have_fraction}, floor({quoted_col} / {step}) * {step}, {quoted_col})"
    )


def finite_or_null_sql(column: str) -> str:
    """Return SQL that replaces non-finite values in `column` with null."""
    quoted_col = identifier(column)
    return f"IF(abs(double({quoted_col})) < double('infinity'), {quoted_col}, NULL)"


def z_score(column: str, mean: Column, stddev: Column) -> Column:
    """Return the z-score of `column`, or null where `stddev` is null or zero."""
    return F.try_divide(F.try_subtract(column, mean), stddev)
