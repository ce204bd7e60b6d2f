"""SQL aggregate expressions that are exact for constant columns.

Merging partial averages introduces floating-point error, so Spark can report a standard deviation
of 1e-17 for a constant column, and dividing by it produces huge scores. For such columns, these
expressions return the exact mean and zero variance. NaN and infinity still propagate.
"""

from __future__ import annotations

from petalworks.functions.literals import identifier


def _is_constant_sql(column: str) -> str:
    return f"double(max({identifier(column)})) - double(min({identifier(column)})) = 0"


def mean_sql(column: str) -> str:
    """Return SQL for the mean of the non-null values."""
    quoted_col = identifier(column)
    return (
        f"double(IF({_is_constant_sql(column)}, min({quoted_col}), avg({quoted_col})))"
    )


def stddev_sql(column: str) -> str:
    """Return SQL for the sample standard deviation, which is null with fewer than two values."""
    return f"stddev_samp({identifier(column)}) * IF({_is_constant_sql(column)}, 0D, 1D)"


def covariance_sql(col1: str, col2: str) -> str:
    """Return SQL for the population covariance, or the variance if both columns are the same."""
    a, b = identifier(col1), identifier(col2)
    agg_sql = f"var_pop({a})" if col1 == col2 else f"covar_pop({a}, {b})"
    return (
        f"{agg_sql} * IF({_is_constant_sql(col1)} OR {_is_constant_sql(col2)}, 0D, 1D)"
    )
