"""Strict numeric parsing of manually entered text.

Spark's casts also accept `NaN`, `1.5d` and hexadecimal, which here indicate data entry errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Number formats: ASCII digits with an optional sign and, for decimals, a point and an exponent.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def number_pattern(data_type: DataType) -> str:
    """Return the regex that text must match to be parsed as `data_type`."""
    if isinstance(data_type, IntegralType):
        return INTEGER_PATTERN
    if isinstance(data_type, FractionalType):
        return DECIMAL_PATTERN
    raise TypeError(f"{data_type.simpleString()} is not a numeric type")


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check that all of `text`, including any trailing newline, matches `pattern`."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(" \t")), F.lit(""))


def parse_number(column: str, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null for invalid or non-finite values."""
    parsed = F.col(column).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        parsed = F.when(F.abs(parsed) < float("inf"), parsed)
    return F.when(is_full_match(column, number_pattern(data_type)), parsed)
