"""Per-schema storage format settings and checks that prevent lossy writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.functions.literals import identifier
from petalworks.sources.catalog import schema_dir
from petalworks.sources.pointers import read_pointer, write_pointer

FILE_FORMATS = ("parquet", "orc")
# These formats truncate timestamps, split strings at newlines or conflate empty strings and nulls.
LOSSY_FORMATS = ("csv", "json", "text", "xml")

# ORC reads timestamps in this microsecond range, just before the Unix epoch, back one second late.
_ORC_UNSAFE_MICROS_RANGE = (-999_000, -1)


def get_schema_format(spark: SparkSession, schema: str) -> str:
    """Return the default table format for writes to a schema."""
    settings = read_pointer(spark, _settings_path(spark, schema)) or {}
    return settings.get("table_format", FILE_FORMATS[0])


def set_schema_format(spark: SparkSession, schema: str, table_format: str) -> None:
    """Set a schema's default format for future writes. The setting persists across applications."""
    write_pointer(
        spark,
        _settings_path(spark, schema),
        {"table_format": require_lossless_format(table_format)},
    )


def require_lossless_format(table_format: str) -> str:
    """Return `table_format` in lowercase, or raise `ValueError` if it is known to be lossy."""
    if table_format.lower() in LOSSY_FORMATS:
        raise ValueError(
            f"{table_format} would change values; use {' or '.join(FILE_FORMATS)}"
        )
    return table_format.lower()


def require_file_format(table_format: str) -> str:
    """Return `table_format` in lowercase, or raise `ValueError` if it is not in `FILE_FORMATS`.

    Writes that manage their own file layout support only these formats.
    """
    if require_lossless_format(table_format) not in FILE_FORMATS:
        raise ValueError(
            f"this write needs {' or '.join(FILE_FORMATS)}, not {table_format}"
        )
    return table_format.lower()


def guard_against_lossy_write(df: DataFrame, file_format: str) -> DataFrame:
    """Add assertions to `df` that fail the write if `file_format` would corrupt a value."""
    if file_format != "orc":
        return df
    for column, data_type in df.dtypes:
        if data_type == "timestamp":
            is_unsafe = (
                F.unix_micros(identifier(column))
                .between(*_ORC_UNSAFE_MICROS_RANGE)
                .eqNullSafe(True)
            )
            message = (
                f"orc would change an instant of {column} in the last second of 1969"
            )
            df = df.filter(F.isnull(F.assert_true(~is_unsafe, message)))
    return df


def _settings_path(spark: SparkSession, schema: str) -> str:
    return f"{schema_dir(spark, schema)}/_settings"
