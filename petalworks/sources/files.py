"""Distributed file readers."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks.functions.literals import identifier
from petalworks.runtime import is_file

ROW_POSITION = ("_file_hash", "_row_index")

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


class MissingColumnsError(ValueError):
    """Raised when a source lacks declared columns, which Spark would silently fill with nulls."""

    def __init__(self, source: str, columns: list[str]) -> None:
        super().__init__(f"{source} lacks the declared columns {', '.join(columns)}")


def ingest_source(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
    check_every_file: bool = False,
) -> DataFrame:
    """Read a file or directory without transforming its data.

    Provide `schema` for CSV and JSON where possible, since inference requires an extra pass over
    the data. A malformed record fails the read unless `options` overrides the mode; use
    `petalworks.sources.deliveries` to quarantine malformed lines instead.

    If a declared column is missing from a CSV header or the first Parquet or ORC file, queries
    that use it fail instead of returning nulls. `check_every_file` validates every Parquet or ORC
    file at the cost of a scan, and eagerly raises `MissingColumnsError` if any lacks a column.
    """
    csv_options = {
        "header": True,
        "enforceSchema": False,
        "inferSchema": schema is None,
    }
    default_options = {
        "csv": {"mode": "FAILFAST", **csv_options},
        "json": {"mode": "FAILFAST"},
    }
    read_options = {**default_options.get(file_format, {}), **(options or {})}
    df = spark.read.load(path, file_format, schema, **read_options)
    if schema is None or file_format not in _SELF_DESCRIBING_FORMATS:
        return df

    def find_missing_columns(source_path: str) -> list[str]:
        partition_columns = re.findall(r"/([^/=]+)=", source_path)
        source_columns = spark.read.load(
            source_path, file_format, **read_options
        ).columns
        return df.drop(*source_columns, *partition_columns).columns

    if not check_every_file:
        missing_columns = find_missing_columns(path)
        error_expr = F.raise_error(str(MissingColumnsError(path, missing_columns)))
        return df.withColumns(
            {c: error_expr.cast(df.schema[c].dataType) for c in missing_columns}
        )
    candidate_files = (
        [path] if is_file(spark, path) else _find_files_with_all_null_column(df)
    )
    for file in candidate_files:
        if missing_columns := find_missing_columns(file):
            raise MissingColumnsError(file, missing_columns)
    return df


def with_row_position(df: DataFrame) -> DataFrame:
    """Add `ROW_POSITION` to a Parquet scan to distinguish duplicate rows deterministically."""
    file_hash, row_index = ROW_POSITION
    return df.selectExpr(
        "*",
        f"xxhash64(_metadata.file_path) AS {file_hash}",
        f"_metadata.row_index AS {row_index}",
    )


def _find_files_with_all_null_column(df: DataFrame) -> Iterator[str]:
    """Yield glob-escaped paths of files with an all-null column. Only these can lack a column."""
    non_null_counts = F.array(*(F.count(identifier(column)) for column in df.columns))
    file_counts_df = df.groupBy("_metadata.file_path").agg(
        F.array_min(non_null_counts).alias("least_filled")
    )
    for uri, _ in file_counts_df.filter("least_filled = 0").toLocalIterator():
        yield _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))
