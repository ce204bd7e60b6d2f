"""Comparing results with expected rows and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAN, INF = math.nan, math.inf


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect()
    database.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        database.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
    return database


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """The result of `sql` in DuckDB over the tables of a data folder."""
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns), strict=True)
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """The same rows in any order. NaN equals NaN, and doubles may differ by rounding noise."""
    got = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    wanted = sorted(expected, key=_sort_key)
    assert len(got) == len(wanted), f"{len(got)} rows instead of {len(wanted)}"
    for one, other in zip(got, wanted, strict=True):
        assert all(
            _values_equal(a, b) for a, b in zip(one, other, strict=True)
        ), f"{one} != {other}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, sql: str, run_time: str | None = None
) -> None:
    """`result` has the columns, types and rows of `sql`, plus the filled-in column `run_time`."""
    actual = _to_arrow(result)
    expected = run_sql(data_dir, sql)
    if run_time is not None:
        assert actual[run_time].null_count == 0
        actual = actual.drop_columns(run_time)
    assert actual.schema.names == expected.schema.names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def with_task_failure(df: DataFrame) -> DataFrame:
    """`df`, except that computing any of its rows raises inside a task."""
    never = F.xxhash64(*df.columns) == F.xxhash64(F.lit("other"), *df.columns)
    return df.filter(F.isnull(F.assert_true(never, "failure made up for the test")))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    inexact = [f"{round(v, 7) + 0.0:.7g}" if isinstance(v, float) else "" for v in row]
    return exact, inexact
