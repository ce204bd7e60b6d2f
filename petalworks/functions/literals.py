"""Quoted identifiers and literals for use in expressions.

Every `Column` operator is a round trip to the JVM, so expressions that repeat per column or per
iteration are built as SQL strings instead. These helpers handle quoting and escaping.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def identifier(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Format `names` as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(identifier, names))


def text_literal(text: str) -> str:
    """Format `text` as a SQL string literal, escaping `$` to prevent `${...}` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Format `value` as a SQL double that round-trips exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if not math.isfinite(value):
        return f"CAST('{float(value)}' AS DOUBLE)"
    return f"({float(value)!r}D)"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a list or dict of any size to a single literal of `data_type`."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
