"""Catalog helpers for table names, reads, metadata and size reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks.functions.literals import (
    identifier,
    create_literal_df,
    nested_literal,
    text_literal,
)
from petalworks.sources.pointers import read_pointer, write_pointer

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"
SIZE_REPORT_PROPERTY = "petalworks.size_report"
# Internal partition column of append tables. It identifies a file group and is not row data.
SEGMENT_COLUMN = "storage_segment"


def quote_name(name: str) -> str:
    """Quote each part of a multipart identifier for use in SQL."""
    return ".".join(identifier(part) for part in name.split("."))


def short_name(table_name: str) -> str:
    """Return the table name without its catalog and schema."""
    return table_name.rpartition(".")[2]


def get_schema_name(spark: SparkSession, table_name: str) -> str:
    """Return a table's schema name, including the catalog if `table_name` specifies one."""
    return table_name.rpartition(".")[0] or spark.catalog.currentDatabase()


def create_schema(spark: SparkSession, schema: str) -> None:
    """Create a schema at its default location if it does not exist."""
    if not spark.catalog.databaseExists(quote_name(schema)):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_name(schema)}")


def schema_dir(spark: SparkSession, schema: str) -> str:
    """Return a schema's storage directory, creating the schema if it does not exist."""
    create_schema(spark, schema)
    return spark.catalog.getDatabase(quote_name(schema)).locationUri.rstrip("/")


def pointer_dir(spark: SparkSession, schema: str) -> str:
    """Return the directory of pointers that map a schema's tables to their data files."""
    return f"{schema_dir(spark, schema)}/_tables"


def pointer_path(spark: SparkSession, table_name: str) -> str:
    """Return the path of a table's pointer."""
    return f"{pointer_dir(spark, get_schema_name(spark, table_name))}/{short_name(table_name).lower()}"


@dataclass(frozen=True)
class TableNotes:
    """A table's catalog metadata: table comment, column comments and properties.

    With `strict`, a column comment that cannot be set is an error; otherwise it is a warning.
    """

    comment: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)
    strict: bool = True

    def comments_for(self, table_name: str, columns: Sequence[str]) -> dict[str, str]:
        """Return the comments for `columns`. Comments on unknown columns raise if `strict`."""
        missing_columns = [column for column in self.columns if column not in columns]
        if missing_columns:
            message = f"cannot comment on {', '.join(missing_columns)}: no such column in {table_name}"
            if self.strict:
                raise ValueError(message)
            log.warning(message)
        return {
            column: text for column, text in self.columns.items() if column in columns
        }

    def updated(self, properties: Mapping[str, str]) -> TableNotes:
        """Return a copy with the given properties added or overwritten."""
        return replace(self, properties={**self.properties, **properties})

    def properties_clause(self) -> str:
        pairs = (
            f"{text_literal(k)} = {text_literal(v)}" for k, v in self.properties.items()
        )
        return f"TBLPROPERTIES ({', '.join(pairs)})" if self.properties else ""


def scan_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and read a table, in case another session has replaced it since the last read."""
    return scan_table_with_segment(spark, table_name).drop(SEGMENT_COLUMN)


def scan_table_with_segment(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and read a table, keeping the `SEGMENT_COLUMN` of an append table."""
    spark.catalog.refreshTable(quote_name(table_name))
    return spark.table(quote_name(table_name))


def annotate_table(spark: SparkSession, table_name: str, metadata: TableNotes) -> None:
    """Set comments and properties on a stored table without modifying its data."""
    quoted_name = quote_name(table_name)
    column_comments = metadata.comments_for(
        table_name, spark.table(quoted_name).columns
    )
    if metadata.properties:
        spark.sql(f"ALTER TABLE {quoted_name} SET {metadata.properties_clause()}")
    if metadata.comment is not None:
        spark.sql(f"COMMENT ON TABLE {quoted_name} IS {text_literal(metadata.comment)}")
    for column, text in column_comments.items():
        alter_clause = f"ALTER COLUMN {identifier(column)} COMMENT {text_literal(text)}"
        try:
            spark.sql(f"ALTER TABLE {quoted_name} {alter_clause}")
        except PySparkException as error:
            if metadata.strict:
                raise
            log.warning("cannot comment on %s of %s: %s", column, table_name, error)
    pointer = pointer_path(spark, table_name)
    if (record := read_pointer(spark, pointer)) is not None:
        base_metadata = TableNotes(**record["notes"]).updated(metadata.properties)
        comment = (
            base_metadata.comment if metadata.comment is None else metadata.comment
        )
        merged = replace(
            base_metadata,
            comment=comment,
            columns={**base_metadata.columns, **column_comments},
        )
        write_pointer(spark, pointer, record | {"notes": asdict(merged)})


def table_properties(spark: SparkSession, table_name: str) -> dict[str, str]:
    """Return a table's properties from the catalog."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_name(table_name)}").collect())


def get_table_metadata(spark: SparkSession, table_name: str) -> TableNotes:
    """Return a table's comments and properties from the catalog."""
    fields = scan_table(spark, table_name).schema
    return TableNotes(
        comment=spark.catalog.getTable(quote_name(table_name)).description,
        columns={
            f.name: f.metadata["comment"] for f in fields if "comment" in f.metadata
        },
        properties=table_properties(spark, table_name),
    )


def table_annotations(
    spark: SparkSession, table_name: str, property_keys: Sequence[str]
) -> DataFrame:
    """Return the table comment, requested properties and all column comments as a DataFrame."""
    metadata = get_table_metadata(spark, table_name)
    columns = scan_table(spark, table_name).columns
    rows = [
        ("table", "comment", metadata.comment),
        *(("property", key, metadata.properties.get(key)) for key in property_keys),
        *(("column", column, metadata.columns.get(column)) for column in columns),
    ]
    return create_literal_df(spark, rows, "kind string, name string, value string")


def _table_size(df: DataFrame, table_name: str) -> DataFrame:
    return df.selectExpr(
        f"{text_literal(short_name(table_name))} AS table_name",
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
    )


def table_sizes(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return one row per table with its row and column counts."""
    return reduce(
        DataFrame.union,
        (_table_size(scan_table(spark, name), name) for name in table_names),
    )


def table_report(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return one row per column with its position, type and its table's row and column counts."""

    def describe_table(table_name: str) -> DataFrame:
        df = scan_table(spark, table_name)
        columns = [
            {"position": position, "column_name": column, "data_type": data_type}
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        columns_type = (
            "array<struct<position: int, column_name: string, data_type: string>>"
        )
        return _table_size(df, table_name).select(
            "table_name",
            F.inline(nested_literal(columns, columns_type)),
            "column_count",
            "row_count",
        )

    return reduce(DataFrame.union, map(describe_table, table_names))


def size_report(row_count: int, schema: StructType) -> dict[str, str]:
    """Build the table property that records a write's row count and schema."""
    columns = {column.name: column.dataType.simpleString() for column in schema}
    report = {"row_count": row_count, "column_count": len(columns), "columns": columns}
    return {SIZE_REPORT_PROPERTY: json.dumps(report)}


def log_table(spark: SparkSession, table_name: str) -> None:
    """Log the `size_report` of a table's last write."""
    report = json.loads(table_properties(spark, table_name)[SIZE_REPORT_PROPERTY])
    log.info("%s holds %d rows in %d columns: %s", table_name, *report.values())
