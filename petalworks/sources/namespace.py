"""Create or open a schema and register its stored tables from any Spark application."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from petalworks.functions.literals import text_literal
from petalworks.runtime import absolute_path, new_working_path
from petalworks.sources.catalog import (
    SESSION_CATALOG,
    pointer_dir,
    quote_name,
    scan_table,
)
from petalworks.sources.formats import get_schema_format, set_schema_format
from petalworks.sources.pointers import list_pointers
from petalworks.sources.registry import release_name, restore_table


@dataclass(frozen=True)
class Namespace:
    """A schema in a catalog, with an optional custom storage location."""

    spark: SparkSession
    schema: str
    catalog: str = SESSION_CATALOG
    location: str | None = None

    @property
    def name(self) -> str:
        return f"{self.catalog}.{self.schema}"

    def create(self, table_format: str | None = None) -> Namespace:
        """Create the schema if it does not exist and register tables stored by earlier runs.

        `table_format` sets the schema's default write format. Changing it when the schema already
        has tables raises `ValueError`; use `maintenance.convert_tables` instead.
        """
        location_literal = self.location and text_literal(
            absolute_path(self.spark, self.location)
        )
        location_clause = f" LOCATION {location_literal}" if location_literal else ""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_name(self.name)}{location_clause}"
        )
        table_names = self.attach()
        if table_format not in (
            None,
            current_format := get_schema_format(self.spark, self.name),
        ):
            if table_names:
                raise ValueError(
                    f"{self.name} holds {current_format} tables; convert them first"
                )
            set_schema_format(self.spark, self.name, table_format)
        return self

    def attach(self) -> list[str]:
        """Register each stored table's latest committed version and return the table names."""
        table_names = list_pointers(self.spark, pointer_dir(self.spark, self.name))
        return [
            name for name in table_names if restore_table(self.spark, self.table(name))
        ]

    def detach(self) -> None:
        """Unregister the stored tables, as on application exit, without deleting their files."""
        for name in self.attach():
            release_name(self.spark, self.table(name))

    def table(self, name: str) -> str:
        """Return the fully qualified name of a table in this schema."""
        return f"{self.name}.{name}"

    def read(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.table(name))


def open_namespace(
    spark: SparkSession,
    schema: str | None = None,
    catalog: str = SESSION_CATALOG,
    location: str | None = None,
    table_format: str | None = None,
) -> Namespace:
    """Open or create `schema` (or `catalog.schema`) and register its tables in the catalog.

    If `schema` is omitted, create a uniquely named schema for a standalone run, located in the
    working directory by default.
    """
    if schema is None:
        schema = f"petalworks_{uuid.uuid4().hex[:12]}"
        location = location or new_working_path(spark, "schema")
    catalog_prefix, _, schema_name = schema.rpartition(".")
    return Namespace(spark, schema_name, catalog_prefix or catalog, location).create(
        table_format
    )
