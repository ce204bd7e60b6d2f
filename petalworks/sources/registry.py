"""Track the files that make up each table and publish new versions to the catalog.

Every table has a pointer in its schema directory. The pointer is the source of truth and the
catalog entry is derived from it, so later applications can find the table without a metastore.
Each table is expected to have one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from petalworks.functions.literals import identifier, text_literal
from petalworks.sources.catalog import (
    TableNotes,
    create_schema,
    pointer_path,
    quote_name,
    get_schema_name,
    get_table_metadata,
    table_properties,
)
from petalworks.sources.pointers import read_pointer, write_pointer

log = logging.getLogger(__name__)

EMPTY_METADATA = TableNotes()
VERSION_PROPERTY = "petalworks.version"

_INCOMING, _OUTGOING = "__incoming", "__outgoing"


@dataclass(frozen=True)
class StoredTable:
    """A complete table version: all files in `location`, or one directory per partition value.

    `loads` lists the load numbers that it contains, as inclusive [first, last] ranges.
    """

    schema: StructType
    file_format: str
    location: str
    notes: TableNotes = EMPTY_METADATA
    partition_column: str | None = None
    partitions: Mapping[str, str] = field(default_factory=dict)
    loads: Sequence[Sequence[int]] = ()

    def has_load(self, number: int) -> bool:
        return any(first <= number <= last for first, last in self.loads)


def get_stored_table(spark: SparkSession, name: str) -> StoredTable | None:
    """Return a table's current version with its catalog metadata, or None if it does not exist."""
    if (version := restore_table(spark, name)) is not None:
        return replace(version, notes=get_table_metadata(spark, name))
    if table_exists(spark, name):
        raise ValueError(
            f"{name} was stored by other means, so it can only be replaced whole"
        )
    return None


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether a table exists, first recovering it if a writer crashed mid-swap."""
    if spark.catalog.tableExists(quote_name(name)):
        return True
    if spark.catalog.tableExists(quote_name(name + _OUTGOING)):
        _rename(spark, name + _OUTGOING, name)
        return True
    return False


def restore_table(spark: SparkSession, name: str) -> StoredTable | None:
    """Sync the catalog with a table's pointer and return the version that it points to.

    Return None without syncing if there is no pointer or the table was created by other means.
    """
    record = read_pointer(spark, pointer_path(spark, name))
    if record is None:
        return None
    schema = StructType.fromJson(record["schema"])
    metadata = TableNotes(**record["notes"])
    version = StoredTable(**record | {"schema": schema, "notes": metadata})
    exists = table_exists(spark, name)
    catalog_version_id = (
        table_properties(spark, name).get(VERSION_PROPERTY) if exists else None
    )
    if exists and catalog_version_id is None:
        return None
    if catalog_version_id != version.notes.properties[VERSION_PROPERTY]:
        _swap_tables(spark, {name: version}, move_pointers=False)
    return version


def publish_tables(spark: SparkSession, tables: Mapping[str, StoredTable]) -> None:
    """Publish fully written table versions. On an error, all of the tables are rolled back."""
    _swap_tables(
        spark,
        {name: _with_new_version_id(table) for name, table in tables.items()},
        move_pointers=True,
    )


def publish_new_partitions(
    spark: SparkSession, name: str, table: StoredTable, added: Mapping[str, str]
) -> None:
    """Add partitions to `table` in place, so that it stays available to readers throughout."""
    updated = _with_new_version_id(
        replace(table, partitions={**table.partitions, **added})
    )
    write_pointer(spark, pointer_path(spark, name), _record(updated))
    _add_partitions(spark, name, table.partition_column, added)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET {updated.notes.properties_clause()}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog of this and all later applications, keeping its files."""
    write_pointer(spark, pointer_path(spark, name), None)
    release_name(spark, name)


def release_name(spark: SparkSession, name: str) -> None:
    """Free a table name. A managed table is renamed, since dropping it would delete its files."""
    if not spark.catalog.tableExists(quote_name(name)):
        return
    if spark.catalog.getTable(quote_name(name)).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {quote_name(name)}")
    else:
        backup_name = f"{name}_{uuid.uuid4().hex[:8]}"
        _rename(spark, name, backup_name)
        log.warning(
            "kept the replaced managed table as %s; drop it when it is not needed",
            backup_name,
        )


def _with_new_version_id(table: StoredTable) -> StoredTable:
    return replace(
        table, notes=table.notes.updated({VERSION_PROPERTY: uuid.uuid4().hex})
    )


def _record(table: StoredTable) -> dict:
    column_comments = {
        c: text for c, text in table.notes.columns.items() if c in table.schema.names
    }
    metadata = asdict(replace(table.notes, columns=column_comments))
    return vars(table) | {"schema": table.schema.jsonValue(), "notes": metadata}


def _swap_tables(
    spark: SparkSession, tables: Mapping[str, StoredTable], move_pointers: bool
) -> None:
    """Stage all new versions, then swap each in by renaming. Roll back on failure."""
    for name, table in tables.items():
        create_schema(spark, get_schema_name(spark, name))
        _create_staging_table(spark, name, table)
    with ExitStack() as rollback:
        for name in tables:
            if table_exists(spark, name):
                release_name(spark, name + _OUTGOING)
                _rename(spark, name, name + _OUTGOING)
                rollback.callback(_rename, spark, name + _OUTGOING, name)
            _rename(spark, name + _INCOMING, name)
            rollback.callback(_rename, spark, name, name + _INCOMING)
        if move_pointers:
            for name, table in tables.items():
                path = pointer_path(spark, name)
                previous_record = read_pointer(spark, path)
                write_pointer(spark, path, _record(table))
                rollback.callback(write_pointer, spark, path, previous_record)
        rollback.pop_all()
    for name in tables:
        release_name(spark, name + _OUTGOING)


def _create_staging_table(spark: SparkSession, name: str, table: StoredTable) -> None:
    """Register a version in the catalog under its staging name, ready to be swapped in."""
    metadata = table.notes
    staging_name = name + _INCOMING
    comments = metadata.comments_for(name, table.schema.names)

    def format_column_ddl(column: StructField) -> str:
        comment = (
            f" COMMENT {text_literal(comments[column.name])}"
            if column.name in comments
            else ""
        )
        return f"{identifier(column.name)} {column.dataType.simpleString()}{comment}"

    columns = ", ".join(map(format_column_ddl, table.schema))
    clauses = [f"USING {table.file_format}", f"LOCATION {text_literal(table.location)}"]
    if metadata.comment is not None:
        clauses.append(f"COMMENT {text_literal(metadata.comment)}")
    if table.partition_column is not None:
        clauses.append(f"PARTITIONED BY ({identifier(table.partition_column)})")
    definition = " ".join([f"({columns})", *clauses, metadata.properties_clause()])
    release_name(spark, staging_name)
    spark.sql(f"CREATE TABLE {quote_name(staging_name)} {definition}")
    _add_partitions(spark, staging_name, table.partition_column, table.partitions)


def _add_partitions(
    spark: SparkSession, name: str, column: str | None, folders: Mapping[str, str]
) -> None:
    clauses = " ".join(
        f"PARTITION ({identifier(column)} = {text_literal(value)}) LOCATION {text_literal(location)}"
        for value, location in folders.items()
    )
    if clauses:
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD {clauses}")


def _rename(spark: SparkSession, old: str, new: str) -> None:
    name_without_catalog = ".".join(new.split(".")[-2:])
    spark.sql(
        f"ALTER TABLE {quote_name(old)} RENAME TO {quote_name(name_without_catalog)}"
    )
