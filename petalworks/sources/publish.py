"""Failure-safe writes to catalog tables: a failed write never corrupts what readers see.

Spark's built-in overwrite of a file-based table deletes the old data before writing the new data.
Here every write goes to a new directory, and the table is pointed at it only after it completes.
Writes never delete files, so running queries keep working; `maintenance` reclaims the space.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks.functions.literals import identifier
from petalworks.runtime import absolute_path, default_settings, list_dir, write_files
from petalworks.sources.catalog import (
    SEGMENT_COLUMN,
    TableNotes,
    annotate_table,
    create_schema,
    quote_name,
    scan_table,
    schema_dir,
    get_schema_name,
    short_name,
    size_report,
)
from petalworks.sources.formats import (
    FILE_FORMATS,
    guard_against_lossy_write,
    require_lossless_format,
    require_file_format,
    get_schema_format,
)
from petalworks.sources.registry import (
    EMPTY_METADATA,
    StoredTable,
    publish_new_partitions,
    publish_tables,
    get_stored_table,
)

_SPLIT_COLUMN = "side_of_split"
# A row group or stripe is not splittable, and at the default size it holds millions of narrow rows.
_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "1000000",
    "orc.stripe.row.count": "1000000",
}
# Snappy, Spark's default Parquet codec, barely compresses double columns.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Spark sorts a task's rows by partition unless the writer limit exceeds the output partition count.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def table_dir(spark: SparkSession, name: str) -> str:
    """Return the root directory of a table's files, creating its schema if it is missing."""
    return f"{schema_dir(spark, get_schema_name(spark, name))}/{short_name(name)}.files"


def new_version_path(spark: SparkSession, name: str, prefix: str = "v") -> str:
    """Return a unique path in the table directory. A leading underscore marks a non-data path."""
    return f"{table_dir(spark, name)}/{prefix}-{uuid.uuid4().hex}"


def resolve_write_format(
    spark: SparkSession, name: str, table_format: str | None = None
) -> str:
    """Return the format to write: `table_format` if given, otherwise the schema's default."""
    return require_lossless_format(
        table_format or get_schema_format(spark, get_schema_name(spark, name))
    )


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    notes: TableNotes = EMPTY_METADATA,
    file_format: str = "parquet",
) -> None:
    """Register existing files as the table `name` without copying them."""
    version = StoredTable(schema, file_format, absolute_path(spark, location), notes)
    publish_tables(spark, {name: version})


def overwrite_table(
    df: DataFrame,
    name: str,
    notes: TableNotes = EMPTY_METADATA,
    table_format: str | None = None,
) -> None:
    """Replace a table's data, schema and metadata together, creating its catalog schema if needed.

    Rows are counted during the write for the table's `size_report`. Lossless formats other than
    plain file formats are assumed to be transactional and use their native replace.
    """
    spark = df.sparkSession
    table_format = resolve_write_format(spark, name, table_format)
    notes = replace(notes, columns=notes.comments_for(name, df.columns))
    if table_format in FILE_FORMATS:
        observation = Observation()
        version = write_version(
            df.observe(observation, F.expr("count(*) rows")), name, table_format
        )
        notes = notes.updated(size_report(observation.get["rows"], df.schema))
        publish_tables(spark, {name: replace(version, notes=notes)})
    else:
        create_schema(spark, get_schema_name(spark, name))
        df.writeTo(quote_name(name)).using(table_format).createOrReplace()
        report = size_report(scan_table(spark, name).count(), df.schema)
        annotate_table(spark, name, notes.updated(report))


@dataclass(frozen=True)
class Destination:
    """An output of `split_into_tables`: the table name, its columns and its metadata."""

    name: str
    columns: Sequence[str]
    notes: TableNotes = EMPTY_METADATA


def split_into_tables(
    df: DataFrame,
    condition: Column,
    matching: Destination,
    others: Destination,
    table_format: str | None = None,
) -> None:
    """Overwrite two tables in one pass: one with rows matching `condition`, one with the rest.

    Both are updated or neither is. The files of both are stored in the `matching` table's directory.
    """
    spark = df.sparkSession
    destinations = {"matching": matching, "others": others}
    file_format = require_file_format(
        resolve_write_format(spark, matching.name, table_format)
    )
    masked_columns = {
        column: F.expr(f"IF({_SPLIT_COLUMN} = '{route}', {identifier(column)}, NULL)")
        for route, dest in destinations.items()
        for column in dest.columns
        if not (column in matching.columns and column in others.columns)
    }
    routed_df = (
        df.withColumn(_SPLIT_COLUMN, F.when(condition, "matching").otherwise("others"))
        .withColumns(masked_columns)
        .select(*dict.fromkeys([*matching.columns, *others.columns, _SPLIT_COLUMN]))
    )
    observation = Observation()
    counts = [F.count_if(F.col(_SPLIT_COLUMN) == r).alias(r) for r in destinations]
    with default_settings(spark, _CONCURRENT_WRITERS_CONF):
        version = write_version(
            routed_df.observe(observation, *counts),
            matching.name,
            file_format,
            _SPLIT_COLUMN,
        )

    def build_stored_table(route: str, dest: Destination) -> StoredTable:
        dest_df = df.select(*dest.columns)
        notes = dest.notes.updated(
            size_report(observation.get[route] or 0, dest_df.schema)
        )
        if route in version.partitions:
            return StoredTable(
                dest_df.schema, file_format, version.partitions[route], notes
            )
        return replace(
            write_version(dest_df.limit(0), dest.name, file_format), notes=notes
        )

    publish_tables(
        spark,
        {
            dest.name: build_stored_table(route, dest)
            for route, dest in destinations.items()
        },
    )


def append_load(
    df: DataFrame,
    name: str,
    load_column: str,
    number: int,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append `df` as new files with `number` in `load_column`, unless that load already exists.

    The rows and `properties` are committed together once the files are complete, so the call is
    idempotent, even after a crash or a compaction.
    """
    current = get_stored_table(df.sparkSession, name)
    if current is None or not current.has_load(number):
        aligned_df, file_format = _align_to_table_schema(
            df.withColumn(load_column, F.lit(number)), name, current
        )
        version = write_version(aligned_df, name, file_format)
        _add_loads(
            aligned_df,
            name,
            current,
            file_format,
            {number: version.location},
            properties or {},
        )


def append_loads(df: DataFrame, name: str, number: Column) -> None:
    """Append multiple loads in one pass. `number` is each row's load number and must not be null.

    As in `append_load`, loads that the table already contains are skipped.
    """
    current = get_stored_table(df.sparkSession, name)
    aligned_df, file_format = _align_to_table_schema(df, name, current)
    loads_df = aligned_df.withColumn(SEGMENT_COLUMN, number)
    for first, last in current.loads if current else ():
        loads_df = loads_df.filter(
            ~F.col(SEGMENT_COLUMN).between(first, last).eqNullSafe(True)
        )
    version = write_version(
        loads_df.hint("rebalance", SEGMENT_COLUMN), name, file_format, SEGMENT_COLUMN
    )
    load_paths = {int(load): path for load, path in version.partitions.items()}
    _add_loads(aligned_df, name, current, file_format, load_paths, {})


def replace_loads(df: DataFrame, name: str, properties: Mapping[str, str]) -> None:
    """Replace all rows of an append table with `df`, preserving its record of committed loads."""
    current = get_stored_table(df.sparkSession, name)
    aligned_df, file_format = _align_to_table_schema(df, name, current)
    partitions = {"all": write_version(aligned_df, name, file_format).location}
    updated = replace(
        current, partitions=partitions, notes=current.notes.updated(properties)
    )
    publish_tables(df.sparkSession, {name: updated})


def has_load(spark: SparkSession, name: str, number: int) -> bool:
    """Return whether the table exists and contains the given load."""
    current = get_stored_table(spark, name)
    return current is not None and current.has_load(number)


def replace_partitions(
    df: DataFrame,
    name: str,
    partition_column: str,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the partitions present in `df`, preserving other partitions and table metadata.

    The partitions and the given `properties` are updated atomically. `df` may read from the
    target table.
    """
    current = get_stored_table(df.sparkSession, name)
    aligned_df, file_format = _align_to_table_schema(
        df, name, current, partition_column
    )
    version = write_version(aligned_df, name, file_format, partition_column)
    base_version = current or version
    partitions = {**base_version.partitions, **version.partitions}
    notes = base_version.notes.updated(properties or {})
    publish_tables(
        df.sparkSession, {name: replace(version, partitions=partitions, notes=notes)}
    )


def write_version(
    df: DataFrame, name: str, file_format: str, partition_by: str | None = None
) -> StoredTable:
    """Write `df` to a new version directory and return the version without publishing it."""
    spark = df.sparkSession
    version_dir = new_version_path(spark, name)
    with default_settings(spark, _COMPRESSION_CONF):
        write_files(
            guard_against_lossy_write(df, file_format),
            version_dir,
            file_format,
            partition_by,
            options=_ROW_GROUP_OPTIONS,
        )
    if partition_by is None:
        return StoredTable(df.schema, file_format, version_dir)
    partition_dirs = (entry for entry in list_dir(spark, version_dir) if "=" in entry)
    partitions = {
        unquote(entry.partition("=")[2]): f"{version_dir}/{entry}"
        for entry in partition_dirs
    }
    root = new_version_path(spark, name, "_root")
    return StoredTable(
        df.schema, file_format, root, EMPTY_METADATA, partition_by, partitions
    )


def _align_to_table_schema(
    df: DataFrame,
    name: str,
    current: StoredTable | None,
    partition_column: str = SEGMENT_COLUMN,
) -> tuple[DataFrame, str]:
    """Return `df` aligned to the table schema, with missing columns null, and the file format."""
    if current is None:
        return df, require_file_format(resolve_write_format(df.sparkSession, name))
    if current.partition_column != partition_column:
        raise ValueError(f"{name} was not created by this kind of write")
    target_df = scan_table(df.sparkSession, name)
    if mismatched_columns := set(df.dtypes) - set(target_df.dtypes):
        raise ValueError(
            f"{name} has no columns of these names and types: {sorted(mismatched_columns)}"
        )
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType) for f in target_df.drop(*df.columns).schema
    }
    return (
        df.withColumns(missing_columns).select(*map(identifier, target_df.columns)),
        current.file_format,
    )


def _add_loads(
    df: DataFrame,
    name: str,
    current: StoredTable | None,
    file_format: str,
    load_paths: Mapping[int, str],
    properties: Mapping[str, str],
) -> None:
    spark = df.sparkSession
    new_partitions = {str(number): path for number, path in load_paths.items()}
    if current is None:
        schema = df.withColumn(SEGMENT_COLUMN, F.lit("")).schema
        root = new_version_path(spark, name, "_root")
        notes = EMPTY_METADATA.updated(properties)
        loads = _merge_into_ranges((), load_paths)
        table = StoredTable(
            schema, file_format, root, notes, SEGMENT_COLUMN, new_partitions, loads
        )
        publish_tables(spark, {name: table})
    elif new_partitions:
        notes = current.notes.updated(properties)
        loads = _merge_into_ranges(current.loads, load_paths)
        publish_new_partitions(
            spark, name, replace(current, notes=notes, loads=loads), new_partitions
        )


def _merge_into_ranges(
    ranges: Sequence[Sequence[int]], numbers: Iterable[int]
) -> list[list[int]]:
    """Merge `ranges` and `numbers`, which must not overlap, into the fewest inclusive ranges."""
    merged: list[list[int]] = []
    for first, last in sorted(
        [*map(tuple, ranges), *((number, number) for number in numbers)]
    ):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
