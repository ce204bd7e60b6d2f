"""Table maintenance that leaves rows unchanged: compaction, format conversion and retention."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from petalworks.functions.literals import identifier
from petalworks.runtime import has_files, list_dir, remove_owned_dir
from petalworks.sources.catalog import (
    SEGMENT_COLUMN,
    pointer_dir,
    scan_table_with_segment,
    get_schema_name,
)
from petalworks.sources.formats import require_file_format, set_schema_format
from petalworks.sources.namespace import Namespace
from petalworks.sources.pointers import list_pointers, read_pointer
from petalworks.sources.publish import table_dir, write_version
from petalworks.sources.registry import StoredTable, publish_tables, get_stored_table

TARGET_FILE_BYTES = 128 * 2**20

_STREAM_METADATA_DIR = "_spark_metadata"


class _FileStats(NamedTuple):
    """Count and size statistics for the data files in one directory."""

    number: int = 0
    total_bytes: int = 0
    largest_bytes: int = 0

    def suit(self, file_bytes: int, spare_files: int = 0) -> bool:
        """Return whether the file sizes are acceptable for the target size `file_bytes`.

        No file may exceed twice the target, and the average must be at least a quarter of it,
        with `spare_files` subtracted from the file count.
        """
        meets_min_size = (
            self.total_bytes >= (max(self.number, 1) - spare_files) * file_bytes / 4
        )
        return meets_min_size and self.largest_bytes <= 2 * file_bytes


def compact_files(
    spark: SparkSession,
    name: str,
    file_bytes: int = TARGET_FILE_BYTES,
    remove_replaced: bool = True,
) -> bool:
    """Rewrite small or oversized files to about `file_bytes`; return whether any were rewritten.

    Loads with acceptable file sizes are skipped, and the load history is preserved. After the new
    files are published, the replaced files are deleted if this application wrote them. Disable
    `remove_replaced` if queries may still be reading them. Use `find_unreferenced_dirs` to list
    the directories left behind.
    """
    table = _require_stored_table(spark, name)
    if table.partition_column not in (None, SEGMENT_COLUMN):
        raise ValueError(
            f"{name} is partitioned by {table.partition_column}; rewrite those parts"
        )
    attempted_plans = set()
    # Merged files compress better, so output sizes are unknown up front and may need another pass.
    while candidates := _select_compaction_candidates(
        _get_file_stats_by_dir(spark, name, table), file_bytes
    ):
        dir_stats = candidates.values()
        num_partitions = max(
            math.ceil(sum(stats.total_bytes for stats in dir_stats) / file_bytes), 1
        )
        needs_split = any(stats.largest_bytes > 2 * file_bytes for stats in dir_stats)
        if (num_partitions, needs_split) in attempted_plans:
            break
        attempted_plans.add((num_partitions, needs_split))
        df = _scan_dirs(spark, name, table, candidates)
        df = (
            df.repartition(num_partitions)
            if needs_split
            else df.coalesce(num_partitions)
        )
        compacted_dir = write_version(df, name, table.file_format).location
        table = _replace_dirs(table, candidates, compacted_dir)
        publish_tables(spark, {name: table})
        for folder in candidates if remove_replaced else ():
            remove_owned_dir(spark, folder, within=table_dir(spark, name))
    return bool(attempted_plans)


def convert_tables(namespace: Namespace, table_format: str) -> None:
    """Convert all stored tables in a schema to `table_format` and make it the default format.

    Each table is copied from its own files and verified by checksum. Once all copies pass, they
    are published together, preserving table metadata, partitions and load history.
    """
    spark = namespace.spark
    file_format = require_file_format(table_format)
    tables = {
        name: _require_stored_table(spark, name)
        for name in map(namespace.table, namespace.attach())
    }
    converted_tables = {
        name: _convert_table(spark, name, table, file_format)
        for name, table in tables.items()
        if table.file_format != file_format
    }
    publish_tables(spark, converted_tables)
    set_schema_format(spark, namespace.name, file_format)


def find_unreferenced_dirs(spark: SparkSession, name: str) -> list[str]:
    """Return a table's data directories that are no longer referenced by any table in its schema.

    Pass these to the storage retention tooling once no query or write is using them.
    """
    pointer_root = pointer_dir(spark, get_schema_name(spark, name))
    table_root = table_dir(spark, name)
    records = (
        read_pointer(spark, f"{pointer_root}/{pointer}")
        for pointer in list_pointers(spark, pointer_root)
    )
    referenced_dirs = {
        path
        for r in records
        if r
        for path in (r["location"], *r["partitions"].values())
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced_dirs}
    candidate_dirs = []
    for version_dir in (
        f"{table_root}/{v}" for v in list_dir(spark, table_root) if v.startswith("v-")
    ):
        if version_dir in referenced_parents:
            candidate_dirs += [
                f"{version_dir}/{entry}"
                for entry in list_dir(spark, version_dir)
                if "=" in entry
            ]
        else:
            candidate_dirs.append(version_dir)
    return sorted(set(candidate_dirs) - referenced_dirs)


def _require_stored_table(spark: SparkSession, name: str) -> StoredTable:
    if (table := get_stored_table(spark, name)) is None:
        raise ValueError(f"there is no table {name}")
    if has_files(spark, f"{table.location}/{_STREAM_METADATA_DIR}"):
        raise ValueError(f"a stream keeps its own list of the files of {name}")
    return table


def _get_file_stats_by_dir(
    spark: SparkSession, name: str, stored: StoredTable
) -> dict[str, _FileStats]:
    """Aggregate file stats per directory from `_metadata` alone, without collecting a file list."""
    dirs_by_segment = (
        stored.partitions if stored.partition_column else {"": stored.location}
    )
    segment = F.col(SEGMENT_COLUMN) if stored.partition_column else F.lit("")
    stats_df = (
        scan_table_with_segment(spark, name)
        .select(segment.alias("segment"), "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy("segment")
        .agg(F.count("*"), F.sum("file_size"), F.max("file_size"))
    )
    stats_by_segment = {
        key: _FileStats(*metrics) for key, *metrics in stats_df.collect()
    }
    return {
        folder: stats_by_segment.get(key, _FileStats())
        for key, folder in dirs_by_segment.items()
    }


def _select_compaction_candidates(
    folders: Mapping[str, _FileStats], file_bytes: int
) -> dict[str, _FileStats]:
    """Select directories to compact, skipping a single small remainder that cannot be merged."""
    candidates = {
        folder: stats for folder, stats in folders.items() if not stats.suit(file_bytes)
    }
    is_single_remainder = len(candidates) == 1 and all(
        s.suit(file_bytes, spare_files=1) for s in candidates.values()
    )
    return {} if is_single_remainder else candidates


def _scan_dirs(
    spark: SparkSession, name: str, stored: StoredTable, folders: Iterable[str]
) -> DataFrame:
    df = scan_table_with_segment(spark, name)
    if stored.partition_column is None:
        return df
    segments = [
        segment for segment, folder in stored.partitions.items() if folder in folders
    ]
    return df.filter(F.col(SEGMENT_COLUMN).isin(segments)).drop(SEGMENT_COLUMN)


def _replace_dirs(
    stored: StoredTable, old_dirs: Iterable[str], new_dir: str
) -> StoredTable:
    if stored.partition_column is None:
        return replace(stored, location=new_dir)
    unchanged_partitions = {
        segment: path
        for segment, path in stored.partitions.items()
        if path not in old_dirs
    }
    return replace(
        stored,
        partitions=unchanged_partitions | {f"merged-{uuid.uuid4().hex}": new_dir},
    )


def _convert_table(
    spark: SparkSession, name: str, stored: StoredTable, file_format: str
) -> StoredTable:
    source_df = scan_table_with_segment(spark, name)
    new_version = write_version(source_df, name, file_format, stored.partition_column)
    partition_roots = {
        folder.rpartition("/")[0] for folder in new_version.partitions.values()
    }
    output_dirs = (
        list(partition_roots) if stored.partition_column else [new_version.location]
    )
    converted_df = (
        spark.read.load(output_dirs, file_format, source_df.schema)
        if output_dirs
        else source_df.limit(0)
    )
    if _checksum(converted_df) != _checksum(source_df):
        raise ValueError(f"{file_format} would change values of {name}")
    return replace(new_version, notes=stored.notes, loads=stored.loads)


def _checksum(df: DataFrame) -> Row:
    """Return the row count and sum of row hashes, which ignores order and needs no row shuffle."""
    columns = [
        F.col(identifier(name)).cast(
            "string" if "map<" in data_type else df.schema[name].dataType
        )
        for name, data_type in df.dtypes
    ]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    return df.agg(F.count("*"), F.sum(row_hash)).first()
