"""Tests for compaction, format conversion and reattaching tables from another Spark application."""

from __future__ import annotations

import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.compute as pc
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from petalworks import FLOWERS, cli, runtime
from petalworks.functions.literals import create_literal_df
from petalworks.incremental.coverage import SourceChanged
from petalworks.plans import upkeep, upkeep_sql
from petalworks.plans.refresh import LayerRefreshError, Refresh
from petalworks.plans.selections import read_measurements
from petalworks.sources import maintenance, publish
from petalworks.sources.catalog import (
    TableNotes,
    annotate_table,
    pointer_path,
    get_table_metadata,
)
from petalworks.sources.formats import FILE_FORMATS
from petalworks.sources.inputs import READING_SCHEMA
from petalworks.sources.maintenance import compact_files, convert_tables
from petalworks.sources.namespace import open_namespace
from petalworks.sources.publish import append_load, append_loads, overwrite_table
from petalworks.sources.registry import drop_table
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_task_failure,
    collect_rows,
)
from tests.test_layers import RUN_TIME, SOURCE_ROWS

NOTES = TableNotes("Numbers", {"id": "A number"}, {"team": "field"})


@pytest.fixture(scope="module")
def recent_dir(tmp_path_factory) -> str:
    """Write the edge-case tables without the timestamp just before 1970, which ORC cannot store."""
    tables = awkward.tables()
    measured_at = pc.field("measured_at")
    is_null_or_after_epoch = measured_at.is_null() | (
        measured_at > datetime(1970, 1, 1, tzinfo=UTC)
    )
    tables["iris_measurements"] = tables["iris_measurements"].filter(
        is_null_or_after_epoch
    )
    return awkward.write(tmp_path_factory.mktemp("recent"), tables)


def list_table_files(namespace, table="t") -> set[Path]:
    return {Path(urlparse(file).path) for file in namespace.read(table).inputFiles()}


def make_hash_text_df(spark, start, end):
    return spark.range(start, end, 1, 1).selectExpr(
        "id", "sha2(string(id), 256) AS text"
    )


def assert_documented(spark, name):
    metadata = get_table_metadata(spark, name)
    assert (metadata.comment, metadata.columns) == (NOTES.comment, NOTES.columns)
    assert metadata.properties["team"] == "field"


def test_compaction_job_writes_all_rows_to_single_file(spark, awkward_dir, empty_dir):
    result_df = upkeep.compact_table(spark, awkward_dir)
    measurements_df = result_df.drop("stored_file", "file_bytes")
    assert_matches_sql(measurements_df, awkward_dir, "FROM iris_measurements")
    ((file, size),) = result_df.select("stored_file", "file_bytes").distinct().collect()
    assert Path(urlparse(file).path).stat().st_size == size
    assert upkeep.compact_table(spark, empty_dir).collect() == []


def test_late_rows_for_already_loaded_day_raise_error(
    spark, namespace, awkward_dir, tmp_path
):
    awkward.write(
        tmp_path, {"iris_measurements": awkward.tables()["iris_measurements"].slice(1)}
    )
    upkeep.compact_table(spark, str(tmp_path), namespace.schema)
    with pytest.raises(SourceChanged):
        upkeep.compact_table(spark, awkward_dir, namespace.schema)


def test_compaction_merges_and_deletes_only_small_files_and_keeps_load_history(
    spark, namespace
):
    name = namespace.table("t")
    append_loads(make_hash_text_df(spark, 0, 1000), name, F.lit(0))
    large_files = list_table_files(namespace)
    append_loads(make_hash_text_df(spark, 1000, 1040), name, F.col("id") % 8 + 1)
    small_files = list_table_files(namespace) - large_files
    annotate_table(spark, name, NOTES)

    assert len(small_files) == 8 and compact_files(spark, name, file_bytes=100_000)
    files_after = list_table_files(namespace)
    assert (
        large_files < files_after
        and len(files_after) == 2
        and not any(file.exists() for file in small_files)
    )
    append_loads(make_hash_text_df(spark, 1000, 1040), name, F.col("id") % 8 + 1)
    assert not compact_files(spark, name, file_bytes=100_000)
    assert list_table_files(namespace) == files_after
    assert_rows_equal(
        namespace.read("t"), collect_rows(make_hash_text_df(spark, 0, 1040))
    )
    assert_documented(spark, name)


def test_compaction_splits_oversized_file_and_keeps_external_files(
    spark, namespace, tmp_path
):
    df = make_hash_text_df(spark, 0, 4000)
    name = namespace.table("t")
    df.write.parquet(str(tmp_path / "theirs"))
    publish.register_table(spark, name, str(tmp_path / "theirs"), df.schema)
    (external_file,) = list_table_files(namespace)
    assert compact_files(spark, name, file_bytes=50_000) and external_file.exists()
    assert all(
        12_500 < file.stat().st_size <= 100_000 for file in list_table_files(namespace)
    )
    assert_rows_equal(namespace.read("t"), collect_rows(df))


def test_files_from_previous_application_are_listed_not_deleted(
    spark, namespace, monkeypatch
):
    for load_no in (1, 2):
        append_load(spark.range(3), namespace.table("t"), "load_no", load_no)
    previous_files = list_table_files(namespace)
    monkeypatch.setattr(runtime, "_written_folders", set())
    assert compact_files(spark, namespace.table("t"))
    stale_dirs = maintenance.find_unreferenced_dirs(spark, namespace.table("t"))
    assert {Path(urlparse(uri).path) for uri in stale_dirs} == {
        file.parent for file in previous_files
    }
    assert all(file.exists() for file in previous_files)
    assert_rows_equal(
        namespace.read("t"), [(n, load_no) for n in range(3) for load_no in (1, 2)]
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda ns: compact_files(ns.spark, ns.table("t")),
        lambda ns: convert_tables(ns, "orc"),
    ],
    ids=["compaction", "conversion"],
)
def test_failed_rewrite_leaves_all_tables_unchanged(
    spark, namespace, monkeypatch, change
):
    def fail_on_second_table(df, name, *args):
        return publish.write_version(
            with_task_failure(df) if name.endswith(".t") else df, name, *args
        )

    for table in ("a", "t"):
        overwrite_table(spark.range(0, 6, 1, 3), namespace.table(table))
    files_before = list_table_files(namespace, "a"), list_table_files(namespace)
    monkeypatch.setattr(maintenance, "write_version", fail_on_second_table)
    with pytest.raises(PySparkException, match="made up"):
        change(namespace)
    assert (
        list_table_files(namespace, "a"),
        list_table_files(namespace),
    ) == files_before
    assert_rows_equal(namespace.read("t"), zip(range(6)))


def test_migration_job_preserves_values(spark, namespace, recent_dir):
    result_df = upkeep.migrate_table_format(spark, recent_dir, namespace.schema)
    assert_matches_sql(result_df, recent_dir, upkeep_sql.FORMATS_AND_SIZES)
    assert_matches_sql(namespace.read("readings"), recent_dir, "FROM iris_measurements")
    for table in namespace.attach():
        assert {file.suffix for file in list_table_files(namespace, table)} == {".orc"}


def test_migration_job_on_empty_tables(spark, empty_dir):
    result_df = upkeep.migrate_table_format(spark, empty_dir)
    assert_matches_sql(result_df, empty_dir, upkeep_sql.FORMATS_AND_SIZES)


def test_conversion_preserves_metadata_partitions_and_loads_and_enforces_format(
    spark, namespace
):
    days_df = spark.range(4).selectExpr("id", "date_from_unix_date(int(id)) AS day")
    publish.replace_partitions(days_df, namespace.table("days"), "day")
    append_load(spark.range(2), namespace.table("t"), "load_no", 1)
    annotate_table(spark, namespace.table("t"), NOTES)
    convert_tables(namespace, "orc")
    for load_no in (1, 2):
        append_load(spark.range(1), namespace.table("t"), "load_no", load_no)
    publish.replace_partitions(days_df.limit(1), namespace.table("days"), "day")
    assert_rows_equal(namespace.read("t"), [(0, 1), (1, 1), (0, 2)])
    assert_rows_equal(namespace.read("days"), collect_rows(days_df))
    assert {
        file.suffix
        for file in list_table_files(namespace) | list_table_files(namespace, "days")
    } == {".orc"}
    assert_documented(spark, namespace.table("t"))
    with pytest.raises(ValueError, match="convert them first"):
        open_namespace(spark, namespace.schema, table_format="parquet")


def test_conversion_keeps_original_table_on_value_mismatch(
    spark, namespace, monkeypatch
):
    def write_with_incremented_ids(df, *args):
        return publish.write_version(df.withColumn("id", F.col("id") + 1), *args)

    overwrite_table(spark.range(3), namespace.table("t"))
    monkeypatch.setattr(maintenance, "write_version", write_with_incremented_ids)
    with pytest.raises(ValueError, match="would change values"):
        convert_tables(namespace, "orc")
    assert_rows_equal(namespace.read("t"), zip(range(3)))


@pytest.mark.parametrize("table_format", FILE_FORMATS)
def test_supported_formats_preserve_values(spark, namespace, recent_dir, table_format):
    df = read_measurements(spark, recent_dir)
    overwrite_table(df, namespace.table("t"), table_format=table_format)
    assert_matches_sql(namespace.read("t"), recent_dir, "FROM iris_measurements")


@pytest.mark.parametrize("table_format", ["csv", "JSON", "orc"])
def test_lossy_formats_are_rejected(spark, namespace, awkward_dir, table_format):
    df = read_measurements(spark, awkward_dir)
    name = namespace.table("t")
    overwrite_table(df, name)
    with pytest.raises((ValueError, PySparkException), match="would change"):
        overwrite_table(df, name, table_format=table_format)
    with pytest.raises((ValueError, PySparkException), match="would change"):
        convert_tables(namespace, table_format)
    assert_matches_sql(namespace.read("t"), awkward_dir, "FROM iris_measurements")


def test_attach_restores_types_and_metadata_and_skips_dropped_tables(spark, namespace):
    df = spark.range(3).selectExpr("id", "array(float(id)) AS sizes", "1.50 AS price")
    for table in ("t", "dropped"):
        overwrite_table(df, namespace.table(table))
    annotate_table(spark, namespace.table("t"), NOTES)
    drop_table(spark, namespace.table("dropped"))
    namespace.detach()
    assert not spark.catalog.tableExists(namespace.table("t"))
    assert namespace.attach() == ["t"]
    assert namespace.read("t").dtypes == df.dtypes
    assert_rows_equal(namespace.read("t"), collect_rows(df))
    assert_documented(spark, namespace.table("t"))


def test_truncated_pointer_file_falls_back_to_previous_version(spark, namespace):
    for row_count in (1, 2):
        overwrite_table(spark.range(row_count), namespace.table("t"))
    latest_pointer = Path(
        urlparse(pointer_path(spark, namespace.table("t"))).path + ".1.json"
    )
    # Truncate the pointer file to simulate a crash mid-write.
    latest_pointer.write_text(latest_pointer.read_text()[:50])
    namespace.attach()
    assert namespace.read("t").count() == 1


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_layer_task_with_missing_input_fails_without_writing(namespace, layer):
    with pytest.raises(LayerRefreshError):
        cli.main(["layer", layer, "--schema", namespace.schema])
    assert namespace.attach() == []


def test_new_application_resumes_refresh_after_silver_failure(
    spark, namespace, tmp_path
):
    class FailingSilverRefresh(Refresh):
        def store(self, table, df, metadata):
            return super().store(
                table, with_task_failure(df) if table == "silver_iris" else df, metadata
            )

    source_df = create_literal_df(spark, SOURCE_ROWS, READING_SCHEMA)
    Refresh(namespace, FLOWERS, RUN_TIME).run(source_df, "test")
    failed_namespace = open_namespace(
        spark, location=str(tmp_path / "garden"), table_format="orc"
    )
    with pytest.raises(LayerRefreshError):
        FailingSilverRefresh(failed_namespace, FLOWERS, RUN_TIME).run(source_df, "test")

    driver_script = (
        f"import sys; sys.path.insert(0, {str(Path(cli.__file__).parents[1])!r});"
        "from pyspark.sql import SparkSession; from petalworks.cli import main;"
        "SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.shuffle.partitions', '2').getOrCreate(); main()"
    )
    resume_args = [
        "resume",
        "--schema",
        failed_namespace.schema,
        "--location",
        failed_namespace.location,
    ]
    command = [sys.executable, "-c", driver_script, *resume_args]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    assert failed_namespace.attach() == sorted(FLOWERS.tables)
    for table in FLOWERS.tables:
        assert_rows_equal(
            failed_namespace.read(table), collect_rows(namespace.read(table))
        )
        assert {file.suffix for file in list_table_files(failed_namespace, table)} == {
            ".orc"
        }
