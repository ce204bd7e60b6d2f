"""Tests for writing, annotating and reading tables and files."""

from __future__ import annotations

import logging
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks import FLOWERS
from petalworks.functions.literals import create_literal_df
from petalworks.plans import layers, quality, quality_sql, tables
from petalworks.sources import publish, registry
from petalworks.sources.catalog import TableNotes, annotate_table, table_annotations
from petalworks.sources.deliveries import (
    detect_json_schema_drift,
    parse_csv_lines,
    read_lines,
)
from petalworks.sources.files import ingest_source
from petalworks.sources.formats import FILE_FORMATS
from petalworks.sources.maintenance import find_unreferenced_dirs
from petalworks.sources.namespace import Namespace
from petalworks.sources.publish import Destination, overwrite_table
from tests import awkward
from tests.support import assert_rows_equal, with_task_failure, collect_rows, run_sql
from tests.test_execution import local_files


@pytest.fixture
def numbers(spark):
    return spark.range(6).selectExpr("id", "int(id % 3) AS part")


@pytest.mark.parametrize("table_format", FILE_FORMATS)
def test_overwrite_creates_schema_and_replaces_rows_and_columns(
    spark, numbers, table_format
):
    name = f"new_schema_for_{table_format}.numbers"
    overwrite_table(numbers, name, table_format=table_format)
    overwrite_table(
        spark.table(name).selectExpr("'x' || id AS text"),
        name,
        table_format=table_format,
    )
    assert spark.table(name).columns == ["text"]
    assert_rows_equal(spark.table(name), [(f"x{i}",) for i in range(6)])


@pytest.mark.parametrize(
    "write",
    [overwrite_table, lambda df, name: publish.replace_partitions(df, name, "part")],
    ids=["whole table", "partitions"],
)
def test_failed_write_leaves_table_unchanged(namespace, numbers, write):
    write(numbers, namespace.table("t"))
    with pytest.raises(PySparkException, match="made up"):
        write(
            with_task_failure(numbers.withColumn("id", -F.col("id"))),
            namespace.table("t"),
        )
    assert_rows_equal(namespace.read("t"), collect_rows(numbers))


@pytest.mark.parametrize("stop", [OSError, SystemExit])
def test_crash_between_table_renames_loses_no_data(
    namespace, numbers, monkeypatch, stop
):
    def failing_rename(spark, old_name, new_name):
        if (
            old_name.endswith("__incoming")
            or stop is SystemExit
            and old_name.endswith("__outgoing")
        ):
            raise stop("crash made up for the test")
        original_rename(spark, old_name, new_name)

    overwrite_table(numbers, namespace.table("t"))
    original_rename = registry._rename
    with monkeypatch.context() as patch, pytest.raises(stop, match="made up"):
        patch.setattr(registry, "_rename", failing_rename)
        overwrite_table(numbers.limit(1), namespace.table("t"))

    # An error rolls back immediately. If the process is killed, the next table lookup rolls back.
    assert stop is OSError or registry.table_exists(
        namespace.spark, namespace.table("t")
    )
    assert namespace.read("t").count() == 6
    overwrite_table(numbers.limit(2), namespace.table("t"))
    assert namespace.read("t").count() == 2


def test_overwritten_files_stay_readable_and_are_listed_as_unreferenced(
    namespace, numbers
):
    overwrite_table(numbers, namespace.table("t"))
    previous_df = namespace.read("t")
    overwrite_table(numbers.limit(1), namespace.table("t"))
    assert previous_df.count() == 6
    stale_dirs = find_unreferenced_dirs(namespace.spark, namespace.table("t"))
    assert set(namespace.spark.read.parquet(*stale_dirs).inputFiles()) == set(
        previous_df.inputFiles()
    )


def test_overwritten_managed_table_is_kept_under_another_name(
    spark, namespace, numbers
):
    numbers.write.saveAsTable(namespace.table("t"))
    overwrite_table(numbers.limit(1), namespace.table("t"))
    names = [table.name for table in spark.catalog.listTables(namespace.schema)]
    assert sorted(namespace.read(name).count() for name in names) == [1, 6]


def test_replace_partitions_preserves_files_of_other_partitions(
    spark, numbers, tmp_path
):
    namespace = Namespace(
        spark, "odd_location", location=str(tmp_path / "a b%20é")
    ).create()
    publish.replace_partitions(numbers, namespace.table("t"), "part")
    untouched_files = namespace.read("t").filter("part != 1").inputFiles()
    updates_df = create_literal_df(spark, [(10, 1), (11, 7)], "id bigint, part int")
    publish.replace_partitions(updates_df, namespace.table("t"), "part")
    assert_rows_equal(
        namespace.read("t"), [(0, 0), (3, 0), (2, 2), (5, 2), (10, 1), (11, 7)]
    )
    assert set(untouched_files) < set(namespace.read("t").inputFiles())


def test_split_overwrites_both_tables_even_if_one_is_empty(namespace, numbers):
    low = Destination(namespace.table("low"), ["id"])
    high = Destination(namespace.table("high"), ["part"])
    publish.split_into_tables(numbers, F.expr("nullif(id, 0) < 3"), low, high)
    assert_rows_equal(namespace.read("low"), zip([1, 2]))
    assert_rows_equal(namespace.read("high"), zip([0, 0, 1, 2]))
    publish.split_into_tables(numbers, F.lit(True), low, high)
    assert (namespace.read("low").count(), namespace.read("high").count()) == (6, 0)


@pytest.mark.parametrize("step", ["_rename", "write_pointer"])
def test_split_failure_between_table_swaps_rolls_back_both_tables(
    namespace, numbers, monkeypatch, step
):
    def fail_on_second_table(spark, name_or_path, *args):
        if name_or_path.endswith(("high__incoming", "/high")):
            raise OSError("crash made up for the test")
        original_step(spark, name_or_path, *args)

    low, high = (Destination(namespace.table(name), ["id"]) for name in ("low", "high"))
    publish.split_into_tables(numbers, F.col("id") < 2, low, high)
    original_step = getattr(registry, step)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(registry, step, fail_on_second_table)
        publish.split_into_tables(numbers, F.col("id") < 5, low, high)
    for _ in range(2):
        assert (namespace.read("low").count(), namespace.read("high").count()) == (2, 4)
        namespace.detach()
        namespace.attach()


def test_annotations_are_stored_verbatim_and_idempotently(spark, namespace, numbers):
    text = "it's \\ ${x} ±"
    name = namespace.table("t")
    metadata = TableNotes(text, {"id": text}, {"note": text})
    expected = [
        ("table", "comment", text),
        ("property", "note", text),
        ("column", "id", text),
    ]
    expected.append(("column", "part", None))
    overwrite_table(numbers, name, metadata)
    assert_rows_equal(table_annotations(spark, name, ["note"]), expected)

    overwrite_table(numbers, name)
    for _ in range(2):
        annotate_table(spark, name, metadata)
        assert_rows_equal(table_annotations(spark, name, ["note"]), expected)
    assert_rows_equal(namespace.read("t"), collect_rows(numbers))


def test_strict_comment_on_missing_column_fails_before_any_change(
    spark, namespace, numbers
):
    name = namespace.table("t")
    metadata = TableNotes("new", {"stem": "Missing"})
    overwrite_table(numbers, name)
    with pytest.raises(ValueError, match="stem"):
        annotate_table(spark, name, metadata)
    with pytest.raises(ValueError, match="stem"):
        overwrite_table(numbers.limit(1), name, metadata)
    assert (namespace.read("t").count(), spark.catalog.getTable(name).description) == (
        6,
        None,
    )


def test_annotation_job_warns_on_missing_column(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING, "petalworks"):
        annotations_df = tables.annotate_table(spark, awkward_dir)
    assert "stem_length_cm" in caplog.text
    assert_rows_equal(
        annotations_df,
        [
            ("table", "comment", "Raw flower readings"),
            ("property", "layer", "bronze"),
            ("property", "version", "1.0"),
            *(
                ("column", m, "Collector's reading (cm ± 0.1)")
                for m in FLOWERS.measures
            ),
            ("column", "target", "Class code"),
            ("column", "species", "Class name"),
            *(
                ("column", c, None)
                for c in ("_ingestion_timestamp", "_source", "_source_version")
            ),
        ],
    )


def test_preview_returns_ten_rows_from_table(spark, awkward_dir, empty_dir):
    preview_counts = Counter(
        map(repr, collect_rows(tables.preview(spark, awkward_dir)))
    )
    table_counts = Counter(
        map(repr, collect_rows(run_sql(awkward_dir, "FROM iris_landed")))
    )
    assert preview_counts.total() == 10
    assert preview_counts <= table_counts
    assert tables.preview(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_files_round_trip_with_declared_or_inferred_schema(
    spark, tmp_path, file_format
):
    df = create_literal_df(
        spark, [(1.5, "a,b"), (None, "é")], "size double, text string"
    )
    path = str(tmp_path / "files")
    df.write.save(path, file_format, header=True)
    for schema in (df.schema, None):
        ingested_df = ingest_source(spark, path, file_format, schema)
        assert ingested_df.dtypes == df.dtypes
        assert_rows_equal(ingested_df, collect_rows(df))


def test_csv_read_fails_on_reordered_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("width,length\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        ingest_source(spark, str(tmp_path), "csv", "length int, width int").collect()


def test_missing_column_fails_only_when_referenced(spark, numbers, tmp_path):
    numbers.write.parquet(str(tmp_path), "append")
    df = ingest_source(spark, str(tmp_path), schema="id long, width double")
    assert_rows_equal(df.select("id"), zip(range(6)))
    with pytest.raises(PySparkException, match="lacks the declared columns width"):
        df.filter("width IS NOT NULL").count()


def test_all_null_and_partition_columns_are_not_reported_missing(spark, tmp_path):
    path = str(tmp_path / "files")
    df = create_literal_df(
        spark, [(None, "a b[1]%"), (1.5, "c")], "size double, site string"
    )
    df.write.parquet(path, partitionBy="site")
    ingested_df = ingest_source(spark, path, schema=df.schema, check_every_file=True)
    assert_rows_equal(ingested_df, collect_rows(df))


def test_csv_files_are_parsed_line_by_line(spark, tmp_path):
    # The third line is corrupted on purpose.
    (tmp_path / "a.csv").write_bytes(
        b'size,text\r\n"1.5","x,""y"""\r\n 2,"z\r\nsize,text\r\n'
    )
    lines_df = read_lines(spark, str(tmp_path), header="size,text")
    parsed_df = parse_csv_lines(
        lines_df, StructType.fromDDL("size double, text string")
    )
    assert_rows_equal(
        parsed_df.filter("is_sound").select("file_name", "size", "text"),
        [("a.csv", 1.5, 'x,"y"')],
    )
    assert_rows_equal(
        parsed_df.filter("NOT is_sound").select("line_text"),
        [(' 2,"z',), ("size,text",)],
    )


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        (layers.build_bronze_from_csv, awkward.CSV_LINES),
        (layers.build_bronze_from_json, awkward.JSON_LINES),
    ],
    ids=["csv", "json"],
)
def test_malformed_lines_are_quarantined_unchanged(
    spark, namespace, awkward_dir, job, lines
):
    job(spark, awkward_dir, namespace.schema)
    malformed = lines[lines.index("\t") :]
    expected = [(file, line) for file in ("a b.txt", "ä/%.txt") for line in malformed]
    assert_rows_equal(namespace.read("bronze_iris_quarantine"), expected)


def test_schema_drift_infers_types_from_json_literals(spark):
    values_by_type = {
        "integer": ["1", "-0", "-9223372036854775808"],
        "number": ["1.0", "1e0", "9223372036854775808", "1e999"],
        "string": ['"1"', '"null"'],
        "null": ["null"],
        "boolean": ["true"],
        "array": ["[]"],
        "object": ['{"n": 1}'],
    }
    # The last lines are intentionally invalid.
    lines = [f'{{"n": {v}}}' for values in values_by_type.values() for v in values] + [
        '{"N": 1}',
        "[]",
        '{"n"',
    ]
    rows = [("f", line_no, line) for line_no, line in enumerate(lines, start=1)]
    lines_df = create_literal_df(
        spark, rows, "file_name string, line_no int, line_text string"
    )
    assert_rows_equal(
        detect_json_schema_drift(lines_df, StructType.fromDDL("n bigint")).drop(
            "file_name"
        ),
        [
            ("n", "integer", "ok", 3, 1),
            ("n", "number", "wrong_type", 4, 4),
            ("n", "string", "wrong_type", 2, 8),
            ("n", "null", "ok", 1, 10),
            ("n", "boolean", "wrong_type", 1, 11),
            ("n", "array", "wrong_type", 1, 12),
            ("n", "object", "wrong_type", 1, 13),
            ("n", "absent", "missing", 1, 14),
            ("N", "integer", "undeclared", 1, 14),
        ],
    )


def test_union_of_valid_and_quarantined_rows_equals_source(
    spark, namespace, awkward_dir
):
    quality.quarantine_rejected_rows(spark, awkward_dir, namespace.schema)
    valid_df = namespace.read("iris_kept")
    rejected_df = namespace.read("iris_quarantine").drop("reason")
    assert_rows_equal(
        valid_df.union(rejected_df),
        collect_rows(run_sql(awkward_dir, "FROM iris_measurements")),
    )
    assert (
        valid_df.count()
        == valid_df.select(*FLOWERS.measures, "target").distinct().count()
    )


def test_quality_gate_routes_whole_batches_by_check_result(
    spark, namespace, awkward_dir
):
    quality.batch_quality_gate(spark, awkward_dir, namespace.schema)
    for table, predicate in [
        ("iris_accepted", "accepted"),
        ("iris_held", "NOT accepted"),
    ]:
        batch_ids_sql = f"SELECT batch_id FROM ({quality_sql.BATCH_QUALITY_RESULTS}) WHERE {predicate}"
        expected = run_sql(
            awkward_dir, f"FROM iris_measurements WHERE batch_id IN ({batch_ids_sql})"
        )
        assert expected.num_rows > 0
        assert_rows_equal(namespace.read(table), collect_rows(expected))


def test_file_with_many_narrow_rows_has_multiple_row_groups(spark, namespace):
    narrow_df = spark.range(1_200_000, numPartitions=1).selectExpr("id % 3 AS code")
    overwrite_table(narrow_df, namespace.table("narrow"))
    [file] = local_files(namespace.read("narrow"))
    assert pq.read_metadata(file).num_row_groups == 2


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_session_sets_codec(
    namespace, configure, numbers, chosen, used
):
    if chosen:
        configure("spark.sql.parquet.compression.codec", chosen)
    overwrite_table(numbers, namespace.table("numbers"))
    footers = map(pq.read_metadata, local_files(namespace.read("numbers")))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {used}


def test_split_uses_concurrent_writers_to_avoid_sort(
    spark, namespace, numbers, monkeypatch
):
    writer_limits = []
    original_write = publish.write_version

    def recording_write(*args):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return original_write(*args)

    monkeypatch.setattr(publish, "write_version", recording_write)
    even, odd = (Destination(namespace.table(name), ["id"]) for name in ("even", "odd"))
    publish.split_into_tables(numbers.coalesce(1), F.col("id") % 2 == 0, even, odd)
    assert writer_limits == [3]
    assert_rows_equal(namespace.read("even"), [(0,), (2,), (4,)])
    assert_rows_equal(namespace.read("odd"), [(1,), (3,), (5,)])
