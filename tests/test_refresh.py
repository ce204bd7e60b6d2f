"""Tests for layer table refreshes, recovery from partial failures, and the CLI."""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from petalworks import FLOWERS, cli
from petalworks.functions.literals import create_literal_df
from petalworks.operators import layers as layer_steps
from petalworks.operators.ordering import RangeBuckets
from petalworks.operators.reconciliation import ReconciliationError, reconcile_layers
from petalworks.plans import layers, steps
from petalworks.plans.refresh import REPORT_PROPERTY, LayerRefreshError, Refresh
from petalworks.runtime import stage
from petalworks.sources.catalog import SIZE_REPORT_PROPERTY, table_properties
from petalworks.sources.files import MissingColumnsError
from petalworks.sources.inputs import READING_SCHEMA
from petalworks.sources.namespace import open_namespace
from tests.support import assert_rows_equal, with_task_failure, collect_rows
from tests.test_execution import final_plan
from tests.test_layers import RUN_TIME, SOURCE_ROWS

HEADER = ",".join([*FLOWERS.measures, "target"])


@pytest.fixture(scope="module")
def source(spark):
    return create_literal_df(spark, SOURCE_ROWS, READING_SCHEMA)


@pytest.fixture(scope="module")
def uninterrupted(spark, source):
    namespace = open_namespace(spark)
    Refresh(namespace, FLOWERS, RUN_TIME).run(source, "test")
    return namespace


def test_tables_and_columns_have_comments(spark, uninterrupted):
    for table in FLOWERS.tables:
        assert spark.catalog.getTable(uninterrupted.table(table)).description
    for table in (FLOWERS.bronze_table, FLOWERS.silver_table, FLOWERS.features_table):
        assert all(
            field.metadata["comment"] for field in uninterrupted.read(table).schema
        )


def test_resume_after_silver_failure_matches_uninterrupted_refresh(
    namespace, source, uninterrupted
):
    class FailingSilverRefresh(Refresh):
        def store(self, table, df, metadata):
            return super().store(
                table, with_task_failure(df) if table == "silver_iris" else df, metadata
            )

    Refresh(namespace, FLOWERS, datetime(2025, 7, 1, tzinfo=UTC)).run(
        source.limit(3), "test"
    )
    with pytest.raises(LayerRefreshError) as exc_info:
        FailingSilverRefresh(namespace, FLOWERS, RUN_TIME).run(source, "test")
    assert exc_info.value.table == "silver_iris"
    assert [namespace.read(table).count() for table in FLOWERS.tables] == [8, 2, 1, 2]

    bronze_files = namespace.read("bronze_iris").inputFiles()
    Refresh(namespace, FLOWERS).resume()
    assert namespace.read("bronze_iris").inputFiles() == bronze_files
    for table in FLOWERS.tables:
        assert_rows_equal(
            namespace.read(table), collect_rows(uninterrupted.read(table))
        )


def test_resume_after_completed_refresh_writes_nothing(uninterrupted):
    files_before = [uninterrupted.read(table).inputFiles() for table in FLOWERS.tables]
    Refresh(uninterrupted, FLOWERS).resume()
    assert [
        uninterrupted.read(table).inputFiles() for table in FLOWERS.tables
    ] == files_before


def test_resume_requires_existing_bronze_table(namespace):
    with pytest.raises(ValueError, match="bronze_iris"):
        Refresh(namespace, FLOWERS).resume()


def test_cleaning_logs_data_quality_metrics(namespace, uninterrupted, caplog):
    with caplog.at_level(logging.INFO, "petalworks"):
        Refresh(namespace, FLOWERS).clean_silver(uninterrupted.read("bronze_iris"))
    assert "'species': 1" in caplog.text
    assert "8 loaded, 7 deduplicated, 5 complete" in caplog.text
    assert "sepal_length_cm has mean 4.0" in caplog.text
    assert "holds 5 rows in 19 columns" in caplog.text


def test_silver_stores_cleaning_report_in_table_properties(spark, uninterrupted):
    properties = table_properties(spark, uninterrupted.table("silver_iris"))
    report = json.loads(properties[REPORT_PROPERTY])
    assert (report["loaded"], report["null_counts"]["species"]) == (8, 1)
    assert report["scales"]["sepal_length_cm"] == pytest.approx([4.0, 2.0])


def test_every_layer_stores_size_report_regardless_of_log_level(spark, uninterrupted):
    for table, row_count in zip(FLOWERS.tables, [8, 5, 3, 5], strict=True):
        report = json.loads(
            table_properties(spark, uninterrupted.table(table))[SIZE_REPORT_PROPERTY]
        )
        columns = dict(uninterrupted.read(table).dtypes)
        assert report == {
            "row_count": row_count,
            "column_count": len(columns),
            "columns": columns,
        }


@pytest.mark.parametrize("fault", ["parquet", "parquet among others", "csv", "json"])
def test_source_schema_mismatch_leaves_tables_unchanged(
    uninterrupted, source, tmp_path, fault
):
    file_format = fault.split()[0]
    renamed_df = source.withColumnRenamed("petal_width_cm", "width")
    if fault == "csv":
        source.select(source.columns[::-1]).write.csv(
            str(tmp_path), "append", header=True
        )
    elif fault == "parquet among others":
        for name, df in [("a", source), ("b", renamed_df), ("c", source)]:
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    else:
        renamed_df.write.save(str(tmp_path), file_format, "append")
    files_before = [uninterrupted.read(table).inputFiles() for table in FLOWERS.tables]
    options = [
        "--source",
        str(tmp_path),
        "--format",
        file_format,
        "--schema",
        uninterrupted.schema,
    ]
    with pytest.raises(LayerRefreshError if fault == "csv" else MissingColumnsError):
        cli.main(["refresh", *options])
    assert [
        uninterrupted.read(table).inputFiles() for table in FLOWERS.tables
    ] == files_before


def test_consolidation_rerun_overwrites_tables_and_records_origins(
    spark, namespace, awkward_dir
):
    for _ in range(2):
        clean_count = layers.consolidate_sources(
            spark, awkward_dir, namespace.schema
        ).count()
        bronze_counts = dict(
            namespace.read("bronze_iris").groupBy("origin").count().collect()
        )
        quarantine_counts = dict(
            namespace.read("bronze_iris_quarantine").groupBy("origin").count().collect()
        )
        assert (
            len(bronze_counts) == 6
            and bronze_counts["iris_landed"] == 450
            and bronze_counts["iris_csv_lines"] == 12
        )
        assert (
            quarantine_counts["iris_csv_lines"],
            quarantine_counts["iris_json_lines"],
        ) == (26, 38)
        assert (
            bronze_counts["iris_field_sheets"] + quarantine_counts["iris_field_sheets"]
            == 117
        )
        assert namespace.read("gold_iris_features").count() == clean_count


def test_consolidation_deduplicates_small_input_splits_on_unhashed_key(
    spark, source, monkeypatch
):
    stage_calls = []

    def spy_stage(df):
        stage_calls.append(
            (spark.conf.get("spark.sql.files.maxPartitionBytes"), final_plan(df))
        )
        return stage(df)

    monkeypatch.setattr(layer_steps, "stage", spy_stage)
    bronze = layer_steps.build_bronze_layer(source, FLOWERS, RUN_TIME, "test")
    bronze = bronze.selectExpr("*", "explode(array('b', 'a')) AS origin")
    silver, _ = layer_steps.build_consolidated_silver_layer(bronze, FLOWERS, RUN_TIME)
    assert_rows_equal(
        silver.select("times_seen", "origins"), [(4, "a,b")] + [(2, "a,b")] * 4
    )
    [(max_partition_bytes, plan)] = stage_calls
    assert max_partition_bytes == "8m" and "xxhash64" not in plan
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_record_id_assignment_does_not_shuffle_derived_values(
    spark, namespace, monkeypatch
):
    shuffled_dfs = []
    original_distribute = RangeBuckets.distribute

    def spy_distribute(buckets, df):
        shuffled_dfs.append(df)
        return original_distribute(buckets, df)

    monkeypatch.setattr(RangeBuckets, "distribute", spy_distribute)
    measure_exprs = (
        f"id % {n} / 4D AS {m}" for n, m in zip((7, 11, 13, 17), FLOWERS.measures)
    )
    readings = spark.range(4000).selectExpr(*measure_exprs, "id % 3 AS target")
    Refresh(namespace, FLOWERS).run(readings, "test")
    [shuffled] = (df.toArrow() for df in shuffled_dfs)
    populated_columns = {
        name
        for name in shuffled.column_names
        if shuffled[name].null_count < len(shuffled)
    }
    assert populated_columns == {*FLOWERS.key, "target"}

    preserved_columns = (*FLOWERS.key, *FLOWERS.standardized, *FLOWERS.derived)
    rank_sql = "round(percent_rank() OVER (PARTITION BY species ORDER BY {}), 3)"
    expected_df = namespace.read("silver_iris").selectExpr(
        *preserved_columns, *map(rank_sql.format, FLOWERS.measures)
    )
    features = namespace.read("gold_iris_features").select(
        *preserved_columns, *FLOWERS.percentiles.values()
    )
    assert set(collect_rows(features)) == set(collect_rows(expected_df))


def test_cli_runs_individual_layers_and_table_maintenance(
    namespace, source, tmp_path, capsys
):
    source.write.json(str(tmp_path), "append")
    bronze_options = [
        "--source",
        str(tmp_path),
        "--format",
        "json",
        "--table-format",
        "orc",
    ]
    for command in (
        ["layer", "bronze", *bronze_options],
        ["layer", "silver"],
        ["layer", "gold"],
    ):
        cli.main([*command, "--schema", namespace.schema])
    for table in namespace.attach():
        assert namespace.read(table).inputFiles()[0].endswith(".orc")
    for command in (["convert", "--to", "parquet"], ["compact", "bronze_iris"]):
        cli.main([*command, "--schema", namespace.schema])
        assert "bronze_iris.files" in capsys.readouterr().out
    assert [namespace.read(table).count() for table in FLOWERS.tables] == [8, 5, 3, 5]


@pytest.mark.parametrize("damaged", FLOWERS.tables[1:])
def test_reconciliation_fails_when_layer_is_missing_rows(uninterrupted, damaged):
    layer_dfs = {table: uninterrupted.read(table) for table in FLOWERS.tables}
    layer_dfs[damaged] = layer_dfs[damaged].filter("species != 'virginica'")
    with pytest.raises(ReconciliationError, match="virginica"):
        reconcile_layers(*layer_dfs.values(), FLOWERS)


@pytest.mark.parametrize(
    ("job", "code"),
    [
        (layers.build_gold_summary, "target"),
        (layers.lineitem_gold_summary, "code"),
        (steps.order_rows, "target"),
    ],
)
def test_results_are_sorted_by_class_code(spark, awkward_dir, job, code):
    codes = [row[code] for row in job(spark, awkward_dir).collect()]
    assert codes == sorted(codes)
    assert set(codes) == {0, 1, 2}


def test_cli_refreshes_from_csv_files(namespace, tmp_path, capsys):
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in SOURCE_ROWS
    ]
    (tmp_path / "day.csv").write_text("\n".join([HEADER, *lines, "made-up bad line"]))
    cli.main(
        [
            "refresh",
            "--source",
            str(tmp_path),
            "--format",
            "csv",
            "--schema",
            namespace.schema,
        ]
    )
    assert "gold_iris_features" in capsys.readouterr().out
    tables = (*FLOWERS.tables, "bronze_iris_quarantine")
    assert [namespace.read(table).count() for table in tables] == [8, 5, 3, 5, 1]


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.jobs())
    command = ["run", "null_profile", "--data-dir", awkward_dir]
    cli.main([*command, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
    with pytest.raises(SystemExit):
        cli.main([*command, "--schema", "unused"])
