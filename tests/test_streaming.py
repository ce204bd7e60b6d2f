"""Tests that streaming writes are idempotent when a written batch is replayed after a crash."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from petalworks import FLOWERS
from petalworks.functions.literals import create_literal_df
from petalworks.incremental.corrections import open_version_table
from petalworks.incremental.merging import INCREMENT
from petalworks.plans import streams
from petalworks.runtime import read_text, write_files, write_text
from petalworks.sources.inputs import READING_SCHEMA
from petalworks.sources.publish import overwrite_table, table_dir
from petalworks.sources.registry import drop_table
from petalworks.streaming import tables
from petalworks.streaming.running import read_parquet_stream
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("few_partitions")

NOON = datetime(2025, 5, 1, 12, tzinfo=UTC)
SCHEMA = (
    f"measurement_id bigint, {READING_SCHEMA}, corrected_at timestamp, correction_id bigint, "
    "change_type string"
)


def write_and_read_stream(spark, source_dir, ids):
    rows = [(i, float(i), 1.0, 1.0, 1.0, 0, NOON, i, "upsert") for i in ids]
    write_files(create_literal_df(spark, rows, SCHEMA), str(source_dir), append=True)
    return read_parquet_stream(spark, str(source_dir), SCHEMA)


def start_alerts(stream, table, spec):
    scale_rows = [("setosa", [0.0] * 4, [0.1, 0.0, None, 9.0])]
    schema = "species string, means array<double>, stddevs array<double>"
    scales_df = create_literal_df(stream.sparkSession, scale_rows, schema)
    return tables.start_outlier_alerts(
        stream, table, spec, scales_df, "measurement_id", limit=4
    )


start_profile = partial(
    tables.start_hourly_profile, event_time="corrected_at", arrival_time="corrected_at"
)

CASES = {
    "silver": (tables.start_silver, "append_load", "sepal_length_cm", [1.0, 2.0, 3.0]),
    "summary": (tables.start_class_summary, "overwrite_table", "record_count", [3] * 4),
    "profile": (start_profile, "overwrite_table", "total_rows", [7]),
    "alerts": (start_alerts, "append_load", "max_abs_z", [10.0, 20.0, 30.0]),
    "changes": (
        tables.start_corrections,
        "_compact_now_and_then",
        "correction_id",
        [1, 2, 3],
    ),
}


@pytest.mark.parametrize(
    ("start", "sink", "column", "expected"), CASES.values(), ids=list(CASES)
)
def test_batch_replay_is_idempotent(
    spark, namespace, tmp_path, monkeypatch, start, sink, column, expected
):
    def write_then_crash(*args):
        original_sink(*args)
        raise OSError("crash made up for the test")

    def run_stream(ids):
        start(
            write_and_read_stream(spark, tmp_path, ids), namespace.table("t"), FLOWERS
        ).awaitTermination()

    original_sink = getattr(tables, sink)
    run_stream([1, 1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(tables, sink, write_then_crash)
        run_stream([1, 2])
    run_stream([1, 2, 3])
    actual_df = namespace.read("t")
    if start is tables.start_corrections:
        assert_rows_equal(
            actual_df.groupBy(INCREMENT).count(), [(0, 1), (1, 2), (2, 3)]
        )
        actual_df = open_version_table(spark, namespace.table("t"), FLOWERS).read()
    assert_rows_equal(actual_df.select(column), zip(expected))


@pytest.mark.parametrize("case", ["silver", "summary", "alerts"])
def test_clock_rollback_does_not_duplicate_rows(
    spark, namespace, tmp_path, monkeypatch, case
):
    def crash(*_):
        raise OSError("crash made up for the test")

    start, sink, column, expected = CASES[case]
    table = namespace.table("t")
    stream = write_and_read_stream(spark, tmp_path, [1, 2])
    start(stream, table, FLOWERS).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(tables, sink, crash)
        start(
            write_and_read_stream(spark, tmp_path, [1, 2, 3]), table, FLOWERS
        ).awaitTermination()
    offset_log_path = f"{table_dir(spark, table)}/_progress/offsets/1"
    backdated_log, replacement_count = re.subn(
        r'(?<="batchTimestampMs":)\d+', "1000", read_text(spark, offset_log_path)
    )
    write_text(spark, offset_log_path, backdated_log)
    start(stream, table, FLOWERS).awaitTermination()
    assert replacement_count == 1
    assert_rows_equal(namespace.read("t").select(column), zip(expected))


def test_stream_compacts_small_files(spark, namespace, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_COMPACTION", 2)
    for ids in ([1], [1, 2]):
        stream = write_and_read_stream(spark, tmp_path, ids)
        tables.start_silver(stream, namespace.table("t"), FLOWERS).awaitTermination()
    assert len(namespace.read("t").inputFiles()) == 1
    assert_rows_equal(
        namespace.read("t").select("sepal_length_cm", tables.BATCH_ID_COLUMN),
        [(1.0, 0), (2.0, 1)],
    )


def test_running_stream_ingests_new_files(spark, namespace, tmp_path):
    stream = write_and_read_stream(spark, tmp_path, [1, 1])
    table = namespace.table("t")
    query = tables.start_bronze(
        stream, table, FLOWERS, "test", every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert namespace.read("t").count() == 2
        write_and_read_stream(spark, tmp_path, [2])
        query.processAllAvailable()
        assert_rows_equal(
            namespace.read("t").select("sepal_length_cm"), zip([1.0, 1.0, 2.0])
        )
    finally:
        query.stop()


def test_files_per_batch_splits_backlog_into_micro_batches(spark, namespace, tmp_path):
    for ids in ([1], [1], [2]):
        write_and_read_stream(spark, tmp_path, ids)
    stream = read_parquet_stream(spark, str(tmp_path), SCHEMA, files_per_batch=1)
    query = tables.start_silver(stream, namespace.table("t"), FLOWERS)
    query.awaitTermination()
    assert query.lastProgress["batchId"] >= 2
    assert_rows_equal(namespace.read("t").select("sepal_length_cm"), zip([1.0, 2.0]))


def test_stream_reattaches_detached_table_but_rejects_dropped_table(
    spark, namespace, tmp_path
):
    stream = write_and_read_stream(spark, tmp_path, [1])
    table = namespace.table("t")
    tables.start_corrections(stream, table, FLOWERS).awaitTermination()
    namespace.detach()
    tables.start_corrections(
        write_and_read_stream(spark, tmp_path, [2]), table, FLOWERS
    ).awaitTermination()
    assert_rows_equal(namespace.read("t").select("correction_id"), zip([1, 2]))
    drop_table(spark, table)
    with pytest.raises(ValueError, match="would lose its rows"):
        tables.start_corrections(stream, table, FLOWERS)


def test_history_is_not_replayed_into_existing_table(spark, namespace, awkward_dir):
    overwrite_table(spark.range(1), namespace.table("bronze_iris_stream"))
    with pytest.raises(ValueError, match="exists"):
        streams.stream_bronze_ingest(spark, awkward_dir, namespace.schema)
