"""Table maintenance jobs: file compaction, format migration and per-layer refresh tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.datasets import FLOWERS
from petalworks.functions.instants import period_conditions, utc_date
from petalworks.functions.literals import create_literal_df
from petalworks.incremental.coverage import SourceChanged
from petalworks.plans.increments import TWO_BATCH_CUTOFFS
from petalworks.plans.layers import MAIN_SOURCE
from petalworks.plans.refresh import Refresh
from petalworks.plans.selections import read_measurements
from petalworks.plans.sources import SHEET_SOURCE_OPTIONS, read_sheet_readings
from petalworks.sources.catalog import table_sizes
from petalworks.sources.maintenance import (
    TARGET_FILE_BYTES,
    compact_files,
    convert_tables,
)
from petalworks.sources.namespace import Namespace, open_namespace
from petalworks.sources.publish import append_loads, overwrite_table
from petalworks.sources.registry import get_stored_table


def compact_table(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    table: str = "iris_deliveries",
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append one load per day, compact small files, and return rows with their file path and size.

    The latest day is appended again after compaction to simulate a retry, which is a no-op.
    Raises `SourceChanged` if a day's row count has changed since it was loaded.
    """
    namespace = open_namespace(spark, schema)
    source_df = read_measurements(spark, data_dir)
    day = F.unix_date(utc_date("received_at"))
    append_loads(source_df, namespace.table(table), day)
    compact_files(spark, namespace.table(table), file_bytes)
    latest_day = source_df.agg(F.max(day)).first()[0]
    append_loads(source_df.filter(day == latest_day), namespace.table(table), day)
    target_df = namespace.read(table)
    if (
        not source_df.groupBy(day)
        .count()
        .subtract(target_df.groupBy(day).count())
        .isEmpty()
    ):
        raise SourceChanged(
            f"a day of deliveries has changed since it was loaded into {table}"
        )
    return target_df.selectExpr(
        "*", "_metadata.file_path AS stored_file", "_metadata.file_size AS file_bytes"
    )


def migrate_table_format(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    table_format: str = "orc",
) -> DataFrame:
    """Migrate a schema's tables to `table_format`, load more data, and report formats and sizes."""
    namespace = open_namespace(spark, schema)
    refresh = Refresh(namespace, FLOWERS)
    overwrite_table(read_measurements(spark, data_dir), namespace.table("readings"))
    refresh.run(namespace.read("readings"), MAIN_SOURCE)
    stats_before = _get_formats_and_sizes(namespace, "before")

    convert_tables(namespace, table_format)
    sheets_df = read_sheet_readings(spark, data_dir)
    refresh.load_parsed_bronze(
        sheets_df, **SHEET_SOURCE_OPTIONS, tables=("bronze_sheets", "quarantine_sheets")
    )
    output_schema = (
        "phase string, table_name string, table_format string, row_count bigint"
    )
    return create_literal_df(
        spark, stats_before + _get_formats_and_sizes(namespace, "after"), output_schema
    )


def run_layer_tasks(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Refresh from the first batch, then rebuild each layer from all rows as a separate task.

    Returns the table sizes after each task. Every task and size check uses its own session and
    catalog entries. To run the tasks as separate applications, use the `layer` command.
    """
    namespace = open_namespace(spark, schema)
    rows = []
    in_first_batch, _ = period_conditions("received_at", TWO_BATCH_CUTOFFS)

    def read_source(refresh: Refresh) -> DataFrame:
        return read_measurements(refresh.namespace.spark, data_dir)

    tasks = (
        lambda refresh: refresh.run(
            read_source(refresh).filter(in_first_batch), MAIN_SOURCE
        ),
        lambda refresh: refresh.load_bronze(read_source(refresh), MAIN_SOURCE),
        Refresh.clean_silver,
        Refresh.build_gold,
    )
    for task_no, task in enumerate(tasks, start=1):
        with _refresh_in_new_session(namespace) as refresh:
            task(refresh)
        with _refresh_in_new_session(namespace) as reader:
            rows += [(task_no, *size) for size in reader.sizes().collect()]
    output_schema = "task_no int, table_name string, row_count bigint, column_count int"
    return create_literal_df(spark, rows, output_schema)


@contextmanager
def _refresh_in_new_session(home: Namespace) -> Iterator[Refresh]:
    home.detach()
    yield Refresh(replace(home, spark=home.spark.newSession()).create(), FLOWERS)


def _get_formats_and_sizes(namespace: Namespace, phase: str) -> list[tuple]:
    spark = namespace.spark
    sizes = table_sizes(spark, list(map(namespace.table, namespace.attach()))).collect()
    return [
        (
            phase,
            name,
            get_stored_table(spark, namespace.table(name)).file_format,
            row_count,
        )
        for name, row_count, _ in sizes
    ]
