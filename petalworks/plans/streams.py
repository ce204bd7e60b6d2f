"""Jobs that replay historical data through streaming queries, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from petalworks.datasets import FLOWERS
from petalworks.functions.predicates import all_finite
from petalworks.incremental.corrections import open_version_table
from petalworks.operators.outliers import compute_class_stats
from petalworks.plans.increments import STATISTICS
from petalworks.plans.merged import STREAMED_CORRECTIONS
from petalworks.plans.selections import MEASURES, read_landed, read_measurements
from petalworks.sources.inputs import read_input
from petalworks.sources.namespace import Namespace, open_namespace
from petalworks.sources.publish import overwrite_table
from petalworks.sources.registry import table_exists
from petalworks.streaming import tables
from petalworks.streaming.running import replay_in_batches

ALERT_Z_THRESHOLD = 4.0


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Stream the raw readings into bronze with exactly-once semantics."""
    start = partial(
        tables.start_bronze, source_name="iris_measurements", ids=["measurement_id"]
    )
    readings_df = _select_readings(spark, data_dir, "measurement_id")
    return _replay_as_stream(
        readings_df, start, open_namespace(spark, schema), "bronze_iris_stream"
    )


def stream_silver_clean(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Stream the readings into silver, keeping the first occurrence of each clean row."""
    readings_df = _select_readings(spark, data_dir)
    namespace = open_namespace(spark, schema)
    silver_df = _replay_as_stream(
        readings_df, tables.start_silver, namespace, "silver_iris_stream"
    )
    return silver_df.select(*FLOWERS.features, "target", "species")


def stream_species_summary(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Maintain per-species statistics over the deduplicated stream of readings."""
    readings_df = _select_readings(spark, data_dir)
    namespace = open_namespace(spark, schema)
    summary_df = _replay_as_stream(
        readings_df, tables.start_class_summary, namespace, "species_summary_stream"
    )
    return summary_df.select("species", "column_name", "record_count", *STATISTICS)


def stream_null_profile(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Maintain hourly counts of nulls, unknown classes and late arrivals in the stream."""
    start = partial(
        tables.start_hourly_profile,
        event_time="measured_at",
        arrival_time="received_at",
    )
    readings_df = _select_readings(spark, data_dir, "measured_at")
    return _replay_as_stream(
        readings_df, start, open_namespace(spark, schema), "hourly_profile"
    )


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Fit per-species statistics on the landed data, then emit one alert per streamed outlier."""
    namespace = open_namespace(spark, schema)
    baseline_df = (
        read_landed(spark, data_dir)
        .filter(all_finite(MEASURES))
        .select(*FLOWERS.key)
        .distinct()
    )
    overwrite_table(
        compute_class_stats(baseline_df, FLOWERS), namespace.table("species_scales")
    )
    start = partial(
        tables.start_outlier_alerts,
        scales=namespace.read("species_scales"),
        reading_id="measurement_id",
        limit=ALERT_Z_THRESHOLD,
    )
    readings_df = _select_readings(spark, data_dir, "measurement_id")
    return _replay_as_stream(readings_df, start, namespace, "outlier_alerts").drop(
        tables.BATCH_ID_COLUMN
    )


def stream_corrections_upsert(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Upsert the latest correction for each reading from an out-of-order change stream."""
    changes_df = read_input(spark, data_dir, "iris_corrections")
    namespace = open_namespace(spark, schema)
    _replay_as_stream(
        changes_df, tables.start_corrections, namespace, STREAMED_CORRECTIONS
    )
    latest_df = open_version_table(
        spark, namespace.table(STREAMED_CORRECTIONS), FLOWERS
    ).read()
    version_columns = ("correction_id", "corrected_at", "is_deleted")
    return latest_df.select("measurement_id", *version_columns, *MEASURES, "target")


def _select_readings(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_measurements(spark, data_dir).select(
        *more, "received_at", *MEASURES, "target"
    )


def _replay_as_stream(
    df: DataFrame,
    start: Callable[..., StreamingQuery],
    namespace: Namespace,
    table: str,
) -> DataFrame:
    """Stream `df` into a new table in `received_at` order and return that table."""
    qualified_name = namespace.table(table)
    if table_exists(namespace.spark, qualified_name):
        raise ValueError(
            f"{qualified_name} exists; replaying history into it would deliver every row twice"
        )
    replay_in_batches(
        df, "received_at", lambda stream_df: start(stream_df, qualified_name, FLOWERS)
    )
    return namespace.read(table)
