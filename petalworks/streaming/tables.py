"""Streaming queries that each keep one table up to date.

Calling a function again for the same table resumes its query. Replaying a batch after a failure is
idempotent, and late rows are never dropped. `every` is the trigger interval; see
`create_stream_writer`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalworks.functions.predicates import all_finite, all_present
from petalworks.incremental.corrections import get_latest_changes, open_version_table
from petalworks.incremental.merging import IncrementLog
from petalworks.operators.cleaning import has_known_class, filter_valid_rows
from petalworks.operators.features import add_derived, with_label
from petalworks.operators.layers import build_bronze_layer
from petalworks.operators.moments import merge_moments, partial_moments, with_stddev
from petalworks.operators.outliers import find_outlier_rows
from petalworks.runtime import PARQUET_MICROS_CONF, absolute_path, default_settings
from petalworks.sources.catalog import TableNotes, scan_table
from petalworks.sources.formats import guard_against_lossy_write, require_file_format
from petalworks.sources.maintenance import compact_files
from petalworks.sources.publish import (
    append_load,
    resolve_write_format,
    has_load,
    overwrite_table,
    register_table,
    table_dir,
)
from petalworks.sources.registry import get_stored_table
from petalworks.spec import DatasetSpec
from petalworks.streaming.running import (
    start_update_query,
    start_deduplicated_query,
    create_stream_writer,
)

BATCH_ID_COLUMN = "stream_batch"
BATCHES_PER_COMPACTION = 100


def start_bronze(
    stream: DataFrame,
    table: str,
    spec: DatasetSpec,
    source_name: str,
    ids: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append every incoming row to the bronze table with its micro-batch timestamp."""
    spark = stream.sparkSession
    bronze_df = build_bronze_layer(
        stream, spec, F.current_timestamp(), source_name, ids=ids
    )
    output_dir = f"{table_dir(spark, table)}/appended"
    current = get_stored_table(spark, table)
    file_format = (
        current.file_format
        if current
        else require_file_format(resolve_write_format(spark, table))
    )
    if current is None:
        register_table(
            spark, table, output_dir, bronze_df.schema, file_format=file_format
        )
    elif current.location != absolute_path(spark, output_dir):
        raise ValueError(
            f"{table} was not written by a stream, so one cannot append to it"
        )
    with default_settings(spark, PARQUET_MICROS_CONF):
        return create_stream_writer(
            guard_against_lossy_write(bronze_df, file_format), table, every
        ).start(output_dir, file_format)


def start_silver(
    stream: DataFrame, table: str, spec: DatasetSpec, every: str | None = None
) -> StreamingQuery:
    """Append valid, deduplicated rows with their derived product and ratio columns."""

    def append_silver_batch(batch_df: DataFrame, batch: int) -> None:
        silver_df = add_derived(with_label(batch_df, spec), spec)
        _append_batch(
            silver_df.withColumn(spec.code, F.col(spec.code).cast("int")), table, batch
        )

    valid_df = filter_valid_rows(stream, spec, all_present).select(
        *spec.measures, spec.code
    )
    return start_deduplicated_query(valid_df, table, append_silver_batch, every)


def start_class_summary(
    stream: DataFrame, table: str, spec: DatasetSpec, every: str | None = None
) -> StreamingQuery:
    """Maintain count, mean, stddev and range per class and measure over distinct finite rows."""

    def update_summary(batch_df: DataFrame, batch: int) -> None:
        increment_log = IncrementLog.of(batch_df.sparkSession, table)
        if increment_log.contains(batch):
            _evaluate_without_writing(batch_df)
            return
        moments_df = partial_moments(
            with_label(batch_df, spec), [spec.label], spec.measures
        )
        if increment_log.exists:
            moments_df = moments_df.union(
                scan_table(batch_df.sparkSession, table).select(*moments_df.columns)
            )
        summary_df = with_stddev(
            merge_moments(moments_df, [spec.label]).select(*moments_df.columns)
        )
        overwrite_table(
            summary_df, table, TableNotes(properties=increment_log.recording(batch))
        )

    valid_df = filter_valid_rows(stream, spec, all_finite).select(
        *spec.measures, spec.code
    )
    return start_deduplicated_query(valid_df, table, update_summary, every)


def start_hourly_profile(
    stream: DataFrame,
    table: str,
    spec: DatasetSpec,
    event_time: str,
    arrival_time: str,
    late_after: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of rows, nulls, unknown classes and late rows per UTC hour of event time.

    A null event time falls back to the arrival time. The state store holds one row per hour.
    """
    timestamp = F.coalesce(event_time, arrival_time)
    delay_micros = F.unix_micros(arrival_time) - F.unix_micros(timestamp)
    counts = {
        "total_rows": F.count("*"),
        **{
            f"null_{measure}": F.count_if(F.isnull(measure))
            for measure in spec.measures
        },
        f"null_{spec.label}": F.count_if(~has_known_class(spec)),
        "late_rows": F.count_if(delay_micros > late_after // timedelta(microseconds=1)),
    }
    hourly_df = stream.groupBy(F.window(timestamp, "1 hour")).agg(
        *(c.alias(n) for n, c in counts.items())
    )
    profile_df = hourly_df.select(F.col("window.start").alias("hour_start"), *counts)
    writer = create_stream_writer(profile_df, table, every).outputMode("complete")
    return writer.foreachBatch(
        lambda batch_df, _: overwrite_table(batch_df, table)
    ).start()


def start_outlier_alerts(
    stream: DataFrame,
    table: str,
    spec: DatasetSpec,
    scales: DataFrame,
    reading_id: str,
    limit: float,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per reading with a measure whose absolute z-score exceeds `limit`.

    Rows with the same `reading_id` are assumed to be duplicates. `scales` is the output of
    `compute_class_stats`; read it from a stored table so the query resumes with the same values.
    """
    outliers_df = find_outlier_rows(with_label(stream, spec), scales, spec, limit)
    alerts_df = outliers_df.select(reading_id, spec.label, "extreme_count", "max_abs_z")
    return start_deduplicated_query(
        alerts_df,
        table,
        lambda batch_df, batch: _append_batch(batch_df, table, batch),
        every,
    )


def start_corrections(
    stream: DataFrame, table: str, spec: DatasetSpec, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest upsert or delete for each corrected reading; see `open_version_table`."""

    def merge_batch(changes_df: DataFrame, batch: int) -> None:
        open_version_table(changes_df.sparkSession, table, spec).merge(
            get_latest_changes(changes_df, spec), batch
        )
        _compact_now_and_then(changes_df.sparkSession, table, batch)

    return start_update_query(stream, table, merge_batch, every)


def _append_batch(batch_df: DataFrame, table: str, batch: int) -> None:
    if has_load(batch_df.sparkSession, table, batch):
        _evaluate_without_writing(batch_df)
    else:
        append_load(batch_df, table, BATCH_ID_COLUMN, batch)
    _compact_now_and_then(batch_df.sparkSession, table, batch)


def _compact_now_and_then(spark: SparkSession, table: str, batch: int) -> None:
    """Periodically compact small files. The stream does this as it is the table's only writer."""
    if (batch + 1) % BATCHES_PER_COMPACTION == 0:
        compact_files(spark, table, remove_replaced=False)


def _evaluate_without_writing(batch_df: DataFrame) -> None:
    """Run a replayed batch into the noop sink, since streaming state only advances if it runs."""
    batch_df.write.format("noop").mode("append").save()
