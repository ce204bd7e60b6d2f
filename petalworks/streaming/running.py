"""Helpers for starting streaming writes to tables and replaying historical data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from petalworks.functions.instants import period_conditions
from petalworks.runtime import (
    default_settings,
    has_files,
    new_staging_dir,
    temporary_stages,
    write_files,
)
from petalworks.sources.publish import table_dir
from petalworks.sources.registry import get_stored_table

BatchHandler = Callable[[DataFrame, int], None]

_NUM_BUCKETS = 32
# State is never evicted, so store it on disk with RocksDB instead of on the heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in `path` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def create_stream_writer(
    stream: DataFrame, table: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints in the table directory, keeping checkpoint and data together.

    With a `trigger_interval`, such as '5 minutes', the query keeps running. Without one, it
    processes the available data and stops.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", _checkpoint_path(stream.sparkSession, table)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_update_query(
    stream: DataFrame, table: str, handler: BatchHandler, trigger_interval: str | None
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `handler`, which applies them to `table`."""
    spark = stream.sparkSession
    checkpoint_dir = _checkpoint_path(spark, table)
    if (
        has_files(spark, f"{checkpoint_dir}/commits")
        and get_stored_table(spark, table) is None
    ):
        raise ValueError(
            f"{table} was dropped; resuming {checkpoint_dir} would lose its rows"
        )
    return (
        create_stream_writer(stream, table, trigger_interval)
        .outputMode("update")
        .foreachBatch(handler)
        .start()
    )


def start_deduplicated_query(
    stream: DataFrame, table: str, handler: BatchHandler, trigger_interval: str | None
) -> StreamingQuery:
    """Deduplicate `stream` and pass each row to `handler` in the batch where it first appears.

    There is no watermark, since duplicates can arrive arbitrarily late: a row is new if it is not
    in the state store, regardless of time. Rows are first deduplicated within buckets of input
    partitions, which spreads a hot key across that many tasks.
    """
    # The state store compares keys bitwise, so normalize signed zeros and NaNs.
    normalized_floats = {
        name: F.nanvl(stream[name] + 0.0, F.lit(math.nan)).cast(dtype)
        for name, dtype in stream.dtypes
        if dtype in ("float", "double")
    }
    deduplicated_df = (
        stream.withColumns(normalized_floats)
        .withColumn("_lane", F.spark_partition_id() % _NUM_BUCKETS)
        .dropDuplicates()
        .drop("_lane")
        .dropDuplicates()
    )
    with default_settings(stream.sparkSession, _ROCKSDB_STATE_CONF):
        return start_update_query(deduplicated_df, table, handler, trigger_interval)


def replay_in_batches(
    df: DataFrame,
    arrival_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `df` through a streaming query in similarly sized batches split by `arrival_column`.

    `start_query` is called per batch, and its query must stop once caught up, like a scheduled run.
    """
    with temporary_stages(df.sparkSession):
        landing_dir = new_staging_dir(df.sparkSession)
        for period_filter in period_conditions(
            arrival_column, _quantile_boundaries(df, arrival_column, num_batches)
        ):
            write_files(df.filter(period_filter), landing_dir, append=True)
            start_query(
                read_parquet_stream(df.sparkSession, landing_dir, df.schema)
            ).awaitTermination()


def _checkpoint_path(spark: SparkSession, table: str) -> str:
    return f"{table_dir(spark, table)}/_progress"


def _quantile_boundaries(
    df: DataFrame, time_column: str, num_periods: int
) -> Sequence[datetime]:
    seconds_df = df.select(F.unix_seconds(time_column).alias("seconds"))
    quantiles = seconds_df.approxQuantile(
        "seconds", [i / num_periods for i in range(1, num_periods)], 0.01
    )
    return [datetime.fromtimestamp(quantile, UTC) for quantile in quantiles]
