"""Spark session utilities: size thresholds, shared working storage and concurrency."""

from __future__ import annotations

import atexit
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, suppress
from contextvars import ContextVar
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError, Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.petalworks.maxBroadcastBytes"
MAX_UNSPLIT_VALUES_SETTING = "spark.petalworks.maxUnsplitValues"

# Spark's default, the deprecated INT96 timestamp, is slow to read and has no min/max statistics.
PARQUET_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_staged_folders: ContextVar[list[str] | None] = ContextVar(
    "staged_folders", default=None
)
_written_folders: set[str] = set()
_default_ref_counts: Counter[tuple[int, str]] = Counter()
_defaults_lock = threading.Lock()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(64 * 2**20)))


def auto_broadcast_bytes(spark: SparkSession) -> int:
    """Return Spark's auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def max_unsplit_values(spark: SparkSession) -> int:
    """Return the maximum distinct value count for computing running totals in a single task."""
    return int(spark.conf.get(MAX_UNSPLIT_VALUES_SETTING, "250000"))


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to config keys that are unset in the session."""
    with _defaults_lock:
        acquired_keys = [
            k
            for k in defaults
            if _default_ref_counts[id(spark), k] or not spark.conf.get(k, None)
        ]
        for key in acquired_keys:
            _default_ref_counts[id(spark), key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _defaults_lock:
            for key in acquired_keys:
                _default_ref_counts[id(spark), key] -= 1
                if not _default_ref_counts[id(spark), key]:
                    del _default_ref_counts[id(spark), key]
                    spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], object], threads: int = 4
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's code with the tasks that use it, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_working_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder that lasts as long as the
    process. A cluster has to name one, because every executor must be able to read it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="petalworks-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_working_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the working directory, with `purpose` as its name prefix."""
    return f"{get_working_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_staging_dir(spark: SparkSession) -> str:
    """Return a unique directory path for intermediate files.

    It is deleted when the enclosing `temporary_stages` block exits, or otherwise on process exit.
    """
    staging_dir = new_working_path(spark, "stage")
    if (staging_dirs := _staged_folders.get()) is not None:
        staging_dirs.append(staging_dir)
    else:
        atexit.register(_remove_if_reachable, *_hadoop_path(spark, staging_dir))
    return staging_dir


def absolute_path(spark: SparkSession, location: str) -> str:
    """Resolve `location` to the fully qualified URI that a file reader would use."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def has_files(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` exists and is not empty."""
    file_system, path = _hadoop_path(spark, folder)
    return file_system.exists(path) and len(file_system.listStatus(path)) > 0


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an existing file."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.isFile(path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or [] if missing. Not for listing data files."""
    file_system, path = _hadoop_path(spark, folder)
    entries = file_system.listStatus(path) if file_system.exists(path) else ()
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file. Return "" if it is missing or fails its checksum (partial write)."""
    file_system, path = _hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "ChecksumException":
                raise
            return ""


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing content."""
    file_system, path = _hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def write_files(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
    append: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write `df` to `folder`, which must not already exist unless `append` is set."""
    writer = df.write.options(**(options or {}))
    with default_settings(df.sparkSession, PARQUET_MICROS_CONF):
        writer.save(
            folder, file_format, "append" if append else "errorifexists", partition_by
        )
    if not append:
        _written_folders.add(folder)


def remove_owned_dir(spark: SparkSession, folder: str, within: str) -> None:
    """Delete a directory or partition only if this process wrote it and it is under `within`."""
    parent, _, name = folder.rpartition("/")
    is_owned = folder in _written_folders or (
        parent in _written_folders and "=" in name
    )
    if is_owned and folder.startswith(f"{within}/"):
        _remove(spark, folder)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared storage and return a DataFrame that reads it.

    Use this for wide rows that are read in several passes: each pass benefits from column
    pruning, and losing an executor requires only a reread instead of another shuffle.
    """
    spark = df.sparkSession
    staging_dir = new_staging_dir(spark)
    write_files(df, staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the block's staging directories on exit. Write results before leaving the block."""
    staging_dirs: list[str] = []
    token = _staged_folders.set(staging_dirs)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for staging_dir in staging_dirs:
            _remove(spark, staging_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage. Cheaper than `stage` for narrow aggregates."""
    get_working_dir(df.sparkSession)
    return df.checkpoint()


def _remove(spark: SparkSession, folder: str) -> None:
    file_system, path = _hadoop_path(spark, folder)
    file_system.delete(path, True)
    _written_folders.discard(folder)


def _remove_if_reachable(file_system: JavaObject, path: JavaObject) -> None:
    with suppress(Py4JError, OSError):
        file_system.delete(path, True)


def _hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
