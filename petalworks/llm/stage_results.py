"""Store pipeline stage results as intermediate outputs or resumable checkpoints."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks.runtime import (
    read_text,
    remove_owned_dir,
    new_staging_dir,
    temporary_stages,
    get_working_dir,
    write_files,
    write_text,
)


class LatestResultStore:
    """Deletes each result once the next is stored, so at most two copies of the corpus exist."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._folder = spark, None

    def stored(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Write the result of `compute` to Parquet and read it back."""
        previous_dir, self._folder = self._folder, new_staging_dir(self._spark)
        result = _materialize_stage(self._spark, compute, self._folder)
        if previous_dir:
            remove_owned_dir(
                self._spark, previous_dir, within=get_working_dir(self._spark)
            )
        return result


class CheckpointStore:
    """Persists every result under `checkpoint_dir` so later runs can reuse completed stages.

    Checkpoints are keyed by the paths, sizes and modification times of the files `input_df` reads,
    so changed input restarts from the first stage. Use a new `checkpoint_dir` if the stages change.
    """

    def __init__(self, input_df: DataFrame, checkpoint_dir: str) -> None:
        self._spark = input_df.sparkSession
        self._folder = f"{checkpoint_dir}/input-{_fingerprint_input_files(input_df)}"

    def stored(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Load the stage's checkpoint if it exists; otherwise run `compute` and save the result."""
        manifest_path = f"{self._folder}/{name}.json"
        if manifest := json.loads(read_text(self._spark, manifest_path) or "null"):
            reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
            return reader.parquet(f"{self._folder}/{manifest['files']}")
        # Use a unique directory per attempt so partial output from a failed one is never read.
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        result = _materialize_stage(
            self._spark, compute, f"{self._folder}/{attempt_dir}"
        )
        manifest = {"files": attempt_dir, "schema": result.schema.jsonValue()}
        write_text(self._spark, manifest_path, json.dumps(manifest))
        return result


def _materialize_stage(
    spark: SparkSession, compute: Callable[[], DataFrame], output_dir: str
) -> DataFrame:
    """Write a stage's result, delete its temporary files and read the result back."""
    with temporary_stages(spark):
        result = compute()
        write_files(result, output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def _fingerprint_input_files(input_df: DataFrame) -> str:
    """Hash all input file metadata without reading data columns or collecting the file list."""
    metadata = input_df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    combined = (
        input_df.select(file_hash.alias("file"))
        .distinct()
        .agg(F.hex(F.bit_xor("file")))
    )
    return combined.first()[0] or "empty"
