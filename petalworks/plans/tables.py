"""Jobs that read, annotate and inspect tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalworks.operators import ordering
from petalworks.plans.selections import MEASURES, read_landed, read_measurements
from petalworks.sources import catalog
from petalworks.sources.catalog import TableNotes
from petalworks.sources.inputs import input_path
from petalworks.sources.namespace import Namespace, open_namespace
from petalworks.sources.publish import overwrite_table, register_table

# Not every collection measures stems, so commenting on a missing column only triggers a warning.
LANDED_METADATA = TableNotes(
    comment="Raw flower readings",
    columns={
        **dict.fromkeys(
            [*MEASURES, "stem_length_cm"], "Collector's reading (cm ± 0.1)"
        ),
        "target": "Class code",
        "species": "Class name",
    },
    properties={"layer": "bronze", "version": "1.0"},
    strict=False,
)
REPORTED_INPUTS = ("iris_measurements", "iris_landed", "iris_vectors")


def ingest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw main source with its declared schema."""
    return read_measurements(spark, data_dir)


def scan_table(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Register the landed data in the catalog and read it back by qualified name."""
    qualified_name = _register_input_table(
        open_namespace(spark, schema), data_dir, "iris_landed"
    )
    return catalog.scan_table(spark, qualified_name)


def annotate_table(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Write the landed data to a table, annotate it, and return its catalog metadata."""
    table = open_namespace(spark, schema).table("iris_landed")
    overwrite_table(read_landed(spark, data_dir), table)
    catalog.annotate_table(spark, table, LANDED_METADATA)
    return catalog.table_annotations(spark, table, list(LANDED_METADATA.properties))


def table_report(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Register the main inputs in the catalog and report their columns, types and sizes."""
    namespace = open_namespace(spark, schema)
    return catalog.table_report(
        spark, [_register_input_table(namespace, data_dir, t) for t in REPORTED_INPUTS]
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten landed rows, reading only as much data as needed."""
    return ordering.preview(read_landed(spark, data_dir))


def _register_input_table(namespace: Namespace, data_dir: str, table: str) -> str:
    """Register an input's files as an external table without copying them."""
    spark = namespace.spark
    path = input_path(data_dir, table)
    register_table(spark, namespace.table(table), path, spark.read.parquet(path).schema)
    return namespace.table(table)
