"""Input tables for the bundled jobs, each a Parquet file or directory under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petalworks.datasets import FLOWERS
from petalworks.sources.files import ingest_source

READING_SCHEMA = ", ".join(
    [*(f"{m} double" for m in FLOWERS.measures), "target bigint"]
)
_READING_STRING_SCHEMA = ", ".join(
    f"{name} string" for name in (*FLOWERS.measures, "target")
)
_TEXT_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

SCHEMAS = {
    "iris_measurements": (
        "measurement_id bigint, batch_id bigint, site_id bigint, measured_at timestamp, "
        f"received_at timestamp, {READING_SCHEMA}, notes string"
    ),
    "iris_corrections": (
        "correction_id bigint, measurement_id bigint, change_type string, "
        f"corrected_at timestamp, received_at timestamp, {READING_SCHEMA}"
    ),
    "iris_vectors": "sample_id bigint, features array<double>, target bigint",
    "iris_landed": (
        f"{READING_SCHEMA}, species string, _ingestion_timestamp timestamp, "
        "_source string, _source_version string"
    ),
    "iris_csv_lines": _TEXT_LINES_SCHEMA,
    "iris_json_lines": _TEXT_LINES_SCHEMA,
    "iris_field_sheets": f"entry_id bigint, sheet_id bigint, {_READING_STRING_SCHEMA}, remark string",
    "field_sites": "site_id bigint, site_name string, region_name string, habitat string",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, check_every_file: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared.

    Jobs that overwrite stored tables set `check_every_file` to check each file for missing columns.
    """
    path = input_path(data_dir, table_name)
    schema = SCHEMAS.get(table_name)
    return ingest_source(spark, path, schema=schema, check_every_file=check_every_file)
