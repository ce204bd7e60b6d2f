"""Parse each raw source of flower readings into typed rows with a validity flag."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks.datasets import FLOWERS
from petalworks.operators.conform import INVALID_COLUMNS, parse_text_columns
from petalworks.operators.layers import ORIGIN, build_bronze_layer
from petalworks.operators.units import rescale_groups
from petalworks.plans.selections import (
    MAX_PLAUSIBLE_CM,
    MEASURES,
    MM_PER_CM,
    read_samples,
)
from petalworks.sources.deliveries import IS_VALID, parse_csv_lines, parse_json_lines
from petalworks.sources.inputs import READING_SCHEMA, read_input

# Source, diagnostic and ID columns passed to `Refresh.load_parsed_bronze` for field sheets.
SHEET_SOURCE_OPTIONS = {
    "origin": "sheet",
    "evidence": (INVALID_COLUMNS, "as_typed"),
    "ids": ("entry_id",),
}


def read_csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV lines, skipping each file's header."""
    lines_df = read_input(spark, data_dir, "iris_csv_lines").filter("line_no != 1")
    return parse_csv_lines(lines_df, StructType.fromDDL(READING_SCHEMA))


def read_json_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON lines."""
    lines_df = read_input(spark, data_dir, "iris_json_lines")
    return parse_json_lines(lines_df, StructType.fromDDL(READING_SCHEMA))


def read_sheet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manual entries, flag them as valid if all values cast, and convert to centimetres.

    A sheet is treated as millimetres if most entries with a measure have an implausibly large one.
    """
    schema = StructType.fromDDL(READING_SCHEMA)
    entries_df = read_input(spark, data_dir, "iris_field_sheets").withColumns(
        {
            "sheet": F.expr("'sheet_' || sheet_id"),
            "as_typed": F.to_json(F.struct(*schema.names)),
        }
    )
    parsed_df = parse_text_columns(entries_df, schema).withColumn(
        IS_VALID, F.col(INVALID_COLUMNS) == ""
    )
    return rescale_groups(parsed_df, "sheet_id", MEASURES, MAX_PLAUSIBLE_CM, MM_PER_CM)


def read_all_sources(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    """Union all six sources in the bronze schema, plus `origin`, `is_sound` and `as_delivered`."""

    def convert_to_bronze(
        df: DataFrame, source_column: str, raw_column: str
    ) -> DataFrame:
        bronze_df = build_bronze_layer(
            df,
            FLOWERS,
            run_time,
            F.col(source_column),
            ids=[IS_VALID, source_column, raw_column],
        )
        return bronze_df.drop(source_column).withColumnRenamed(
            raw_column, "as_delivered"
        )

    def mark_valid(bronze_df: DataFrame) -> DataFrame:
        return bronze_df.selectExpr(
            "*", f"true AS {IS_VALID}", "string(NULL) AS as_delivered"
        )

    measurements_df = read_input(
        spark, data_dir, "iris_measurements", check_every_file=True
    )
    vectors_df = read_samples(spark, data_dir)
    dfs_by_origin = {
        "iris_measurements": mark_valid(
            build_bronze_layer(measurements_df, FLOWERS, run_time, "iris_measurements")
        ),
        "iris_vectors": mark_valid(
            build_bronze_layer(vectors_df, FLOWERS, run_time, "iris_vectors")
        ),
        "iris_csv_lines": convert_to_bronze(
            read_csv_readings(spark, data_dir), "file_name", "line_text"
        ),
        "iris_json_lines": convert_to_bronze(
            read_json_readings(spark, data_dir), "file_name", "line_text"
        ),
        "iris_field_sheets": convert_to_bronze(
            read_sheet_readings(spark, data_dir), "sheet", "as_typed"
        ),
        "iris_landed": mark_valid(
            read_input(spark, data_dir, "iris_landed", check_every_file=True)
        ),
    }
    tagged_dfs = (
        df.withColumn(ORIGIN, F.lit(origin)) for origin, df in dfs_by_origin.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
