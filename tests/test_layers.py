"""Tests for the layer transformations, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks import FLOWERS, DatasetSpec
from petalworks.functions.literals import create_literal_df
from petalworks.operators.cleaning import deduplicate
from petalworks.operators.conform import conform_schema, parse_text_columns
from petalworks.operators.layers import (
    build_bronze_layer,
    build_features_layer,
    build_silver_layer,
    build_summary_layer,
)
from petalworks.operators.moments import standardize
from petalworks.operators.profiling import row_funnel
from petalworks.sources.inputs import READING_SCHEMA
from tests.support import NAN, assert_rows_equal, collect_rows

RUN_TIME = datetime(2025, 8, 1, 6, tzinfo=UTC)
SOURCE_ROWS = [
    (2.0, 1.0, 1.0, 0.5, 0),
    (2.0, 1.0, 1.0, 0.5, 0),
    (2.0, 2.0, 2.0, 1.0, 0),
    (4.0, 3.0, 2.0, 0.0, 0),
    (6.0, 4.0, 3.0, 2.0, 1),
    (6.0, 5.0, 4.0, 2.5, 2),
    (None, 3.0, 1.0, 1.0, 1),
    (5.0, 3.0, 1.0, 1.0, 9),
]


def make_silver_df(spark, rows):
    bronze = build_bronze_layer(
        create_literal_df(spark, rows, READING_SCHEMA), FLOWERS, RUN_TIME, "test"
    )
    return build_silver_layer(bronze, FLOWERS, RUN_TIME)


@pytest.fixture(scope="module")
def silver_and_report(spark):
    return make_silver_df(spark, SOURCE_ROWS)


def test_cleaning_reports_row_counts_null_counts_and_scales(silver_and_report):
    _, report = silver_and_report
    assert (report.loaded, report.deduplicated, report.complete) == (8, 7, 5)
    assert list(report.null_counts.values()) == [1, 0, 0, 0, 1]
    assert report.scales["sepal_length_cm"] == pytest.approx((4.0, 2.0))


def test_features_layer_preserves_modified_silver_values(silver_and_report):
    silver, report = silver_and_report
    modified_df = silver.replace({2.0: -7.0, 4.0: None}, subset="sepal_area_cm2")
    modified_df = modified_df.withColumn(
        FLOWERS.standardized[0], silver[FLOWERS.standardized[0]] ** 2
    )
    features = build_features_layer(modified_df, FLOWERS, RUN_TIME, report.scales)
    preserved_columns = (*FLOWERS.key, *FLOWERS.standardized, *FLOWERS.derived)
    assert_rows_equal(
        features.select(*preserved_columns),
        collect_rows(modified_df.select(*preserved_columns)),
    )


def test_features_layer_matches_expected_values(silver_and_report):
    features = build_features_layer(silver_and_report[0], FLOWERS, RUN_TIME)
    actual_df = features.select(
        "record_id",
        "sepal_length_cm_standardized",
        "sepal_area_cm2",
        "sepal_petal_width_ratio",
        "sepal_length_percentile",
        "petal_length_percentile",
        "total_area_cm2",
        "is_setosa",
        "_gold_processed_timestamp",
    )
    assert len(features.columns) == 28
    assert_rows_equal(
        actual_df,
        [
            (1, -1.0, 2.0, 2.0, 0.0, 0.0, 2.5, 1, RUN_TIME),
            (2, -1.0, 4.0, 2.0, 0.0, 0.5, 6.0, 1, RUN_TIME),
            (3, 0.0, 12.0, None, 1.0, 0.5, 12.0, 1, RUN_TIME),
            (4, 1.0, 24.0, 2.0, 0.0, 0.0, 30.0, 0, RUN_TIME),
            (5, 1.0, 30.0, 2.0, 0.0, 0.0, 40.0, 0, RUN_TIME),
        ],
    )


def test_summary_layer_matches_expected_values(silver_and_report):
    summary = build_summary_layer(silver_and_report[0], FLOWERS, RUN_TIME)
    stat_columns = [
        "avg_sepal_length_cm",
        "std_sepal_length_cm",
        "avg_sepal_petal_width_ratio",
    ]
    assert len(summary.columns) == 25
    assert_rows_equal(
        summary.select("target", "record_count", *stat_columns),
        [(0, 3, 2.667, 1.155, 2.0), (1, 1, 6.0, None, 2.0), (2, 1, 6.0, None, 2.0)],
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_single_row_and_zero_divisors_yield_nulls_regardless_of_ansi_mode(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    silver, _ = make_silver_df(spark, [(4.0, 3.0, -0.0, 0.0, 0)])
    assert collect_rows(silver.select(*FLOWERS.standardized, *FLOWERS.ratios)) == [
        (None,) * 6
    ]


def test_z_scores_have_zero_mean_and_unit_stddev_with_large_offset(spark):
    df = spark.range(5000, numPartitions=3).selectExpr(
        "1e9D + id % 97 AS x", "0.1D AS flat"
    )
    stats_df = standardize(df, ["x", "flat"]).agg(
        F.avg("x_standardized"),
        F.stddev("x_standardized"),
        F.count("flat_standardized"),
    )
    assert tuple(stats_df.first()) == pytest.approx((0, 1, 0), abs=1e-6)


def test_layers_support_custom_dataset_spec(spark):
    spec = DatasetSpec(
        name="parcels",
        measures=("net weight", "order"),
        code="size",
        label="size name",
        classes={1: "Small", 5: "King's"},
        ratios={"per item": ("net weight", "order")},
    )
    source = create_literal_df(
        spark,
        [(6, 2, 1), (9, 0, 5), (4, 2, 1)],
        "`net weight` int, order int, size int",
    )
    silver, _ = build_silver_layer(
        build_bronze_layer(source, spec, RUN_TIME, "scale"), spec, RUN_TIME
    )
    features = build_features_layer(silver, spec, RUN_TIME)
    assert_rows_equal(
        features.select("record_id", "per item", "net weight_percentile", "is_king's"),
        [(1, 2.0, 0.0, 0), (2, 3.0, 1.0, 0), (3, None, 0.0, 1)],
    )


def test_deduplicate_compares_keys_with_group_by_semantics(spark):
    keys = [0.0, -0.0, NAN, -NAN, None, None]
    df = create_literal_df(
        spark, zip(keys, range(6, 0, -1), strict=True), "key double, arrival int"
    )
    deduplicated_df = deduplicate(df.repartition(3), ["key"], ["arrival"])
    assert_rows_equal(deduplicated_df, [(0.0, 5), (NAN, 3), (None, 1)])
    assert_rows_equal(
        deduplicate(deduplicated_df, ["key"], ["arrival"]),
        collect_rows(deduplicated_df),
    )
    assert_rows_equal(
        deduplicate(df.select("key"), ["key"], count_as="n"),
        [(0.0, 2), (NAN, 2), (None, 2)],
    )


def test_row_funnel_with_required_non_key_columns(spark):
    df = create_literal_df(
        spark, [(1, "a"), (1, None), (2, None)], "key int, value string"
    )
    expected = [("loaded", 3), ("deduplicated", 2), ("complete", 1)]
    assert_rows_equal(row_funnel(df, ["key"], ["value"]), expected)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("row", [("x", 1), ("1.5", 3_000_000_000)])
def test_conform_schema_raises_on_invalid_cast(spark, configure, ansi, row):
    configure("spark.sql.ansi.enabled", ansi)
    schema = StructType.fromDDL("code int, size double")
    valid_df = create_literal_df(
        spark, [("1.5", 1), (None, None)], "size string, code bigint"
    )
    assert collect_rows(conform_schema(valid_df, schema)) == [(1, 1.5), (None, None)]
    with pytest.raises(PySparkException, match="does not convert"):
        conform_schema(
            create_literal_df(spark, [row], "size string, code bigint"), schema
        ).collect()


def test_strict_parsing_raises_on_invalid_text_in_unselected_column(spark):
    schema = StructType.fromDDL("size double")
    valid_df = create_literal_df(spark, [(" 4.5",), ("",)], "size string")
    assert collect_rows(parse_text_columns(valid_df, schema, strict=True)) == [
        (4.5, ""),
        (None, ""),
    ]
    with pytest.raises(PySparkException, match="invalid values in size"):
        parse_text_columns(
            create_literal_df(spark, [("4,5",)], "size string"), schema, True
        ).count()
