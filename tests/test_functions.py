"""Test column expressions and SQL literals."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petalworks.functions.aggregates import covariance_sql, mean_sql, stddev_sql
from petalworks.functions.instants import (
    timestamp_literal,
    period_conditions,
    utc_date,
    utc_month,
)
from petalworks.functions.literals import (
    double_literal,
    identifier,
    create_literal_df,
    text_literal,
)
from petalworks.functions.numeric import floor_to, round_half_up
from petalworks.functions.predicates import (
    all_finite,
    all_strictly_between,
    all_present,
)
from tests.support import INF, NAN, assert_rows_equal, collect_rows

FAST_HYPOTHESIS_SETTINGS = settings(max_examples=5, deadline=None, database=None)


@pytest.mark.parametrize("scale", [-1, 0, 3, 9])
def test_rounding_matches_spark_at_and_near_ties(spark, scale):
    near_ties = "explode(array(id / 1e4D, id * 5e-4D, id * 0.07D * 0.03D, id * 1e5D + 5e-4D)) AS x"
    df = spark.range(-20_000, 20_000).selectExpr(near_ties)
    assert df.filter(round_half_up("x", scale) != F.round("x", scale)).isEmpty()


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.floats() | st.none(), min_size=200, max_size=200))
def test_rounding_matches_spark_on_arbitrary_doubles(spark, values):
    df = create_literal_df(spark, zip(values), "x double")
    assert df.filter(~round_half_up("x", 3).eqNullSafe(F.round("x", 3))).isEmpty()


def test_rounding_uses_decimal_representation(spark):
    df = create_literal_df(spark, [(0.5005,), (-0.5005,), (0.50049,)], "x double")
    assert collect_rows(df.select(round_half_up("x", 3))) == [
        (0.501,),
        (-0.501,),
        (0.5,),
    ]


def test_floor_handles_negative_and_large_values(spark):
    expected = [
        (0.26, 0.25),
        (0.25, 0.25),
        (-1e-30, -0.25),
        (-1.0, -1.0),
        (1e300, 1e300),
    ]
    df = create_literal_df(spark, [pair[:1] for pair in expected], "x double")
    assert collect_rows(df.select("x", floor_to("x", 0.25))) == expected


def test_predicates_distinguish_null_nan_and_infinity(spark):
    df = create_literal_df(spark, zip([1.0, 0.0, None, NAN, -INF]), "x double")
    predicates = (
        all_present(["x"]),
        all_finite(["x"]),
        all_strictly_between(["x"], 0, 20),
    )
    assert collect_rows(df.select(*predicates)) == [
        (True, True, True),
        (True, True, False),
        (False, False, None),
        (True, False, False),
        (True, False, False),
    ]


def test_constant_column_statistics_are_exact_across_partitions(spark):
    df = spark.range(1003, numPartitions=7).selectExpr("0.1D AS x", "double(id) AS y")
    stats_df = df.selectExpr(mean_sql("x"), stddev_sql("x"), covariance_sql("x", "y"))
    assert tuple(stats_df.first()) == (0.1, 0.0, 0.0)


@FAST_HYPOTHESIS_SETTINGS
@given(st.lists(st.text(), min_size=20, max_size=20))
def test_text_literals_round_trip(spark, texts):
    texts = [
        *texts,
        "it's",
        "\\'; --",
        "${spark.master}",
        "100\\%",
        "\\u0041",
        ":name ?",
    ]
    assert (
        spark.sql(f"SELECT array({', '.join(map(text_literal, texts))})").first()[0]
        == texts
    )


def test_double_literals_and_identifiers_round_trip(spark):
    values = [0.1, -2.5e-300, 1e22, NAN, INF, -INF, None]
    literals_sql = ", ".join(map(double_literal, values))
    df = spark.sql(f"SELECT explode(array({literals_sql})) AS {identifier('a `b`')}")
    assert df.columns == ["a `b`"]
    assert_rows_equal(df, zip(values))


def test_dates_are_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 6, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, UTC),
    ]
    df = create_literal_df(spark, zip(timestamps), "t timestamp")
    assert collect_rows(df.select(utc_date("t"), utc_month("t"))) == [
        (date(2025, 6, 1), date(2025, 6, 1)),
        (date(1969, 12, 31), date(1969, 12, 1)),
    ]


def test_every_row_falls_in_exactly_one_period(spark):
    days = [datetime(2025, 1, day, tzinfo=UTC) for day in range(1, 6)]
    df = create_literal_df(spark, zip([None, *days]), "t timestamp")
    assert [
        df.filter(period).count()
        for period in period_conditions("t", [days[3], days[1]])
    ] == [2, 2, 2]


def test_timestamp_literal_rejects_naive_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2025, 1, 1))
