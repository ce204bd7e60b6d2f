"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from petalworks import FLOWERS
from petalworks.operators.sketches import (
    estimate_funnel,
    find_frequent_rows,
    build_funnel_sketches,
)
from petalworks.plans import estimates, estimates_sql
from tests.support import assert_rows_equal, collect_rows, run_sql


def test_percent_ranks_are_within_tolerance_and_monotonic(spark, data_dir):
    estimated = estimates.approx_percent_rank(spark, data_dir).toArrow().to_pandas()
    exact = run_sql(data_dir, estimates_sql.EXACT_PERCENT_RANKS).to_pandas()
    joined = estimated.merge(exact, on=list(FLOWERS.key), suffixes=("", "_exact"))
    assert len(joined) == len(estimated) == len(exact)
    for measure, rank in FLOWERS.percentiles.items():
        assert joined[rank].between(0, 1).all()
        assert (
            (joined[rank] - joined[f"{rank}_exact"]).abs() <= 0.01 + 1 / joined["n"]
        ).all()
        for _, group in joined.groupby("species"):
            assert group.sort_values(measure)[rank].is_monotonic_increasing
            assert (group.groupby(measure)[rank].nunique() == 1).all()


def test_site_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(data_dir, estimates_sql.SORTED_SITE_VALUES))
    }
    estimated = collect_rows(estimates.approx_site_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(exact)
    for site, column, count, *quantiles in estimated:
        values = exact[site, column]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert values[0] <= value <= values[-1]
            assert bisect_left(values, value) <= (probability + 0.01) * count + 1
            assert bisect_right(values, value) >= (probability - 0.01) * count - 1


def test_funnel_is_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in collect_rows(run_sql(data_dir, estimates_sql.EXACT_STAGE_COUNTS))
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_row_funnel(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for key, (loaded, distinct, complete) in estimated.items():
        assert complete <= distinct <= loaded == exact[key][0]
        assert (distinct, complete) == pytest.approx(exact[key][1:], rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_deduplicate_across_loads(spark):
    df = spark.range(600_000).selectExpr(
        "'s' AS source", "id div 200000 AS load", "id % 250000 AS x"
    )
    sketches_df = build_funnel_sketches(df, ["source", "load"], ["x"])
    assert sketches_df.selectExpr("max(length(distinct_keys))").first()[0] < 40_000
    total = (
        estimate_funnel(sketches_df, "source", "source")
        .where("level = 'total'")
        .first()
    )
    assert total.deduplicated == pytest.approx(250_000, rel=0.03)


def test_find_frequent_rows_includes_row_exactly_at_support_threshold(spark):
    value_expr = "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 1000 = 1 AND id > 1 THEN -2 ELSE id END AS x"
    df = spark.range(100_000, numPartitions=9).selectExpr(value_expr)
    assert_rows_equal(find_frequent_rows(df, ["x"], 0.001), [(-1, 100, 100_000)])


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert estimates.approx_percent_rank(spark, empty_dir).isEmpty()
    assert estimates.approx_site_quantiles(spark, empty_dir).isEmpty()
    assert_rows_equal(
        estimates.approx_row_funnel(spark, empty_dir), [("total", None, 0, 0, 0)]
    )
