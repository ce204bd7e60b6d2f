"""Tests that ranking, row numbering and lookup join strategies match single-task equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petalworks.operators.distribution import Distribution, exact_quantiles
from petalworks.operators.lookup import join_lookup, join_on, split_by_bloom_filter
from petalworks.operators.ordering import assign_record_id, preview, running_totals
from petalworks.operators.ranking import GroupSizes, group_percent_rank, top_n_per_group
from petalworks.plans import (
    analytics,
    analytics_sql,
    features,
    features_sql,
    quality,
    quality_sql,
)
from petalworks.runtime import BROADCAST_SETTING, MAX_UNSPLIT_VALUES_SETTING, stage
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows

ROW_COUNT = 12_000
GROUPINGS = {
    "small groups": "nullif(id % 40, 0)",
    "one large group among small ones": "IF(id % 5 < 3, NULL, id % 997)",
    "only large groups": "IF(id % 4 = 0, 1, NULL)",
}
RANK_COLUMNS = {"tied": "tied_rank", "varied": "varied_rank"}


@pytest.fixture(scope="module")
def values(spark) -> DataFrame:
    """Return test data with ties and skew.

    `tied` repeats a few values, including null, NaN, -inf and signed zeros. `varied` has the
    same value in about half the rows and is otherwise unique.
    """
    tied_expr = (
        "array(NULL, double('nan'), double('-inf'), 0D, -0.0D, 2.5D, 2.5D)[int(id % 7)]"
    )
    varied_expr = "IF(pmod(hash(id), 2) = 0, 0.5D, hash(id) / 1e9D)"
    return stage(
        spark.range(ROW_COUNT).selectExpr(
            "id", f"{tied_expr} AS tied", f"{varied_expr} AS varied"
        )
    )


@pytest.fixture
def unmerged_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 8)


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(row[1] for row in partition_sizes.collect()) / ROW_COUNT


@pytest.mark.parametrize("broadcast_bytes", [0, 2**26])
@pytest.mark.parametrize("grouping", GROUPINGS)
def test_group_percent_rank_matches_window_function(
    values, configure, grouping, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    df = values.withColumn("site", F.expr(GROUPINGS[grouping]))
    site_window = Window.partitionBy("site")
    expected_ranks = {
        out: F.round(F.percent_rank().over(site_window.orderBy(c)), 3)
        for c, out in RANK_COLUMNS.items()
    }
    assert_rows_equal(
        group_percent_rank(df, ["site"], RANK_COLUMNS),
        collect_rows(df.withColumns(expected_ranks)),
    )


@pytest.mark.usefixtures("unmerged_partitions")
def test_percent_rank_avoids_skew_with_single_group_and_frequent_value(
    values, configure
):
    configure(BROADCAST_SETTING, 0)
    ranked_df = group_percent_rank(values, [], {"varied": "rank"})
    expected_df = values.withColumn(
        "rank", F.round(F.percent_rank().over(Window.orderBy("varied")), 3)
    )
    assert_rows_equal(ranked_df, collect_rows(expected_df))
    assert largest_partition_share(ranked_df) < 0.3


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("partitions", [1, 7])
def test_assign_record_id_is_independent_of_partitioning_and_avoids_skew(
    values, partitions
):
    sort_columns = ["tied", "name", "time", "id"]
    df = values.selectExpr(
        "id",
        "tied",
        "array(NULL, '', 'é', 'z')[int(id % 11 div 3)] AS name",
        "timestamp_micros(1750000000000000 + id % 3) AS time",
    )
    numbered_df = assign_record_id(
        df.repartition(partitions), sort_columns, first_id=2**32
    )
    expected_id = F.row_number().over(Window.orderBy(*sort_columns)) + (2**32 - 1)
    assert_rows_equal(
        numbered_df, collect_rows(df.withColumn("record_id", expected_id))
    )
    assert largest_partition_share(numbered_df) < 0.2


@pytest.mark.parametrize("grouping", GROUPINGS)
def test_bucketed_running_totals_match_unbucketed(values, configure, grouping):
    df = values.selectExpr(f"{GROUPINGS[grouping]} AS site", "id", "id % 5 AS n")
    expected = collect_rows(running_totals(df, ["site"], "id", ["n"], ROW_COUNT))
    configure(MAX_UNSPLIT_VALUES_SETTING, 0)
    assert_rows_equal(running_totals(df, ["site"], "id", ["n"], ROW_COUNT), expected)


@pytest.mark.parametrize("score", ["tied", "varied"])
def test_top_n_per_group_matches_row_number_over_distinct_rows(values, score):
    df = values.withColumn(
        "site", F.expr(GROUPINGS["one large group among small ones"])
    )
    row_number = F.row_number().over(
        Window.partitionBy("site").orderBy(F.desc(score), "id")
    )
    expected_df = df.withColumn("place", row_number).filter("place <= 4")
    assert_rows_equal(
        top_n_per_group(df.union(df), ["site"], score, "id", 4),
        collect_rows(expected_df),
    )


def test_group_and_value_count_passes_report_sizes(values):
    df = values.withColumn(
        "site", F.expr(GROUPINGS["one large group among small ones"])
    )
    group_sizes = GroupSizes.measure(df, ["site"], ["tied"])
    assert (group_sizes.rows, list(group_sizes.large.values())) == (
        ROW_COUNT,
        [ROW_COUNT * 3 // 5],
    )
    tied_size, varied_size = Distribution.of(
        values, [], list(RANK_COLUMNS)
    ).sizes.values()
    assert tied_size.matching_rows == varied_size.matching_rows == ROW_COUNT
    assert 0 < tied_size.table_bytes < 1000 and varied_size.table_bytes > 16 * ROW_COUNT


def test_ordered_preview_returns_first_rows(values):
    assert [
        row.id for row in preview(values, 3, order_by=["tied", "id"]).collect()
    ] == [0, 7, 14]


def test_exact_quantiles_match_spark_percentile(values):
    probabilities = {"low": 0.0, "tenth": 0.1, "upper": 0.8137, "high": 1.0}
    expected = values.agg(F.percentile("varied", list(probabilities.values()))).first()[
        0
    ]
    assert_rows_equal(
        exact_quantiles(values, [], ["varied"], probabilities),
        [("varied", ROW_COUNT, *expected)],
    )


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("key", ["tied", "varied"])
def test_non_broadcast_lookup_join_avoids_skew_on_hot_keys(values, configure, key):
    configure(BROADCAST_SETTING, 0)
    lookup_df = values.groupBy(key).agg(
        F.count("*").alias("rows"), F.min("id").alias("first")
    )
    joined_df = join_lookup(values, lookup_df, [key], matches="rows")
    assert_rows_equal(
        joined_df, collect_rows(join_on(values, lookup_df.drop("rows"), [key]))
    )
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize(
    "broadcast_bytes, most", [(0, ROW_COUNT), (4000, 300), (2**26, 120)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    values, configure, broadcast_bytes, most
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    lookup_df = values.filter("id % 100 = 0").withColumn("tied", F.col("tied") + 0.0)
    candidates_df, unmatched_df = split_by_bloom_filter(
        values, lookup_df, ["id", "tied"]
    )
    assert (
        unmatched_df.filter("id % 100 = 0").isEmpty() and candidates_df.count() <= most
    )
    assert_rows_equal(candidates_df.union(unmatched_df), collect_rows(values))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (analytics.measure_drift, analytics_sql.MONTHLY_DRIFT),
        (analytics.rank_correlations, analytics_sql.RANK_CORRELATIONS),
        (features.featurize_new_samples, features_sql.SAMPLE_FEATURES),
        (features.wide_vector_standardize, features_sql.ELEMENT_Z_SCORES),
        (quality.quarantine_rejected_rows, quality_sql.REJECTED_ROWS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_reference_sql_above_size_thresholds(
    spark, configure, awkward_dir, job, sql
):
    configure(BROADCAST_SETTING, 0)
    configure(MAX_UNSPLIT_VALUES_SETTING, 0)
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)
