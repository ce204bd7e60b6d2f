"""Means and standard deviations: single-pass aggregation, merging of partials, and z-scores."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalworks.functions.aggregates import covariance_sql, mean_sql, stddev_sql
from petalworks.functions.literals import (
    double_literal,
    identifier,
    quote_identifiers,
    create_literal_df,
    text_literal,
)
from petalworks.functions.numeric import z_score
from petalworks.operators.features import GOLD_SCALE, nullify_non_finite
from petalworks.spec import standardized_name

COLUMN_NAME = "column_name"


class ScalingStats(NamedTuple):
    """Statistics used to standardize a column. Either field is None if there were too few rows."""

    mean: float | None = None
    stddev: float | None = None


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per group and column with the named SQL aggregates from `build_aggs`.

    All columns are aggregated in a single pass, and only the aggregated rows are unpivoted.
    Without keys, every column gets a row even if `df` is empty.
    """

    def build_struct_sql(column: str) -> str:
        fields = {COLUMN_NAME: text_literal(column), **build_aggs(column)}
        return (
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"
        )

    records = F.expr(f"array({', '.join(map(build_struct_sql, columns))}) AS _records")
    return df.groupBy(*keys).agg(records).select(*keys, F.inline("_records"))


def column_moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null count, mean and sample standard deviation per group and column."""

    def build_aggs(column: str) -> dict[str, str]:
        count = f"count({identifier(column)})"
        return {
            "row_count": count,
            "mean": mean_sql(column),
            "stddev": stddev_sql(column),
        }

    return aggregate_columns(df, keys, columns, build_aggs)


def collect_scales(moments_df: DataFrame) -> dict[str, ScalingStats]:
    """Collect an ungrouped `column_moments` result as `ScalingStats` keyed by column name."""
    return {
        row[COLUMN_NAME]: ScalingStats(row["mean"], row["stddev"])
        for row in moments_df.collect()
    }


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    scales: Mapping[str, ScalingStats] | None = None,
) -> DataFrame:
    """Add `<column>_standardized` z-scores; null for a single row or zero standard deviation.

    If `scales` is omitted, the statistics are computed from `df` by a scalar subquery in the same
    plan, so an upstream shuffle runs once and is read twice.
    """
    if scales is None:
        stat_exprs = [f"{mean_sql(column)}, {stddev_sql(column)}" for column in columns]
        stats_array = df.selectExpr(f"array({', '.join(stat_exprs)})").scalar()
    else:
        stat_exprs = [
            double_literal(stat)
            for column in columns
            for stat in scales.get(column, ScalingStats())
        ]
        stats_array = F.expr(f"array({', '.join(stat_exprs)})")
    z_scores = {
        standardized_name(c): z_score(
            c, F.get("_scales", 2 * i), F.get("_scales", 2 * i + 1)
        )
        for i, c in enumerate(columns)
    }
    return df.withColumn("_scales", stats_array).withColumns(z_scores).drop("_scales")


def group_summary(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    mean_only: Sequence[str] = (),
    scale: int = GOLD_SCALE,
) -> DataFrame:
    """Compute the row count and each measure's mean, standard deviation, min and max per group.

    Columns in `mean_only` get only a mean. Statistics are rounded to `scale` decimal places.
    """
    agg_funcs = {"avg": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
    agg_specs = [(prefix, column) for column in measures for prefix in agg_funcs]
    agg_specs += [("avg", column) for column in mean_only]

    def build_agg(prefix: str, column: str) -> Column:
        value = f"round({agg_funcs[prefix]}({identifier(column)}), {scale:d})"
        return F.expr(f"{value} AS {identifier(f'{prefix}_{column}')}")

    record_count = F.count("*").alias("record_count")
    return df.groupBy(*keys).agg(
        record_count, *(build_agg(*agg_spec) for agg_spec in agg_specs)
    )


def partial_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute partial aggregates per group and column for `merge_moments` to combine.

    These are `n`, `mean`, `m2` (the sum of squared deviations from the mean), min and max.
    `extra_aggs` defines additional named SQL aggregates to compute in the same pass.
    """

    def build_aggs(column: str) -> dict[str, str]:
        value = identifier(column)
        return {
            "n": f"count({value})",
            "mean": mean_sql(column),
            "m2": f"count({value}) * {covariance_sql(column, column)}",
            "min_value": f"double(min({value}))",
            "max_value": f"double(max({value}))",
            **extra_aggs,
        }

    return aggregate_columns(df, keys, columns, build_aggs)


def pooled_mean(mean: str, keys: Sequence[str]) -> Column:
    """Return a window expression for the group's weighted mean; exact if all means are equal."""
    window = f"OVER (PARTITION BY {quote_identifiers(keys)})"
    weighted = f"try_divide(sum(n * {mean}) {window}, sum(n) {window})"
    return F.expr(
        f"IF(min({mean}) {window} = max({mean}) {window}, min({mean}) {window}, {weighted})"
    )


def merge_moments(
    partials_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge `partial_moments` results by `keys` and column, also computing any `extra_aggs`.

    `m2` is the sum of the partial `m2` values plus `between_ss`, the sum of squares between their
    means (Chan, Golub and LeVeque, 1979). Unlike raw sums of squares, this is numerically stable
    for values far from zero.
    """
    group_keys = [*keys, COLUMN_NAME]
    between_ss = "sum(n * (mean - _pooled) * (mean - _pooled))"
    agg_exprs = (
        "sum(n) AS n",
        "max(_pooled) AS mean",
        f"sum(m2) + {between_ss} AS m2",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
        f"{between_ss} AS between_ss",
    )
    pooled_df = partials_df.withColumn("_pooled", pooled_mean("mean", group_keys))
    return pooled_df.groupBy(*group_keys).agg(*map(F.expr, agg_exprs), *extra_aggs)


def with_stddev(moments_df: DataFrame) -> DataFrame:
    """Add `record_count` and the sample `stddev` to partial or merged moments."""
    stddev = F.expr("IF(n > 1, sqrt(m2 / (n - 1)), NULL)")
    return moments_df.withColumns({"record_count": F.col("n"), "stddev": stddev})


def separability(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Compute the share of each column's variance explained by class, using finite values only."""
    per_class_df = partial_moments(nullify_non_finite(df, columns), [label], columns)
    # A zero-count partial for each column keeps it in the report when the input is empty.
    empty_partials = [(column, 0) for column in columns]
    placeholder_df = create_literal_df(
        df.sparkSession, empty_partials, f"{COLUMN_NAME} string, n bigint"
    )
    partials_df = per_class_df.unionByName(placeholder_df, allowMissingColumns=True)
    return merge_moments(partials_df, [], F.sum("m2").alias("within_ss")).selectExpr(
        f"{COLUMN_NAME} AS feature",
        "n AS value_count",
        "between_ss",
        "within_ss",
        "try_divide(between_ss, m2) AS explained_share",
    )
