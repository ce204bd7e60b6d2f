"""Pairwise covariances and correlations between columns, computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.functions.aggregates import covariance_sql, mean_sql
from petalworks.functions.literals import identifier, nested_literal
from petalworks.operators.moments import pooled_mean
from petalworks.operators.ranking import add_average_ranks
from petalworks.runtime import checkpoint, default_settings

PAIR_COLUMNS = ("col_a", "col_b")

# Spark skips whole-stage codegen above 100 buffer fields; `compute_covariances` exceeds that at six columns.
WIDE_AGGREGATE_CONF = {"spark.sql.codegen.maxFields": "400"}


def compute_covariances(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `n`, the `means` and the lower triangle of population `covariances` per group.

    Within a group, a column must be null in all rows or in none. Run it with `WIDE_AGGREGATE_CONF`.
    """
    lower_triangle = (
        f"array({', '.join(covariance_sql(column, other) for other in columns[: i + 1])})"
        for i, column in enumerate(columns)
    )
    return df.groupBy(*keys).agg(
        F.expr("count(*) AS n"),
        F.expr(f"array({', '.join(map(mean_sql, columns))}) AS means"),
        F.expr(f"array({', '.join(lower_triangle)}) AS covariances"),
    )


def pair_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute partial statistics for every pair of columns, over the rows where neither is null.

    Rows are grouped by which of their columns are null. Within such a group all pairs use the
    same rows, so a column's mean and variance are computed once rather than once per pair.
    """
    columns = sorted(columns)
    null_flags = {
        f"_null_{i}": F.expr(f"isnull({identifier(c)})") for i, c in enumerate(columns)
    }
    pairs = [
        {"a": a, "b": b, "col_a": columns[a], "col_b": columns[b]}
        for a, b in combinations(range(len(columns)), 2)
    ]
    pairs_schema = "array<struct<a: int, b: int, col_a: string, col_b: string>>"
    statistics = {
        "mean_a": "means[a]",
        "mean_b": "means[b]",
        "m2_a": "n * covariances[a][a]",
        "m2_b": "n * covariances[b][b]",
        "co_moment": "n * covariances[b][a]",
    }
    both_non_null = "means[a] IS NOT NULL AND means[b] IS NOT NULL"
    with default_settings(df.sparkSession, WIDE_AGGREGATE_CONF):
        covariances_df = checkpoint(
            compute_covariances(
                df.withColumns(null_flags), [*keys, *null_flags], columns
            )
        )
    return covariances_df.select(
        "*", F.inline(nested_literal(pairs, pairs_schema))
    ).selectExpr(
        *map(identifier, keys),
        *PAIR_COLUMNS,
        f"IF({both_non_null}, n, 0) AS n",
        *(
            f"IF({both_non_null}, {sql}, NULL) AS {name}"
            for name, sql in statistics.items()
        ),
    )


def merge_correlations(moments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine partial pair statistics per `keys` into `pair_count` and Pearson's `corr`.

    `corr` is null with fewer than two rows, else NaN if a value was NaN or infinite, else null
    if either column is constant.
    """
    mean_offsets = {
        f"_off_{s}": F.col(f"mean_{s}") - pooled_mean(f"mean_{s}", keys) for s in "ab"
    }
    norms = {s: f"sqrt(sum(m2_{s} + n * _off_{s} * _off_{s}))" for s in "ab"}
    corr_sql = (
        f"try_divide(sum(co_moment + n * _off_a * _off_b), {norms['a']} * {norms['b']})"
    )
    merged_df = (
        moments_df.withColumns(mean_offsets)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS pair_count"),
            F.expr(f"IF(sum(n) > 1, {corr_sql}, NULL) AS corr"),
        )
    )
    return merged_df.withColumn("corr", F.expr("IF(abs(corr) > 1, signum(corr), corr)"))


def pearson_correlations(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's correlation per group for every column pair, named in alphabetical order."""
    return merge_correlations(pair_moments(df, keys, columns), [*keys, *PAIR_COLUMNS])


def class_and_overall_correlations(
    df: DataFrame, columns: Sequence[str], label_column: str
) -> DataFrame:
    """Compute Pearson's correlations per class and over all rows (`scope` 'all') in one pass."""
    scopes = F.explode(F.array(F.lit("all"), label_column))
    moments_df = pair_moments(df, [label_column], columns).withColumn("scope", scopes)
    return merge_correlations(moments_df, ["scope", *PAIR_COLUMNS])


def spearman_correlations(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute Spearman's correlation per group for every pair of non-null columns. Reads `df` twice."""
    rank_columns = {column: f"_rank_{column}" for column in columns}
    ranked_df = (
        add_average_ranks(df, keys, rank_columns)
        .select(*keys, *rank_columns.values())
        .toDF(*keys, *columns)
    )
    return pearson_correlations(ranked_df, columns, keys)
