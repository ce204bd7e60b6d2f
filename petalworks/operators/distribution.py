"""Exact order statistics from value counts.

Rows are first reduced to one count per group, column and distinct value. That step uses map-side
aggregation, so neither a huge group nor a very frequent value causes skew. Ranks, quantiles and
distances between distributions are then derived from running totals over the counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from petalworks.functions.literals import double_literal, nested_literal, text_literal
from petalworks.functions.numeric import floor_to
from petalworks.operators.lookup import (
    LookupSize,
    join_lookup,
    join_on,
    lookup_size_agg,
)
from petalworks.operators.moments import COLUMN_NAME
from petalworks.operators.ordering import running_totals
from petalworks.runtime import checkpoint, max_broadcast_bytes


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows as `n` per group, numeric column and distinct `value`, including null."""
    unpivoted_df = df.select(
        *keys, F.posexplode(F.array(*columns)).alias("_column", "value")
    )
    column_name = F.get(
        nested_literal(list(columns), "array<string>"), "_column"
    ).alias(COLUMN_NAME)
    counts_df = unpivoted_df.groupBy(*keys, "_column", "value").agg(
        F.count("*").alias("n")
    )
    return counts_df.select(*keys, column_name, "value", "n")


def moments_from_counts(counts_df: DataFrame) -> DataFrame:
    """Compute each column's overall `mean` and sample `stddev` from `value_counts` of finite values."""
    mean = F.expr(
        "IF(min(value) = max(value), min(value), sum(n * value) / sum(n)) AS mean"
    )
    column_means_df = F.broadcast(counts_df.groupBy(COLUMN_NAME).agg(mean))
    variance = F.expr(
        "try_divide(sum(n * (value - mean) * (value - mean)), sum(n) - 1)"
    )
    with_mean_df = counts_df.join(column_means_df, COLUMN_NAME)
    return with_mean_df.groupBy(COLUMN_NAME, "mean").agg(
        F.sqrt(variance).alias("stddev")
    )


@dataclass(frozen=True)
class Distribution:
    """Value counts with `n_before` (the group's row count for smaller values) and `n_total`."""

    table: DataFrame
    keys: Sequence[str]
    matches: str
    sizes: Mapping[str, LookupSize]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> Distribution:
        """Compute the distribution of each column within each group of `df`."""
        return cls.from_counts(value_counts(df, keys, columns), keys, columns)

    @classmethod
    def from_counts(
        cls,
        counts_df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        matches: str = "n",
    ) -> Distribution:
        """Accumulate `value_counts`. The `matches` column counts the rows that will join to each value."""
        match_count_exprs = (
            f"IF({COLUMN_NAME} = {text_literal(c)}, {matches}, 0)" for c in columns
        )
        sizes = F.array(
            *(lookup_size_agg(counts_df, expr) for expr in match_count_exprs)
        )
        observation = Observation()
        counts_df = checkpoint(
            counts_df.observe(observation, F.expr("count(*) n"), sizes.alias("sizes"))
        )
        row_count = observation.get["n"]
        sizes = (LookupSize(*size) for size in observation.get["sizes"])
        cumulative_df = running_totals(
            counts_df, [*keys, COLUMN_NAME], "value", ["n"], row_count
        )
        return cls(cumulative_df, keys, matches, dict(zip(columns, sizes, strict=True)))

    def attach(
        self, df: DataFrame, outputs: Mapping[str, str], result_expr: Column
    ) -> DataFrame:
        """For each `column: output`, look up `result_expr` by the row's value and add it as `output`."""
        matched_df = self.table.filter(F.col(self.matches) > 0).withColumn(
            "_result", result_expr
        )
        results_df = matched_df.select(
            *self.keys, COLUMN_NAME, "value", self.matches, "_result"
        )
        total_bytes = sum(size.table_bytes for size in self.sizes.values())
        if total_bytes * len(outputs) <= max_broadcast_bytes(df.sparkSession):
            return self._attach_from_one_broadcast(df, outputs, results_df)
        results_df = checkpoint(results_df)
        for column, output in outputs.items():
            lookup_df = results_df.filter(F.col(COLUMN_NAME) == column).drop(
                COLUMN_NAME
            )
            lookup_df = lookup_df.toDF(*self.keys, column, "_matches", output)
            df = join_lookup(
                df, lookup_df, [column, *self.keys], "_matches", self.sizes[column]
            )
        return df

    def _attach_from_one_broadcast(
        self, df: DataFrame, outputs: Mapping[str, str], results_df: DataFrame
    ) -> DataFrame:
        """Pivot the results of all columns into one lookup table, so their joins reuse one broadcast."""
        pivot_exprs = (
            F.max(F.when(F.col(COLUMN_NAME) == c, F.col("_result"))) for c in outputs
        )
        pivoted_df = results_df.groupBy("value", *self.keys).agg(
            F.array(*pivot_exprs).alias("_results")
        )
        for i, (column, output) in enumerate(outputs.items()):
            lookup_df = F.broadcast(pivoted_df).withColumnRenamed("value", column)
            joined_df = join_on(df, lookup_df, [column, *self.keys])
            df = joined_df.withColumn(output, F.get("_results", i)).drop("_results")
        return df


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles of non-null values per group and column, interpolated linearly.

    Spark's `percentile` gives the same results, but holds a group's values in one task's memory.
    """

    def build_quantile_expr(probability: float) -> Column:
        position = f"{double_literal(probability)} * (n_total - 1)"
        lower = f"max(IF(n_before <= floor({position}), value, NULL))"
        upper = f"max(IF(n_before <= ceil({position}), value, NULL))"
        interpolated = (
            f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
        )
        return F.expr(f"IF({lower} = {upper}, {lower}, {interpolated})")

    counts_df = value_counts(df, keys, columns).filter("value IS NOT NULL")
    return (
        Distribution.from_counts(counts_df, keys, columns)
        .table.groupBy(*keys, COLUMN_NAME)
        .agg(
            F.sum("n").alias("record_count"),
            *(
                build_quantile_expr(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


def histograms(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], bin_width: float
) -> DataFrame:
    """Compute the row count and inclusive cumulative share per group, column and non-empty bin."""
    binned_df = df.withColumns(
        {column: floor_to(column, bin_width) for column in columns}
    )
    return Distribution.of(binned_df, keys, columns).table.select(
        *keys,
        COLUMN_NAME,
        F.expr("value AS bin_start"),
        F.expr("n AS record_count"),
        F.expr("(n_before + n) / n_total AS cumulative_share"),
    )


def period_drift(
    df: DataFrame, keys: Sequence[str], period_column: str, columns: Sequence[str]
) -> DataFrame:
    """Measure each period's drift from its group as a whole, for columns of finite values.

    `ks_distance` is the Kolmogorov-Smirnov statistic, the largest gap between the two CDFs. The
    period's CDF is flat between its own values, so the gap peaks just before or exactly at one.
    """
    group_keys = [*keys, COLUMN_NAME]
    counts_df = checkpoint(value_counts(df, [*keys, period_column], columns))
    row_count = counts_df.count()
    period_totals_df = running_totals(
        counts_df, [*group_keys, period_column], "value", ["n"], row_count
    )
    pooled_df = counts_df.groupBy(*group_keys, "value").agg(
        F.expr("sum(n) AS pool"), F.expr("sum(n * value) AS mass")
    )
    baseline_df = running_totals(
        pooled_df, group_keys, "value", ["pool", "mass"], row_count
    )
    baseline_mean = F.expr("IF(pool = pool_total, value, mass_total / pool_total)")
    baseline_df = baseline_df.withColumn("centre", baseline_mean)

    cdf_gap_before = "abs(n_before / n_total - pool_before / pool_total)"
    cdf_gap_at = "abs((n_before + n) / n_total - (pool_before + pool) / pool_total)"
    period_stats_df = (
        join_on(period_totals_df, baseline_df, ["value", *group_keys], "inner")
        .groupBy(period_column, *group_keys)
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(n * value) / sum(n) AS period_mean"),
            F.expr("max(centre) AS baseline_mean"),
            F.expr("sum(n * (value - centre) * (value - centre)) AS _squares"),
            F.expr(f"max(greatest({cdf_gap_before}, {cdf_gap_at})) AS ks_distance"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    variance = F.try_divide(
        F.sum("_squares").over(group_window), F.sum("row_count").over(group_window) - 1
    )
    return period_stats_df.withColumn("baseline_stddev", F.sqrt(variance)).drop(
        "_squares"
    )
