"""Exact ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from petalworks.functions.literals import quote_identifiers
from petalworks.operators.distribution import Distribution, value_counts
from petalworks.operators.features import GOLD_SCALE, round_columns
from petalworks.operators.lookup import join_lookup
from petalworks.operators.moments import COLUMN_NAME
from petalworks.operators.ordering import MAX_SLICE_ROWS, BucketedPercentRank
from petalworks.runtime import run_in_parallel, max_broadcast_bytes, shuffle_partitions

_SMALL_GROUP_ROWS = 1_000
_MAX_LARGE_GROUPS = 32_768
_FEW_VALUES, _BYTES_PER_VALUE = 150_000, 100
_SALT_BUCKETS_PER_RANK = 2
_PERCENT_RANK = "n_before / greatest(n_total - 1, 1)"


@dataclass(frozen=True)
class GroupSizes:
    """Group statistics, collected in one pass and used to choose a ranking strategy.

    `large` maps the key hash of each group that needs splitting to its row count. `values` maps
    each column to its approximate number of distinct (group, value) pairs in those groups.
    """

    rows: int
    large: Mapping[int, int]
    values: Mapping[str, int]

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], columns: Sequence[str]
    ) -> GroupSizes:
        """Collect group statistics and identify the large groups.

        A group is large if it exceeds the average rows per shuffle partition or `MAX_SLICE_ROWS`.
        If any group is large and there are no more groups than partitions, all count as large.
        """
        num_partitions = shuffle_partitions(df.sparkSession)
        distinct_counts = F.array(
            *(F.approx_count_distinct(column, 0.15) for column in columns)
        )
        groups = df.groupBy(F.expr(_group_hash(keys)).alias("group")).agg(
            F.count("*").alias("size"), distinct_counts.alias("values")
        )
        observation = Observation()
        by_size = groups.observe(observation, F.sum("size").alias("rows")).orderBy(
            F.desc("size")
        )
        largest = by_size.take(max(num_partitions, _MAX_LARGE_GROUPS))
        row_count = observation.get["rows"] if largest else 0
        size_threshold = min(
            max(row_count / num_partitions, _SMALL_GROUP_ROWS), MAX_SLICE_ROWS
        )
        large = [group for group in largest if group.size > size_threshold]
        if (
            large
            and len(largest) <= num_partitions
            and sum(group.size for group in largest) == row_count
        ):
            large = largest
        cardinalities = {
            c: sum(group.values[i] for group in large) for i, c in enumerate(columns)
        }
        return cls(
            row_count, {group.group: group.size for group in large}, cardinalities
        )

    @property
    def all_large(self) -> bool:
        """Whether the table is non-empty and every row belongs to a large group."""
        return bool(self.large) and sum(self.large.values()) == self.rows

    def tied(self, spark: SparkSession, outputs: Mapping[str, str]) -> dict[str, str]:
        """Return the `column: output` pairs whose cardinality is low enough to broadcast."""
        limit = min(_FEW_VALUES, max_broadcast_bytes(spark) // _BYTES_PER_VALUE)
        return {
            column: out
            for column, out in outputs.items()
            if self.values[column] <= limit
        }


def group_percent_rank(
    df: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, str],
    scale: int = GOLD_SCALE,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """For each numeric `column: output`, add its rounded `percent_rank` within the row's group.

    Ties share the lowest rank, nulls sort first, NaN sorts last, and a single-row group gets 0.
    Small groups use a window function; large groups are distributed across all tasks to avoid
    skew. `df` is scanned several times, so stage it if it is expensive to compute.
    """
    sizes = sizes or GroupSizes.measure(df, keys, list(outputs))
    if not sizes.large:
        ranked = _rank_small_groups(df, keys, outputs)
    elif sizes.all_large:
        ranked = _rank_large_groups(df, keys, outputs, sizes)
    else:
        is_large = F.expr(
            f"{_group_hash(keys)} IN ({', '.join(f'{g}L' for g in sizes.large)})"
        )
        ranked = _rank_large_groups(df.filter(is_large), keys, outputs, sizes)
        ranked = ranked.unionByName(
            _rank_small_groups(df.filter(~is_large), keys, outputs)
        )
    return round_columns(ranked, outputs.values(), scale).select(
        *df.columns, *outputs.values()
    )


def percent_rank_lookup(
    df: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, str],
    scale: int = GOLD_SCALE,
) -> Callable[[DataFrame], DataFrame]:
    """Return a deferred `group_percent_rank` transform for low-cardinality columns of `df`.

    Value counts are computed eagerly, so the rows can be shuffled before the ranks are added.
    """
    if not outputs:
        return lambda rows: rows
    distribution = Distribution.of(df, keys, list(outputs))
    rank = F.expr(_PERCENT_RANK)
    return lambda rows: round_columns(
        distribution.attach(rows, outputs, rank), outputs.values(), scale
    )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({quote_identifiers(keys)})" if keys else "0L"


def _rank_small_groups(
    df: DataFrame, keys: Sequence[str], outputs: Mapping[str, str]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {o: F.percent_rank().over(window.orderBy(c)) for c, o in outputs.items()}
    )


def _rank_large_groups(
    df: DataFrame, keys: Sequence[str], outputs: Mapping[str, str], sizes: GroupSizes
) -> DataFrame:
    """Rank low-cardinality columns by lookup, avoiding a row shuffle, and bucket-sort the rest.

    Cardinalities are estimates. Both strategies are exact, so a bad estimate only affects runtime.
    """
    spark = df.sparkSession
    row_count = sum(sizes.large.values())
    lookup_outputs = sizes.tied(spark, outputs)
    sort_cols = [column for column in outputs if column not in lookup_outputs]

    ranked = df
    if lookup_outputs:
        ranked = Distribution.of(df, keys, list(lookup_outputs)).attach(
            df, lookup_outputs, F.expr(_PERCENT_RANK)
        )
    plans = run_in_parallel(
        spark,
        *(partial(BucketedPercentRank.plan, df, keys, c, row_count) for c in sort_cols),
    )
    for column, plan in zip(sort_cols, plans, strict=True):
        ranked = plan.apply(ranked, outputs[column])
    return ranked


def add_average_ranks(
    df: DataFrame, keys: Sequence[str], outputs: Mapping[str, str]
) -> DataFrame:
    """For each `column: output`, add its 1-based rank, giving ties their average rank."""
    rank = F.expr("n_before + (n + 1) / 2")
    return Distribution.of(df, keys, list(outputs)).attach(df, outputs, rank)


def percent_rank_against(
    df: DataFrame,
    fitted_counts: DataFrame,
    keys: Sequence[str],
    outputs: Mapping[str, str],
) -> DataFrame:
    """For each `column: output`, add the fraction of the group's fitted rows with a smaller value.

    `fitted_counts` holds the `value_counts` of a reference dataset. New values are merged in with
    zero weight, which replaces a range join with cumulative sums and an equi-join. The result is
    null for null values and for groups that were not fitted.
    """
    query_counts = value_counts(df, keys, list(outputs)).filter("value IS NOT NULL")
    counts = (
        fitted_counts.withColumn("asked", F.lit(0))
        .unionByName(query_counts.withColumns({"asked": F.col("n"), "n": F.lit(0)}))
        .groupBy(*keys, COLUMN_NAME, "value")
        .agg(F.sum("n").alias("n"), F.sum("asked").alias("asked"))
    )
    rank = F.try_divide("n_before", "n_total")
    distribution = Distribution.from_counts(
        counts, keys, list(outputs), matches="asked"
    )
    return distribution.attach(df, outputs, rank)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], score_col: str, id_col: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group by score, ranked in `place`, breaking ties by lowest id.

    Rows with the same id are duplicates and count once. To avoid a full shuffle to deduplicate,
    ids are hashed into a few salt buckets per group. The buckets are disjoint, so the `n`-th
    highest bucket maximum is a lower bound on the top `n` scores and can be used as a prefilter.
    """
    salt = F.pmod(F.xxhash64(id_col), F.lit(_SALT_BUCKETS_PER_RANK * n))
    buckets = df.groupBy(*keys, salt).agg(
        F.max(score_col).alias("_best"), F.count("*").alias("_rows")
    )
    thresholds = buckets.groupBy(*keys).agg(
        F.get(F.sort_array(F.collect_list("_best"), asc=False), n - 1).alias("_bar"),
        F.sum("_rows").alias("_rows"),
    )
    meets_threshold = F.isnull("_bar") | (F.col(score_col) >= F.col("_bar"))
    candidates = (
        join_lookup(df, thresholds, keys, "_rows")
        .filter(meets_threshold)
        .drop("_bar")
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(score_col), id_col)
    )
    return candidates.withColumn("place", rank).filter(F.col("place") <= n)
