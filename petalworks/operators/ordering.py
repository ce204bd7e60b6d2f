"""Row numbers, ranks and running totals without sorting an entire group in a single task.

Rows are range-partitioned into buckets using sampled boundaries. Each bucket is sorted by its own
task, and only the bucket sizes are combined. Boundaries are fixed in the plan before any row is
assigned, so they affect load balancing but never the result, even when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalworks.functions.literals import identifier, quote_identifiers, nested_literal
from petalworks.operators.lookup import join_on
from petalworks.runtime import max_unsplit_values, shuffle_partitions

SLICE, _PIECE = "_slice", "_piece"
MAX_SLICE_ROWS = 10_000_000

_MIN_SLICE_ROWS = 100
_MAX_RANGE_BUCKETS = 32_768
_SAMPLES_PER_SLICE, _MAX_SAMPLES = 400, 1_000_000
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def order_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls first."""
    return df.orderBy(*by)


def preview(
    df: DataFrame, num_rows: int = 10, order_by: Sequence[str] = ()
) -> DataFrame:
    """Lazily return `num_rows` arbitrary rows, or the first by `order_by` (needs a full scan)."""
    return (order_rows(df, order_by) if order_by else df).limit(num_rows)


def search_sorted(
    df: DataFrame, searches: Mapping[str, tuple[str, str]], max_length: int
) -> DataFrame:
    """For each `output: (sorted array, value)`, add the number of elements less than the value.

    The arrays hold at most `max_length` elements. The binary search is unrolled into one projection
    per step to allow code generation; a lambda function would be interpreted for every row.
    """
    df = df.withColumns({output: F.lit(0) for output in searches})
    for bit in reversed(range(max_length.bit_length())):
        step, probes = 1 << bit, {}
        for output, (array, value) in searches.items():
            index = identifier(output)
            is_below = (
                f"get({identifier(array)}, {index} + {step - 1}) < {identifier(value)}"
            )
            probes[output] = F.expr(f"{index} + IF({is_below}, {step}, 0)")
        df = df.withColumns(probes)
    return df


@dataclass(frozen=True)
class RangeBuckets:
    """Range partitioning of an ascending sort key into `count` buckets of similar size."""

    order_by: Sequence[str]
    cuts: Column
    count: int

    @classmethod
    def sample(
        cls, df: DataFrame, order_by: Sequence[str], num_rows: int
    ) -> RangeBuckets:
        """Choose boundaries from a bounded sample of `df`, which has about `num_rows` rows."""
        target_buckets = max(
            shuffle_partitions(df.sparkSession), num_rows // MAX_SLICE_ROWS
        )
        num_buckets = max(
            2, min(target_buckets, num_rows // _MIN_SLICE_ROWS, _MAX_RANGE_BUCKETS)
        )
        fraction = min(num_buckets * _SAMPLES_PER_SLICE, _MAX_SAMPLES) / max(
            num_rows, 1
        )
        sampled_df = df.select(*order_by).sample(min(fraction, 1.0), seed=0)
        keys_df = sampled_df.select(F.struct(*order_by).alias("key"))
        boundary_lambda = (
            f"i -> get(keys, int(bigint(i) * size(keys) div {num_buckets}))"
        )
        bounds_df = keys_df.selectExpr(
            "sort_array(collect_list(key)) AS keys"
        ).selectExpr(
            f"transform(sequence(1, {num_buckets - 1}), {boundary_lambda}) AS cuts"
        )
        bounds_json = bounds_df.select(
            F.to_json("cuts", _MICROSECOND_FORMAT_OPTIONS)
        ).first()[0]
        bounds = F.from_json(
            F.lit(bounds_json),
            bounds_df.schema[0].dataType,
            _MICROSECOND_FORMAT_OPTIONS,
        )
        return cls(order_by, bounds, num_buckets)

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket ID. Rows with equal keys share a bucket."""
        keyed_df = df.withColumns(
            {"_cuts": self.cuts, "_key": F.struct(*self.order_by)}
        )
        bucketed_df = search_sorted(
            keyed_df, {SLICE: ("_cuts", "_key")}, self.count - 1
        )
        return bucketed_df.drop("_cuts", "_key")

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add bucket IDs and repartition into one partition per bucket."""
        return self.label(df).repartitionById(self.count, SLICE)


@dataclass(frozen=True)
class BucketOffsets:
    """Range buckets over a unique sort key, with the row offset of each bucket."""

    slicing: RangeBuckets
    rows_before: list[int]

    @classmethod
    def plan(
        cls, df: DataFrame, order_by: Sequence[str], num_rows: int | None = None
    ) -> BucketOffsets:
        """Compute bucket offsets, reading only `order_by`. Count `df` if `num_rows` is omitted."""
        buckets = RangeBuckets.sample(
            df, order_by, df.count() if num_rows is None else num_rows
        )
        sizes = dict(buckets.label(df).groupBy(SLICE).count().collect())
        ordered_sizes = (sizes.get(bucket_id, 0) for bucket_id in range(buckets.count))
        return cls(buckets, list(accumulate(ordered_sizes, initial=0)))

    def apply(
        self, df: DataFrame, first_id: int = 1, output: str = "record_id"
    ) -> DataFrame:
        """Assign sequential IDs to the same rows passed to `plan`. Extra columns are allowed."""
        offset = F.get(nested_literal(self.rows_before, "array<bigint>"), SLICE)
        row_number = F.row_number().over(
            Window.partitionBy(SLICE).orderBy(*self.slicing.order_by)
        )
        record_id = offset + row_number + (first_id - 1)
        return self.slicing.distribute(df).withColumn(output, record_id).drop(SLICE)


def assign_record_id(
    df: DataFrame, order_by: Sequence[str], first_id: int = 1, output: str = "record_id"
) -> DataFrame:
    """Assign consecutive IDs, ascending by `order_by` with nulls first and NaN last.

    `order_by` must be a unique key for the IDs to be deterministic. `df` is read several
    times, so stage it if it is expensive to compute.
    """
    return BucketOffsets.plan(df, order_by).apply(df, first_id, output)


@dataclass(frozen=True)
class BucketedPercentRank:
    """Percent ranks of one column within a few large groups, computed by sorting range buckets.

    A value frequent enough to fill a bucket is sampled as a boundary. Rows equal to a boundary form
    their own sub-bucket, and since they all tie, they can be distributed across all tasks.
    """

    slicing: RangeBuckets
    pieces: DataFrame

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], column: str, num_rows: int
    ) -> BucketedPercentRank:
        """Count rows by group and sub-bucket: at most one entry per group plus two per boundary."""
        buckets = RangeBuckets.sample(df, [*keys, column], num_rows)
        counts_df = (
            _with_sub_bucket(df, buckets)
            .groupBy(*keys, _PIECE)
            .agg(F.count("*").alias("_rows"))
        )
        totals_df = counts_df.withColumns(_window_totals(keys, _PIECE, ["_rows"])).drop(
            "_rows"
        )
        return cls(buckets, totals_df)

    def apply(self, df: DataFrame, output: str) -> DataFrame:
        """Add percent ranks to the same rows passed to `plan`. Extra columns are allowed."""
        *keys, column = self.slicing.order_by
        hash_bucket = f"int(pmod(xxhash64({quote_identifiers(df.columns)}), {self.slicing.count}))"
        window = Window.partitionBy(*keys, _PIECE, SLICE).orderBy(column)
        return (
            _with_sub_bucket(df, self.slicing)
            .withColumn(SLICE, F.expr(f"IF({_PIECE} % 2 = 1, {hash_bucket}, {SLICE})"))
            .repartitionById(self.slicing.count, SLICE)
            .withColumn("_rank", F.rank().over(window))
            .transform(join_on, F.broadcast(self.pieces), [*keys, _PIECE])
            .withColumn(
                output,
                F.expr("(_rows_before + _rank - 1) / greatest(_rows_total - 1, 1)"),
            )
            .select(*df.columns, output)
        )


def _with_sub_bucket(df: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """Add a sub-bucket ID: even for rows below the bucket's upper boundary, odd for rows on it."""
    on_boundary = F.equal_null(F.struct(*buckets.order_by), F.get(buckets.cuts, SLICE))
    return buckets.label(df).withColumn(
        _PIECE, 2 * F.col(SLICE) + on_boundary.cast("int")
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    amounts: Sequence[str],
    num_rows: int,
) -> DataFrame:
    """Add `<amount>_before` (sum of the group's preceding rows) and `<amount>_total` (group sum).

    `df` has about `num_rows` rows, one per group and `order_by` value. It should be materialized
    because large inputs are read three times.
    """
    if num_rows <= max_unsplit_values(df.sparkSession):
        return df.coalesce(1).withColumns(_window_totals(keys, order_by, amounts))

    buckets = RangeBuckets.sample(df, [*keys, order_by], num_rows)
    local_totals = _window_totals([*keys, SLICE], order_by, amounts)
    # Only groups that span a boundary need totals from other buckets. Each boundary splits at most
    # one group, so this table has fewer than two rows per bucket regardless of the group count.
    spanning_df = (
        buckets.label(df)
        .groupBy(*keys, SLICE)
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .withColumns(_window_totals(keys, SLICE, amounts))
        .withColumn("_pieces", F.count("*").over(Window.partitionBy(*keys)))
        .filter("_pieces > 1")
        .select(*keys, SLICE, F.struct(*local_totals).alias("_outer"))
    )
    group_totals = {}
    for amount in amounts:
        before_col = f"{amount}_before"
        total_col = f"{amount}_total"
        group_totals[before_col] = F.expr(
            f"coalesce(_outer.{before_col}, 0) + {before_col}"
        )
        group_totals[total_col] = F.expr(f"coalesce(_outer.{total_col}, {total_col})")
    bucketed_df = buckets.distribute(df).withColumns(local_totals)
    joined_df = join_on(bucketed_df, F.broadcast(spanning_df), [*keys, SLICE])
    return joined_df.withColumns(group_totals).drop(SLICE, "_outer")


def _window_totals(
    keys: Sequence[str], order_by: str, amounts: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for amount in amounts:
        totals[f"{amount}_before"] = F.coalesce(
            F.sum(amount).over(preceding_window), F.lit(0)
        )
        totals[f"{amount}_total"] = F.sum(amount).over(full_window)
    return totals
