"""Mix sources to target weights over a training curriculum, using only DataFrame operations.

`compute_source_stats` returns one row per source. The caller adds two columns: `weight`, the
source's relative share of the budget, and `schedule`, its relative sampling rate at evenly spaced
points in training, linearly interpolated. `allocate_budget` converts the weights to targets, and
`build_curriculum` positions each document where its source's cumulative demand (the integral of
the schedule) reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalworks.llm.documents import column
from petalworks.operators.lookup import join_lookup, measure_lookup
from petalworks.operators.ordering import running_totals
from petalworks.runtime import shuffle_partitions, stage

_MIN_SLICE_ROWS = 32
_MAX_SLICE_ROWS = 100_000
_SLICES_PER_PARTITION = 4
_RANDOM_KEY_BITS = 52


def compute_source_stats(
    docs: DataFrame,
    size: Column,
    source_column: str = "source",
    max_sources: int = 5_000_000,
) -> DataFrame:
    """Return the `documents` count, total `source_size` and 0-based `source_rank` per `source`.

    Sources are ranked in code point order; null is a separate source and ranks last. Null and
    negative sizes count as 0. Ranking runs in a single task, so `ValueError` is raised if there
    are more than `max_sources` sources.
    """
    sources = stage(
        docs.groupBy(column(source_column).cast("string").alias("source")).agg(
            F.count("*").alias("documents"),
            F.sum(_non_negative_size(size)).alias("source_size"),
        )
    )
    if sources.count() > max_sources:
        raise ValueError(f"{source_column} holds more than {max_sources} sources")
    rank_window = Window.orderBy(F.asc_nulls_last("source"))
    return sources.withColumn("source_rank", F.row_number().over(rank_window) - 1)


def assign_by_source_rank(values: Sequence) -> Column:
    """Assign `values` (numbers or lists of numbers) to sources round-robin by `source_rank`."""
    return F.get(F.array(*map(F.lit, values)), F.col("source_rank") % len(values))


def allocate_budget(
    sources: DataFrame, budget: float = 1.0, max_epochs: float = 3
) -> DataFrame:
    """Add `target`: each source's share, by `weight`, of `budget` times the total corpus size.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight (water-filling). Sources saturate in order of cap per unit weight. Each prefix of that
    order implies a share per unit weight for the remaining sources, and the largest share applies.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    saturation_order = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_rank"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    remaining_budget = budget * F.sum("source_size").over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    shares = sources.withColumn(
        "_share", F.try_divide(remaining_budget, remaining_weight)
    )
    uncapped_target = F.coalesce(weight * F.max("_share").over(full_window), F.lit(0.0))
    return stage(
        shares.withColumn("target", F.least(cap, uncapped_target)).drop("_share")
    )


def build_curriculum(
    docs: DataFrame,
    sources: DataFrame,
    size: Column,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return one row per sampled document and epoch, range-sorted by training stream `position`.

    The columns are `document` (the input row as a struct, to avoid name collisions), `size`,
    `epoch` (0-based), `progress` (0 to 1) and `position` (cumulative demand across all sources, in
    units of `size`). Each source is read in a seeded random order, for multiple epochs if needed,
    up to the document boundary nearest its target. Texts are never truncated, so a source misses
    its target by at most half a document. All schedules must have the same length (at least 2),
    and each must have a positive sum.

    Documents with zero or null size are skipped. Duplicate rows and rows with null ids are treated
    as separate documents. Ties in position are broken by source, so the result is deterministic
    regardless of input partitioning. Empty input produces an empty result.
    """
    sized_docs = docs.select(
        F.struct("*").alias("document"),
        column(source_column).cast("string").alias("source"),
        column(id_column).alias("id"),
        _non_negative_size(size).alias("size"),
    )
    source_plan = sources.select(
        "source", "documents", "source_size", "target", _schedule_rates()
    )
    midpoint = F.col("offset") + F.col("size") / 2
    epochs = F.ceil(F.try_divide(F.col("target") - midpoint, F.col("source_size")))
    samples = (
        _with_offsets(sized_docs, source_plan, seed)
        .withColumn("epochs", epochs.cast("int"))
        .filter("size > 0 AND epochs > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("supplied", F.col("epoch") * F.col("source_size") + midpoint)
    )
    progress = (F.col("segment") + F.col("fraction")) / (F.size("rates") - 1)
    return (
        _invert_demand(samples)
        .withColumns(
            {
                "progress": progress,
                "position": _cumulative_demand(_total_rates(source_plan)),
            }
        )
        .orderBy("position", "source", "supplied")
        .select("document", "size", "epoch", "progress", "position")
    )


def _non_negative_size(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(0))


def _schedule_rates() -> Column:
    """Scale the schedule to rates, in size units per segment, whose integral equals the target."""
    schedule = F.col("schedule").cast("array<double>")
    scale = F.col("target") / F.element_at(_integrate_rates(schedule), -1)
    return F.transform(schedule, lambda relative_rate: relative_rate * scale).alias(
        "rates"
    )


def _integrate_rates(rates: Column) -> Column:
    """Return the cumulative demand at each schedule point. The trapezoidal rule is exact here."""

    def integrate_up_to(rate: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice(rates, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return total - (F.get(rates, 0) + rate) / 2

    return F.transform(rates, integrate_up_to)


def _total_rates(source_plan: DataFrame) -> Column:
    """Sum the rates across sources into a literal array with one value per schedule point."""
    rate_totals = (
        source_plan.select(F.posexplode("rates"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    return F.array(*(F.lit(rate) for _, rate in sorted(rate_totals))).cast(
        "array<double>"
    )


def _invert_demand(samples: DataFrame) -> DataFrame:
    """Add the schedule `segment`, and the `fraction` of it, at which demand reaches `supplied`.

    Cumulative demand is quadratic within a segment. This form of the quadratic formula avoids a
    special case for constant rates.
    """
    points_passed = F.size(
        F.filter("demand", lambda amount: amount < F.col("supplied"))
    )
    segment = F.col("segment")
    start_rate = F.get("rates", segment)
    end_rate = F.get("rates", segment + 1)
    remaining = F.col("supplied") - F.get("demand", segment)
    current_rate = F.sqrt(
        F.greatest(
            start_rate * start_rate + 2 * (end_rate - start_rate) * remaining,
            F.lit(0.0),
        )
    )
    return (
        samples.withColumn("demand", _integrate_rates(F.col("rates")))
        .withColumn("segment", F.least(points_passed, F.size("rates") - 1) - 1)
        .withColumn(
            "fraction",
            F.least(F.try_divide(2 * remaining, start_rate + current_rate), F.lit(1.0)),
        )
    )


def _cumulative_demand(rates: Column) -> Column:
    segment = F.col("segment")
    fraction = F.col("fraction")
    start_rate = F.get(rates, segment)
    end_rate = F.get(rates, segment + 1)
    return F.get(_integrate_rates(rates), segment) + fraction * (
        start_rate + (end_rate - start_rate) * fraction / 2
    )


def _with_offsets(docs: DataFrame, source_plan: DataFrame, seed: int) -> DataFrame:
    """Join the source plan and add `offset`, the total size of preceding rows in the same source.

    Rows are ordered by a uniform random key, so its leading bits split a source of any size into
    balanced slices that can be sorted in parallel.
    """
    lookup_size = measure_lookup(source_plan, "documents")
    target_slices = _SLICES_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    slice_rows = lookup_size.matching_rows // target_slices
    num_slices = F.ceil(
        F.col("documents") / min(max(slice_rows, _MIN_SLICE_ROWS), _MAX_SLICE_ROWS)
    )
    random_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "id", "size"), 64 - _RANDOM_KEY_BITS
    )
    sliced_docs = (
        join_lookup(
            docs,
            source_plan.withColumn("slices", num_slices),
            ["source"],
            "documents",
            lookup_size,
        )
        .withColumn("draw", random_key / 2.0**_RANDOM_KEY_BITS)
        .withColumn("slice", F.floor(F.col("draw") * F.col("slices")))
    )
    slice_keys = ["source", "slice"]
    slice_totals = stage(
        sliced_docs.groupBy(*slice_keys).agg(
            F.sum("size").alias("size"), F.expr("count(*) rows")
        )
    )
    slice_offsets = running_totals(
        slice_totals, ["source"], "slice", ["size"], slice_totals.count()
    )
    joined = join_lookup(
        sliced_docs,
        slice_offsets.select(*slice_keys, "rows", "size_before"),
        slice_keys,
        "rows",
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy("draw", "id", "size")
    running_size = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.withColumn(
        "offset", F.col("size_before") + running_size - F.col("size")
    )
