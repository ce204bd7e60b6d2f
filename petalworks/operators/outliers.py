"""Per-class outlier detection using z-scores and sigma clipping.

Statistics are computed only for the classes in the dataset spec, which limits the data that is
broadcast or collected to one entry per class and measure.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from petalworks.functions.aggregates import mean_sql, stddev_sql
from petalworks.functions.literals import (
    double_literal,
    identifier,
    create_literal_df,
    nested_literal,
    text_literal,
)
from petalworks.functions.numeric import finite_or_null_sql
from petalworks.functions.predicates import is_finite
from petalworks.operators.cleaning import filter_known_classes
from petalworks.operators.distribution import value_counts
from petalworks.operators.features import encode_labels
from petalworks.operators.lookup import join_on
from petalworks.operators.moments import COLUMN_NAME
from petalworks.runtime import checkpoint
from petalworks.spec import DatasetSpec


def compute_class_stats(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Compute arrays of the measures' `means` and sample `stddevs` for each known class."""
    return (
        filter_known_classes(df, spec)
        .groupBy(spec.label)
        .agg(
            F.expr(f"array({', '.join(map(mean_sql, spec.measures))}) AS means"),
            F.expr(f"array({', '.join(map(stddev_sql, spec.measures))}) AS stddevs"),
        )
    )


def _z_scores_sql(spec: DatasetSpec) -> list[str]:
    """Build SQL for each measure's z-score; null for non-finite values or a zero or null stddev."""
    return [
        f"try_divide({finite_or_null_sql(measure)} - means[{i}], stddevs[{i}])"
        for i, measure in enumerate(spec.measures)
    ]


def find_class_outliers(df: DataFrame, spec: DatasetSpec, limit: float) -> DataFrame:
    """Return one row per input row and measure whose absolute within-class z-score exceeds `limit`.

    Fitting and scoring share one plan, so an upstream shuffle runs once and is read twice.
    """
    joined_df = join_on(
        filter_known_classes(df, spec),
        F.broadcast(compute_class_stats(df, spec)),
        [spec.label],
    )
    z_exprs = zip(map(text_literal, spec.measures), _z_scores_sql(spec), strict=True)
    scores = ", ".join(
        f"struct({name} AS {COLUMN_NAME}, {z} AS z_score)" for name, z in z_exprs
    )
    scored_df = joined_df.select(*df.columns, F.expr(f"inline(array({scores}))"))
    return scored_df.filter(F.abs("z_score") > limit)


def find_outlier_rows(
    df: DataFrame, scales: DataFrame, spec: DatasetSpec, limit: float
) -> DataFrame:
    """Return batch or streaming rows where any measure's absolute z-score exceeds `limit`.

    `scales` is the output of `compute_class_stats`. `extreme_count` is the number of outlying
    measures and `max_abs_z` is the largest absolute z-score.
    """
    abs_z_scores = [f"coalesce(abs({z}), 0D)" for z in _z_scores_sql(spec)]
    outlier_count = " + ".join(
        f"int({abs_z} > {double_literal(limit)})" for abs_z in abs_z_scores
    )
    return (
        df.join(F.broadcast(filter_known_classes(scales, spec)), spec.label)
        .withColumn("extreme_count", F.expr(outlier_count))
        .withColumn("max_abs_z", F.expr(f"greatest(0D, {', '.join(abs_z_scores)})"))
        .filter("extreme_count > 0")
        .drop("means", "stddevs")
    )


@dataclass
class _ClippingState:
    """Clipping bounds and statistics of the retained values for one class and measure."""

    centre: float
    total: int
    low: float = -math.inf
    high: float = math.inf
    passes: int = 0
    kept: int = 0
    stddev: float | None = None
    settled: bool = False

    def advance(self, stats: Row, limit: float, max_passes: int) -> None:
        """Update the state from sums centred on `centre`; tighten the bounds if outliers remain."""
        self.kept = stats.n
        if stats.smallest == stats.largest:
            self.centre, self.stddev = stats.smallest, 0.0 if stats.n > 1 else None
            self.settled = True
            return
        shift = stats.distances / stats.n
        m2 = stats.squares - shift * stats.distances
        previous_centre, self.centre = self.centre, self.centre + shift
        if m2 < 1e-4 * stats.squares and self.centre != previous_centre:
            # A centre far from the mean caused catastrophic cancellation; retry with the new one.
            return
        self.stddev = math.sqrt(max(m2, 0.0) / (stats.n - 1))
        low = self.centre - limit * self.stddev
        high = self.centre + limit * self.stddev
        self.settled = (
            self.passes == max_passes or low <= stats.smallest <= stats.largest <= high
        )
        if not self.settled:
            self.low, self.high = max(self.low, low), min(self.high, high)
            self.passes += 1


def sigma_clipped_moments(
    df: DataFrame, spec: DatasetSpec, limit: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of finite values per class and measure.

    Each pass permanently removes values more than `limit` standard deviations from the mean of the
    retained values. These always form an interval, so the rows are reduced to value counts once,
    and each pass is a single aggregation over those counts for all classes and measures.
    """
    if limit < 1:
        raise ValueError("a limit below one deviation can remove every value")
    series = [(label, measure) for label in spec.labels for measure in spec.measures]
    counts_df = checkpoint(_count_values_by_series(df, spec))
    initial_df = counts_df.groupBy("series").agg(
        F.expr("sum(n * value) / sum(n)"), F.sum("n")
    )
    states = {
        index: _ClippingState(mean, total)
        for index, mean, total in initial_df.collect()
    }
    while active := {
        index: state for index, state in states.items() if not state.settled
    }:
        for stats in _aggregate_within_bounds(
            counts_df, [active.get(i) for i in range(len(series))]
        ).collect():
            active[stats.series].advance(stats, limit, max_passes)
    return create_literal_df(
        df.sparkSession,
        (
            (*series[i], s.passes, s.kept, s.total - s.kept, s.centre, s.stddev)
            for i, s in sorted(states.items())
        ),
        f"{identifier(spec.label)} string, {COLUMN_NAME} string, rounds int, kept_count bigint, "
        "removed_count bigint, mean double, stddev double",
    )


def _count_values_by_series(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Compute finite value counts, encoding each (class, measure) pair as a `series` index."""
    encoded_df = encode_labels(df, spec.label, dict(enumerate(spec.labels)), "_class")
    counts_df = value_counts(
        encoded_df.filter("_class IS NOT NULL"), ["_class"], spec.measures
    )
    counts_df = encode_labels(
        counts_df, COLUMN_NAME, dict(enumerate(spec.measures)), "_measure"
    )
    finite_df = counts_df.filter(is_finite("value"))
    return finite_df.selectExpr(
        f"_class * {len(spec.measures)} + _measure AS series", "value", "n"
    )


def _aggregate_within_bounds(
    counts_df: DataFrame, states: Sequence[_ClippingState | None]
) -> DataFrame:
    """Compute the count, min, max and centred sums of in-bounds values for each active series."""
    bounds = [s and {"low": s.low, "high": s.high, "centre": s.centre} for s in states]
    bounds_type = "array<struct<low: double, high: double, centre: double>>"
    return (
        counts_df.withColumn(
            "frame", F.get(nested_literal(bounds, bounds_type), "series")
        )
        .filter("value BETWEEN frame.low AND frame.high")
        .groupBy("series")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * (value - frame.centre)) AS distances"),
            F.expr(
                "sum(n * (value - frame.centre) * (value - frame.centre)) AS squares"
            ),
            F.expr("min(value) AS smallest"),
            F.expr("max(value) AS largest"),
        )
    )
