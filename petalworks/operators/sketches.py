"""Approximate statistics from bounded-size sketches, for when a full shuffle is too expensive."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.functions.literals import double_literal, identifier, quote_identifiers
from petalworks.functions.predicates import all_present
from petalworks.operators.cleaning import filter_known_classes
from petalworks.operators.features import nullify_non_finite, computed_once
from petalworks.operators.lookup import join_on
from petalworks.operators.moments import COLUMN_NAME, aggregate_columns
from petalworks.operators.ordering import search_sorted
from petalworks.runtime import register_pickle_by_value
from petalworks.spec import DatasetSpec

register_pickle_by_value(__name__)

# 2**15 HyperLogLog registers: a standard error of 0.6% in at most 32 KiB.
_REGISTER_BITS = 15


def _quantiles_sql(
    column: str, probabilities: Sequence[float], relative_error: float
) -> str:
    """Build SQL for approximate quantiles with a rank error of at most `relative_error`."""
    literals = ", ".join(map(double_literal, probabilities))
    return f"percentile_approx({identifier(column)}, array({literals}), {math.ceil(1 / relative_error)})"


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    relative_error: float = 0.002,
) -> DataFrame:
    """Return the exact count and approximate quantiles of finite values per group and column."""

    def build_aggregates(column: str) -> dict[str, str]:
        estimates = _quantiles_sql(column, list(quantiles.values()), relative_error)
        return {"value_count": f"count({identifier(column)})", "estimates": estimates}

    aggregated = aggregate_columns(
        nullify_non_finite(df, columns), keys, columns, build_aggregates
    )
    quantile_cols = (
        F.get("estimates", i).alias(name) for i, name in enumerate(quantiles)
    )
    return aggregated.filter("value_count > 0").select(
        *keys, COLUMN_NAME, "value_count", *quantile_cols
    )


def approx_percent_rank(
    df: DataFrame, spec: DatasetSpec, relative_error: float = 0.008
) -> DataFrame:
    """Add each finite measure's percent rank within its class, accurate to `relative_error` + 1/n.

    A quantile grid per class is broadcast, and a value's rank is its position in that grid. The
    grid size depends only on `relative_error` and the number of classes, and no rows are sorted.
    """
    num_bins = math.ceil(2 / relative_error)
    probabilities = [i / num_bins for i in range(1, num_bins)]
    grid_cols = {measure: f"_grid_{measure}" for measure in spec.measures}
    labeled_df = filter_known_classes(df, spec)
    grids = labeled_df.groupBy(spec.label).agg(
        *(
            F.expr(_quantiles_sql(m, probabilities, relative_error / 4)).alias(name)
            for m, name in grid_cols.items()
        )
    )
    searches = {output: (grid_cols[m], m) for m, output in spec.percentiles.items()}
    binned = search_sorted(
        join_on(labeled_df, F.broadcast(grids), [spec.label]),
        searches,
        len(probabilities),
    )
    ranked = binned.withColumns({out: F.col(out) / num_bins for out in searches}).drop(
        *grid_cols.values()
    )
    return computed_once(ranked, list(searches))


def build_funnel_sketches(
    df: DataFrame, group_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each group's row count and mergeable HLL sketches of all keys and of complete keys."""
    # xxhash64 skips nulls, so hash the null indicators as well.
    key_hash = F.xxhash64(*keys, *map(F.isnull, keys))
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("loaded"),
        F.hll_sketch_agg(key_hash, _REGISTER_BITS).alias("distinct_keys"),
        F.hll_sketch_agg(F.when(all_present(keys), key_hash), _REGISTER_BITS).alias(
            "complete_keys"
        ),
    )


def estimate_funnel(sketches: DataFrame, group_col: str, level: str) -> DataFrame:
    """Merge `build_funnel_sketches` output into estimated stage counts per group and in total."""

    def cardinality_sql(sketch_col: str) -> str:
        return f"coalesce(hll_sketch_estimate(hll_union_agg({sketch_col})), 0)"

    loaded_sql = "coalesce(sum(loaded), 0)"
    distinct_sql = f"least({loaded_sql}, {cardinality_sql('distinct_keys')})"
    stage_counts = [
        F.expr(f"{loaded_sql} AS loaded"),
        F.expr(f"{distinct_sql} AS deduplicated"),
        F.expr(
            f"least({distinct_sql}, {cardinality_sql('complete_keys')}) AS complete"
        ),
    ]
    per_group = (
        sketches.groupBy(group_col)
        .agg(*stage_counts)
        .select(F.lit(level).alias("level"), "*")
    )
    total = sketches.agg(*stage_counts).withColumn("level", F.lit("total"))
    return per_group.unionByName(total, allowMissingColumns=True)


def find_frequent_rows(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find and count the combinations of `columns` occurring in at least `min_support` of rows.

    The first pass keeps about 2/`min_support` counters per partition (Misra and Gries, 1982). The
    merged counters undercount by at most `min_support`/2 of the rows, so every frequent
    combination is among the top 2/`min_support`. The second pass counts only those candidates
    exactly. Neither pass shuffles the long tail of rare combinations.
    """
    projected = df.select(*columns)
    counters = math.ceil(2 / min_support)
    hash_sql = f"xxhash64({quote_identifiers(columns)})"
    summaries = projected.selectExpr(f"{hash_sql} AS key").mapInArrow(
        partial(_find_heavy_hitters, counters), "key long, n long"
    )
    merged = summaries.groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"))
    candidates = [key for key, _ in merged.take(counters)]
    in_list = ", ".join(f"{key}L" for key in candidates)
    is_candidate = F.expr(f"{hash_sql} IN ({in_list})" if candidates else "false")
    counts = projected.groupBy(
        F.when(is_candidate, F.struct(*columns)).alias("candidate")
    ).count()
    # Non-candidate rows fall into the null group, so the counts sum to the total row count.
    return (
        counts.agg(
            F.expr(
                "collect_list(struct(candidate, count AS estimated_count)) AS counted"
            ),
            F.expr("sum(count) AS total_rows"),
        )
        .select(F.inline("counted"), "total_rows")
        .filter(
            f"candidate IS NOT NULL AND estimated_count >= {min_support:.18f} * total_rows"
        )
        .select("candidate.*", "estimated_count", "total_rows")
    )


def _find_heavy_hitters(
    counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to `counters` keys, each undercounted by at most 1/`counters` of the rows."""
    keys = counts = np.zeros(0, dtype=np.int64)
    for batch in batches:
        weights = np.concatenate([counts, np.ones(len(batch))])
        keys, index = np.unique(
            np.concatenate([keys, batch["key"]]), return_inverse=True
        )
        counts = np.bincount(index, weights).astype(np.int64)
        if len(keys) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
            keys = keys[counts > 0]
            counts = counts[counts > 0]
    yield pa.record_batch({"key": keys, "n": counts})
