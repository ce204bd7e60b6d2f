"""Row-level and batch-level data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalworks.functions.predicates import all_present
from petalworks.operators.cleaning import deduplicate, has_known_class
from petalworks.operators.lookup import join_lookup
from petalworks.spec import DatasetSpec

QUALITY_SCORE = "_data_quality_score"

Checks = Mapping[str, Column]


def completeness_checks(spec: DatasetSpec) -> dict[str, Column]:
    """Return the checks a source row must pass for silver: non-null measures and a known class."""
    return {
        **{m: F.isnotnull(m) for m in spec.measures},
        spec.label: has_known_class(spec),
    }


def count_passed_checks(checks: Checks) -> Column:
    """Count the checks that each row passes. A null result counts as a failure."""
    return sum(F.when(check, 1).otherwise(0) for check in checks.values())


def add_quality_score(df: DataFrame, checks: Checks) -> DataFrame:
    """Add the fraction of checks that each row passes, and the names of its `failed_checks`."""
    failures = (F.when(check, None).otherwise(name) for name, check in checks.items())
    return df.withColumns(
        {
            QUALITY_SCORE: count_passed_checks(checks) / len(checks),
            "failed_checks": F.concat_ws(",", *failures),
        }
    )


def evaluate_batch_quality(
    df: DataFrame,
    batch_col: str,
    reading_col: str,
    checks: Checks,
    min_pass_rate: Fraction,
) -> DataFrame:
    """Return each batch's row counts, mean quality score and `accepted` flag.

    A batch is accepted if at least `min_pass_rate` of its readings pass every check. Rows with
    the same `reading_col` are duplicates and count once. The comparison uses integer arithmetic,
    so a batch exactly at the threshold is accepted.
    """
    readings = df.groupBy(batch_col, reading_col).agg(
        F.count("*").alias("_copies"),
        F.min(count_passed_checks(checks)).alias("_passed"),
    )
    batch_stats = readings.groupBy(batch_col).agg(
        F.expr("sum(_copies) AS delivered_rows"),
        F.expr("count(*) AS readings"),
        F.expr(f"count_if(_passed = {len(checks)}) AS complete_readings"),
        F.expr(f"sum(_passed) / ({len(checks)} * count(*)) AS mean_score"),
    )
    numerator, denominator = min_pass_rate.as_integer_ratio()
    meets_threshold = F.expr(
        f"complete_readings * {denominator} >= readings * {numerator}"
    )
    return batch_stats.withColumn("accepted", meets_threshold)


def add_rejection_reason(
    df: DataFrame, spec: DatasetSpec, order_by: Sequence[str]
) -> DataFrame:
    """Add the `reason` that cleaning rejects each row, or null if the row is retained.

    Complete rows are deduplicated on their measures and class, keeping the first by `order_by`,
    which must uniquely order the rows. Only duplicate keys are joined back, which usually avoids
    shuffling the full rows.
    """
    invalid_reason = F.when(~all_present(spec.measures), "null_measure").when(
        ~has_known_class(spec), f"unknown_{spec.label}"
    )
    keys = [*spec.measures, spec.code]
    sort_key = F.struct(*order_by)
    valid_df = df.filter(invalid_reason.isNull()).select(*keys, *order_by)
    duplicates = deduplicate(valid_df, keys, order_by, count_as="_copies").filter(
        "_copies > 1"
    )
    joined = join_lookup(
        df,
        duplicates.select(*keys, "_copies", sort_key.alias("_kept")),
        keys,
        "_copies",
    )
    reason = F.coalesce(invalid_reason, F.when(sort_key != F.col("_kept"), "duplicate"))
    return joined.withColumn("reason", reason).drop("_kept")
