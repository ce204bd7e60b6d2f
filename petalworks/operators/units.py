"""Detection and correction of measures that were entered in a smaller unit.

Only positive, finite values are valid for detection. Nulls, zeros and missing-value sentinels carry
no information about the unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalworks.functions.literals import double_literal, identifier
from petalworks.operators.cleaning import filter_known_classes
from petalworks.operators.lookup import join_lookup
from petalworks.spec import DatasetSpec

IS_RESCALED = "is_rescaled"


def rescale_rows(
    df: DataFrame, scales: DataFrame, spec: DatasetSpec, factor: float, limit: float
) -> DataFrame:
    """Divide a row's valid measures by `factor` if it matches a class only after rescaling.

    A row matches a class if every valid measure is within `limit` standard deviations of the mean
    from `compute_class_stats`. The row's class code may be missing or wrong, so every class is
    checked. `is_rescaled` flags the changed rows.
    """
    class_stats = filter_known_classes(scales, spec).collect()

    def class_match_sql(means: list, stddevs: list, divisor: float) -> str:
        conditions = (
            f"coalesce(abs({_positive_finite_sql(measure)} / {double_literal(divisor)} - {double_literal(mean)})"
            f" <= {double_literal(limit * (stddev or 0.0))}, true)"
            for measure, mean, stddev in zip(spec.measures, means, stddevs, strict=True)
        )
        return " AND ".join(conditions)

    def matches_any_class(divisor: float) -> Column:
        return F.expr(
            " OR ".join(
                class_match_sql(c.means, c.stddevs, divisor) for c in class_stats
            )
            or "false"
        )

    divisor = F.when(F.col(IS_RESCALED), factor)
    rescaled = {
        m: F.coalesce(F.expr(_positive_finite_sql(m)) / divisor, m)
        for m in spec.measures
    }
    return df.withColumn(
        IS_RESCALED, matches_any_class(factor) & ~matches_any_class(1.0)
    ).withColumns(rescaled)


def rescale_groups(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    threshold: float,
    factor: float,
) -> DataFrame:
    """Divide all measures of a group by `factor` if most of its rows have one >= `threshold`.

    Rows without a valid measure are ignored when determining the majority.
    """
    row_max_sql = f"greatest(NULL, {', '.join(map(_positive_finite_sql, measures))})"
    majority_sql = f"2 * count_if({row_max_sql} >= {double_literal(threshold)}) > count({row_max_sql})"
    group_flags = df.groupBy(group_col).agg(
        F.expr(majority_sql).alias(IS_RESCALED), F.count("*").alias("_rows")
    )
    flagged = join_lookup(df, group_flags.filter(IS_RESCALED), [group_col], "_rows")
    divisor = F.when(F.col(IS_RESCALED), factor).otherwise(1.0)
    return flagged.withColumns({m: F.col(m) / divisor for m in measures}).drop(
        IS_RESCALED
    )


def _positive_finite_sql(measure: str) -> str:
    column = identifier(measure)
    return f"IF({column} > 0 AND {column} < double('infinity'), {column}, NULL)"
