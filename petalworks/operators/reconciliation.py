"""Row count reconciliation across the bronze, silver and gold layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.functions.predicates import all_present
from petalworks.runtime import checkpoint
from petalworks.spec import DatasetSpec


class ReconciliationError(RuntimeError):
    """Raised when a class's silver or gold row count differs from that expected from bronze."""


def reconcile_layers(
    bronze: DataFrame,
    silver: DataFrame,
    summary: DataFrame,
    features: DataFrame,
    spec: DatasetSpec,
) -> DataFrame:
    """Return the bronze, duplicate, incomplete and downstream row counts for each class.

    Rows without a class are reported as 'unknown'. Raises `ReconciliationError` on a mismatch.
    """
    key_counts = bronze.groupBy(*spec.key).agg(F.count("*").alias("_copies"))
    table_counts = [
        key_counts.groupBy(spec.label).agg(
            F.expr("sum(_copies) AS bronze_rows"),
            F.expr("sum(_copies - 1) AS duplicate_rows"),
            F.count_if(~all_present(spec.key)).alias("incomplete_rows"),
        ),
        silver.groupBy(spec.label).agg(F.expr("count(*) AS silver_rows")),
        summary.groupBy(spec.label).agg(F.expr("sum(record_count) AS summary_count")),
        features.groupBy(spec.label).agg(F.expr("count(*) AS feature_rows")),
    ]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), table_counts
    )
    sums = (
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in unioned.columns[1:]
    )
    report = checkpoint(
        unioned.groupBy(spec.label).agg(*sums).fillna({spec.label: "unknown"})
    )

    expected = F.expr("bronze_rows - duplicate_rows - incomplete_rows")
    downstream_cols = ("silver_rows", "summary_count", "feature_rows")
    mismatch = report.filter(
        (F.least(*downstream_cols) != expected)
        | (F.greatest(*downstream_cols) != expected)
    ).first()
    if mismatch is not None:
        raise ReconciliationError(f"the layers do not balance: {mismatch.asDict()}")
    return report
