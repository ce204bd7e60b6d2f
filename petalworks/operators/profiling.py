"""Single-pass data profiling reports for tables before and after cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalworks.functions.literals import identifier
from petalworks.functions.numeric import finite_or_null_sql
from petalworks.functions.predicates import all_present
from petalworks.operators.cleaning import drop_null_rows, group_by_with_hash_prefix
from petalworks.operators.features import decode_labels
from petalworks.operators.moments import COLUMN_NAME, aggregate_columns
from petalworks.spec import DatasetSpec


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's `null_count` along with the table's `total_rows`."""

    def build_aggs(column: str) -> dict[str, str]:
        return {
            "null_count": f"count(*) - count({identifier(column)})",
            "total_rows": "count(*)",
        }

    return aggregate_columns(df, [], columns, build_aggs)


def row_funnel(
    df: DataFrame, keys: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return the `row_count` per `stage`: loaded rows, distinct keys, keys with a complete row."""
    per_key_df = df.groupBy(*keys).agg(
        F.count("*").alias("_copies"),
        F.bool_or(all_present(required)).alias("_complete"),
    )
    counts_df = per_key_df.selectExpr(
        "coalesce(sum(_copies), 0) AS loaded",
        "count(*) AS deduplicated",
        "count_if(_complete) AS complete",
    )
    return counts_df.unpivot([], counts_df.columns, "stage", "row_count")


def readiness_report(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Report each feature's ML readiness by checking for null, non-finite and constant values."""

    def build_aggs(column: str) -> dict[str, str]:
        value = identifier(column)
        finite = f"double({finite_or_null_sql(column)})"
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({value})",
            "non_finite_count": f"count({value}) - count({finite})",
            "non_positive_count": f"count_if({finite} <= 0)",
            "min_value": f"min({finite})",
            "max_value": f"max({finite})",
        }

    is_ready = "null_count = 0 AND non_finite_count = 0 AND coalesce(min_value < max_value, false)"
    report_df = aggregate_columns(df, [], features, build_aggs).withColumn(
        "is_ready", F.expr(is_ready)
    )
    return report_df.withColumnRenamed(COLUMN_NAME, "feature")


def label_code_audit(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the validation status and row count of each observed (class code, label) pair."""
    pairs_df = df.groupBy(spec.code, spec.label).agg(F.count("*").alias("row_count"))
    status = (
        F.when(F.isnull(spec.code), "missing_code")
        .when(F.isnull("_expected"), "unmapped_code")
        .when(F.isnull(spec.label), "missing_name")
        .when(F.equal_null(spec.label, "_expected"), "ok")
        .otherwise("mismatch")
    )
    decoded_df = decode_labels(pairs_df, spec.code, spec.classes, "_expected")
    return decoded_df.select(spec.code, spec.label, status.alias("status"), "row_count")


def find_duplicate_groups(
    df: DataFrame, measures: Sequence[str], label: str, source: str, loaded_at: str
) -> DataFrame:
    """Return duplicated combinations of `measures` with their row, source and label counts.

    Duplicates are pre-aggregated by source and label, then dense ranks give both distinct counts.
    Using two distinct aggregates instead would shuffle every row three times.
    """
    variants_df = (
        drop_null_rows(df, measures)
        .groupBy(*measures, source, label)
        .agg(
            F.count("*").alias("_rows"),
            F.min(loaded_at).alias("_from"),
            F.max(loaded_at).alias("_to"),
        )
    )

    def rank_by(column: str) -> Column:
        window = Window.partitionBy(*measures).orderBy(F.asc_nulls_last(column))
        return (
            F.when(F.isnotnull(column), F.dense_rank().over(window))
            .otherwise(0)
            .cast("long")
        )

    ranked_df = variants_df.withColumns(
        {"_source_rank": rank_by(source), "_label_rank": rank_by(label)}
    )
    groups_df = ranked_df.groupBy(*measures).agg(
        F.sum("_rows").alias("row_count"),
        F.max("_source_rank").alias("source_count"),
        F.max("_label_rank").alias(f"{label}_count"),
        (F.max("_label_rank") > 1).alias("label_conflict"),
        F.min("_from").alias("first_ingested"),
        F.max("_to").alias("last_ingested"),
    )
    return groups_df.filter("row_count > 1")


def diff_loads(
    df: DataFrame, source: str, loaded_at: str, record_cols: Sequence[str]
) -> DataFrame:
    """Count the distinct records added, kept and removed by each full load of a source.

    The rows are shuffled once to collect the loads that contain each record. That list has one
    entry per load regardless of duplicates, and all later steps operate on per-load counts.
    """
    history_df = group_by_with_hash_prefix(df, [source, *record_cols]).agg(
        F.sort_array(F.collect_set(loaded_at)).alias("_loads")
    )
    exploded_df = history_df.select(
        source, "_loads", F.posexplode("_loads").alias("_i", loaded_at)
    )
    load_counts_df = (
        exploded_df.groupBy(
            source, loaded_at, F.expr("get(_loads, _i - 1) AS last_seen")
        )
        .count()
        .groupBy(source, loaded_at)
        .agg(
            F.expr("sum(count) AS _records"),
            F.expr("max(struct(last_seen, count)) AS _latest"),
        )
    )
    window = Window.partitionBy(source).orderBy(loaded_at)
    return (
        load_counts_df.withColumn("previous_timestamp", F.lag(loaded_at).over(window))
        .withColumn("_previous_records", F.lag("_records", default=0).over(window))
        .withColumn(
            "kept",
            F.expr("IF(_latest.last_seen = previous_timestamp, _latest.count, 0)"),
        )
        .select(
            source,
            loaded_at,
            "previous_timestamp",
            F.expr("_records - kept AS added"),
            "kept",
            F.expr("_previous_records - kept AS removed"),
        )
    )
