"""Filter out incomplete rows and remove duplicates."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from petalworks.functions.literals import identifier
from petalworks.functions.predicates import all_present
from petalworks.operators.features import with_label
from petalworks.spec import DatasetSpec

MeasurePredicate = Callable[[Sequence[str]], Column]


def drop_null_rows(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any required column. NaN, zero and negative values are kept."""
    return df.filter(all_present(required_columns))


def group_by_with_hash_prefix(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` with a leading hash, for sort-based aggregation over structs or sets.

    Spark sorts fastest when the first column decides most comparisons, so a hash of the keys is
    prepended. The groups are unchanged, but the caller must drop the extra `_key_hash` column.
    """
    # 0.0 and -0.0 hash equally, as do all NaN representations, which matches how they are grouped.
    return df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep one whole row per key: the first by `order_by`, then by the remaining columns.

    Null equals null, NaN equals NaN and -0.0 equals 0.0. The result never depends on the order
    of the input. Map-side aggregation reduces rows before the shuffle, so even a key with billions
    of duplicates causes no skew. `count_as` adds a column with the number of input rows per key.
    """
    non_key_columns = [
        c for c in dict.fromkeys([*order_by, *df.columns]) if c not in keys
    ]
    row_count = F.count("*").alias("_copies")
    if non_key_columns:
        grouped_df = group_by_with_hash_prefix(df, keys).agg(
            row_count, F.min(F.struct(*non_key_columns)).alias("_first")
        )
    else:
        grouped_df = df.groupBy(*keys).agg(row_count)
    select_exprs = [
        f"_first.{identifier(c)}" if c in non_key_columns else identifier(c)
        for c in df.columns
    ]
    if count_as is not None:
        select_exprs.append(f"_copies AS {identifier(count_as)}")
    return grouped_df.selectExpr(*select_exprs)


def has_known_class(spec: DatasetSpec) -> Column:
    """Return whether the row's code is one of the dataset's classes. Never null."""
    code = identifier(spec.code)
    return F.expr(
        f"{code} IS NOT NULL AND {code} IN ({', '.join(map(str, spec.classes))})"
    )


def filter_known_classes(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Keep the rows whose class name exactly matches one of the dataset's labels."""
    return df.filter(F.col(spec.label).isin(*spec.labels))


def filter_valid_rows(
    df: DataFrame, spec: DatasetSpec, predicate: MeasurePredicate
) -> DataFrame:
    """Keep the rows that have a known class and whose measures satisfy `predicate`."""
    return df.filter(predicate(spec.measures) & has_known_class(spec))


def clean_rows(
    df: DataFrame, spec: DatasetSpec, predicate: MeasurePredicate = all_present
) -> DataFrame:
    """Return the distinct combinations of valid measures and a known class, with the class name.

    These are the silver rows without lineage columns, so a plain hash aggregate deduplicates them.
    """
    valid_df = filter_valid_rows(df, spec, predicate).select(*spec.measures, spec.code)
    return with_label(valid_df.distinct(), spec)
