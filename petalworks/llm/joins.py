"""Join results back to documents while shuffling as little text as possible.

The lookup tables grow with the corpus, so they are broadcast only if their measured size is within
Spark's broadcast threshold. Otherwise, a bounded-size Bloom filter selects the rows to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalworks.llm.documents import IDENTITY_COLUMNS, identity_columns
from petalworks.operators.lookup import (
    join_lookup,
    join_on,
    measure_lookup,
    split_by_bloom_filter,
)
from petalworks.runtime import auto_broadcast_bytes, max_broadcast_bytes, stage


class SparseTable:
    """A staged lookup table whose join keys match only some rows of a large DataFrame."""

    def __init__(self, table: DataFrame, join_keys: Sequence[str]) -> None:
        self.rows, self._keys = stage(table), join_keys
        size = measure_lookup(self.rows.withColumn("_matches", F.lit(1)), "_matches")
        self._is_small = size.table_bytes <= _broadcast_limit(table.sparkSession)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` to matching rows without shuffling it. False positives are possible."""
        if self._is_small:
            return join_on(df, F.broadcast(self.rows), self._keys, "left_semi")
        return split_by_bloom_filter(df, self.rows, self._keys)[0]

    def join_to(self, df: DataFrame, how: str) -> DataFrame:
        """Run an `inner`, `left` or `left_anti` join, shuffling only candidate matches."""
        if self._is_small:
            return join_on(df, F.broadcast(self.rows), self._keys, how)
        candidates, unmatched = split_by_bloom_filter(df, self.rows, self._keys)
        joined = join_on(candidates, self.rows, self._keys, how)
        return (
            joined
            if how == "inner"
            else joined.unionByName(unmatched, allowMissingColumns=True)
        )


def left_join_lookup(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], count_column: str
) -> DataFrame:
    """Left-join a lookup table with one row per join key to a narrow DataFrame.

    `count_column` holds the number of matching rows per key and is dropped from the result.
    """
    staged = stage(table)
    limit = _broadcast_limit(df.sparkSession)
    return join_lookup(
        df, staged, join_keys, count_column, measure_lookup(staged, count_column), limit
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the rows of `docs` marked `kept`, unchanged: one per group, even with duplicate ids.

    `decisions` must have `IDENTITY_COLUMNS`, `group` and `kept` for every row. Only the decisions
    for dropped or duplicated rows are joined back.
    """
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "group").orderBy("text_hash")
    )
    dropped_or_duplicated = (
        decisions.groupBy(*IDENTITY_COLUMNS, "group", "kept")
        .count()
        .withColumn("kept", F.col("kept") & (row_number == 1))
        .filter("count > 1 OR NOT kept")
    )
    exclusions = SparseTable(
        dropped_or_duplicated.select(*IDENTITY_COLUMNS, "kept"), IDENTITY_COLUMNS
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), *identity_columns(id_column, text_column)
    )
    kept_docs = exclusions.join_to(keyed_docs, "left_anti")
    duplicate_keys = exclusions.rows.filter("kept")
    if not duplicate_keys.isEmpty():
        duplicate_docs = SparseTable(
            duplicate_keys.drop("kept"), IDENTITY_COLUMNS
        ).join_to(keyed_docs, "inner")
        kept_docs = kept_docs.union(duplicate_docs.dropDuplicates(IDENTITY_COLUMNS))
    return kept_docs.select("row.*")


def _broadcast_limit(spark: SparkSession) -> int:
    return min(auto_broadcast_bytes(spark), max_broadcast_bytes(spark))
