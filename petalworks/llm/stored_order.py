"""Recover the order in which rows were written, which a file scan does not preserve."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petalworks.operators.lookup import join_lookup
from petalworks.runtime import stage


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Return each row as `document` with its zero-based `position` in Parquet file and row order.

    Only the per-file row counts are sorted. Input that is not a plain scan of complete Parquet
    files is staged first.
    """
    indexed_docs = _with_file_position(
        docs if _has_only_whole_files(docs) else stage(docs)
    )
    # Spark pads file numbers to at least five digits, so longer names must sort later.
    file_window = Window.orderBy(F.length("file"), "file")
    row_counts = indexed_docs.groupBy("file").count()
    file_offsets = row_counts.withColumn(
        "start", F.sum("count").over(file_window) - F.col("count")
    )
    joined = join_lookup(indexed_docs, file_offsets, ["file"], "count")
    return joined.selectExpr("document", "start + row AS position")


def _with_file_position(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    position_columns = (
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
    )
    return df.select(F.struct("*").alias("document"), *position_columns)


def _has_only_whole_files(docs: DataFrame) -> bool:
    try:
        indexed_docs = _with_file_position(docs)
    except AnalysisException:
        return False
    is_complete = F.expr(
        "max(row) + 1 <=> count(*) AND 2 * sum(row) = count(*) * max(row) AS whole"
    )
    return indexed_docs.groupBy("file").agg(is_complete).filter("NOT whole").isEmpty()
