"""Column expressions and helpers for reading document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.functions.literals import identifier

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
IDENTITY_COLUMNS = ("doc_id", "text_hash")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 11 * 2**20


def column(name: str) -> Column:
    """Return the top-level column `name`, which may contain dots."""
    return F.col(identifier(name))


def text_or_empty(text_column: str) -> Column:
    """Cast the text column to string, replacing null with an empty string."""
    return F.coalesce(column(text_column).cast("string"), F.lit(""))


def valid_utf8_text(text_column: str) -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by the Unicode replacement character."""
    return F.make_valid_utf8(text_or_empty(text_column))


def word_count(text_column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text_column), F.lit(_WORD_PATTERN)).cast("long")


def identity_columns(id_column: str, text_column: str) -> list[Column]:
    """Return the column expressions for `IDENTITY_COLUMNS`."""
    text_hash = F.xxhash64(text_or_empty(text_column))
    return [
        column(id_column).cast("long").alias("doc_id"),
        text_hash.alias("text_hash"),
    ]


def select_identity_and_text(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only `IDENTITY_COLUMNS` and a non-null `text`, to avoid column name collisions."""
    return docs.select(
        *identity_columns(id_column, text_column),
        text_or_empty(text_column).alias("text"),
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size for the rest of the session, unless a limit is already set.

    Spark's default suits narrow rows. With documents, each Python worker and transfer buffer would
    grow to several times that size and retain the memory while idle between tasks.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def ensure_min_partitions(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Repartition `docs` by id if it has fewer partitions than cores; otherwise return it as is."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() >= num_cores:
        return docs
    return docs.repartition(num_cores, column(id_column))
