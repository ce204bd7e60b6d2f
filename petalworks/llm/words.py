"""Count the words of a corpus, and sum per-word values over each document."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalworks.llm.blocks import to_list_array, iter_text_blocks
from petalworks.runtime import stage

_BLOCK_BYTES = 12 * 2**20
_LEVELS_PER_DOUBLING = 8


def count_words(texts_df: DataFrame) -> DataFrame:
    """Count each `word` of `(text, training)`: `occurrences` in all rows, `count` in training rows.

    Text is split on ASCII whitespace, and A-Z is lowercased. Counts are pre-aggregated per block
    of texts before the shuffle, so frequent words do not become hot keys.
    """
    partial_counts_df = texts_df.select("text", "training").mapInArrow(
        _count_words_in_blocks, "word string, occurrences long, count long"
    )
    return partial_counts_df.groupBy("word").agg(
        *(F.sum(c).alias(c) for c in ("occurrences", "count"))
    )


def sum_over_words(
    texts_df: DataFrame,
    lexicon_df: DataFrame,
    value_columns: Sequence[str],
    broadcast_bytes: int,
) -> DataFrame:
    """Replace `text` with `n_words` and the sums of the lexicon's `value_columns` over its words.

    `lexicon_df` must be materialized and contain every `word` with its `occurrences`. The most
    frequent words, up to `broadcast_bytes`, are broadcast for a map-side lookup. This keeps all hot
    keys out of the shuffle join that looks up the remaining words.
    """
    is_frequent = _frequency_level() >= _min_broadcast_level(
        lexicon_df, len(value_columns), broadcast_bytes
    )
    frequent_lexicon = (
        lexicon_df.filter(is_frequent)
        .select("word", *value_columns)
        .toArrow()
        .combine_chunks()
    )
    broadcast_lexicon = texts_df.sparkSession.sparkContext.broadcast(frequent_lexicon)

    def sum_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _sum_block(block, broadcast_lexicon.value)
            for block in iter_text_blocks(batches, _BLOCK_BYTES)
        )

    passthrough_schema = texts_df.drop("text").schema
    added_ddl = ", ".join(
        ["n_words long", *(f"{c} double" for c in value_columns), "rare array<string>"]
    )
    frequent_sums_df = texts_df.mapInArrow(
        sum_frequent_words,
        StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)]),
    )
    staged_df = stage(
        frequent_sums_df.withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums_df = (
        staged_df.select("row", F.explode("rare").alias("word"))
        .join(lexicon_df.filter(~is_frequent), "word")
        .groupBy("row")
        .agg(F.struct(*(F.sum(c).alias(c) for c in value_columns)).alias("rest"))
    )
    totals = (
        (F.col(c) + F.coalesce(f"rest.{c}", F.lit(0.0))).alias(c) for c in value_columns
    )
    return staged_df.join(rare_sums_df, "row", "left").select(
        *passthrough_schema.names, "n_words", *totals
    )


def _frequency_level() -> Column:
    return F.floor(F.log2("occurrences") * _LEVELS_PER_DOUBLING)


def _min_broadcast_level(
    lexicon_df: DataFrame, value_column_count: int, limit: int
) -> int:
    """Return the lowest frequency level such that all words at or above it fit in `limit` bytes.

    At most 512 levels are collected to the driver.
    """
    entry_bytes = F.octet_length("word") + 8 * (value_column_count + 1)
    level_sizes = (
        lexicon_df.groupBy(_frequency_level()).agg(F.sum(entry_bytes)).collect()
    )
    for level, size in sorted(level_sizes, reverse=True):
        limit -= size
        if limit < 0:
            return level + 1
    return 0


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the distinct words, plus each token's word id and row index."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.values, "")
    encoded = tokens.values.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(tokens).filter(is_word)
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()


def _count_words_in_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words, word_ids, row_indices = _words(block["text"])
        is_training = block["training"].to_numpy(zero_copy_only=False)[row_indices]
        yield pa.record_batch(
            {
                "word": words,
                "occurrences": np.bincount(word_ids, minlength=len(words)),
                "count": np.bincount(word_ids[is_training], minlength=len(words)),
            }
        )


def _sum_block(block: pa.RecordBatch, frequent_lexicon: pa.Table) -> pa.RecordBatch:
    words, word_ids, row_indices = _words(block["text"])
    missing_index = len(frequent_lexicon)
    lexicon_indices = (
        pc.index_in(words, frequent_lexicon["word"])
        .fill_null(missing_index)
        .to_numpy()[word_ids]
    )
    result = block.drop_columns("text")
    result = result.append_column(
        "n_words", pa.array(np.bincount(row_indices, minlength=len(block)))
    )
    for name in frequent_lexicon.column_names[1:]:
        word_values = np.append(frequent_lexicon[name].to_numpy(), 0.0)
        totals = np.bincount(
            row_indices, word_values[lexicon_indices], minlength=len(block)
        )
        result = result.append_column(name, pa.array(totals, pa.float64()))
    is_rare = lexicon_indices == missing_index
    rare_counts = np.bincount(row_indices[is_rare], minlength=len(block))
    return result.append_column(
        "rare", to_list_array(words.take(word_ids[is_rare]), rare_counts)
    )
