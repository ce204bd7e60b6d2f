"""Score documents by their marginal probability under a unigram model of subword pieces.

Pieces never span whitespace, so a document's lattice is the concatenation of its word lattices, and
its probability is the product of theirs. Each distinct word is therefore scored only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalworks.llm.blocks import slice_by_bytes, iter_text_blocks
from petalworks.llm.documents import column, valid_utf8_text
from petalworks.llm.lattice import Lattice, PieceModel
from petalworks.llm.words import count_words, sum_over_words
from petalworks.runtime import stage

_WORD_BLOCK_BYTES = 2**17


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    training: Column,
    corpus_share: float = 0.5,
    broadcast_bytes: int = 8 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text under two models.

    Each text is split on ASCII whitespace, with A-Z lowercased and one end token appended.
    `score` marginalizes over all segmentations of the words into the pieces of `model`. It
    interpolates the model's probabilities (weight `1 - corpus_share`) with the expected piece
    frequencies in the rows where `training` is true. `base_score` uses a word unigram model of
    those rows with add-one smoothing. The output also has `doc_id`, `training`, `n_tokens`,
    `n_known` (tokens seen in training) and `train_tokens`. At most `broadcast_bytes` of frequent
    words are broadcast.

    A null or empty text is just the end token, and long words are never truncated. A null
    `training` is treated as false; without training rows, `model` is used unchanged. Null ids and
    duplicate rows are counted and scored like any other. Other columns are ignored, and empty
    input gives an empty result.
    """
    if not 0 <= corpus_share < 1:
        raise ValueError("corpus_share must be at least 0 and below 1")
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        valid_utf8_text(text_column).alias("text"),
    )
    word_counts = stage(count_words(texts))
    train_counts = word_counts.filter("count > 0")
    n_train_docs = texts.filter("training").count()
    n_train_words, vocab_size = train_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    n_train_tokens = n_train_words + n_train_docs
    smoothed_total = n_train_tokens + vocab_size + (n_train_docs > 0) + 1
    end_probability = (n_train_docs + 1) / (n_train_tokens + 2)

    adapted_model = model.blended(
        _compute_expected_counts(train_counts, model), corpus_share
    )
    score_columns = {
        "known": (F.col("count") > 0).cast("double"),
        "base": F.log10((F.col("count") + 1) / smoothed_total),
        "marginal": _log10_likelihood(adapted_model, "word")
        + math.log10(1 - end_probability),
    }
    word_scores = stage(word_counts.withColumns(score_columns).drop("count"))
    return sum_over_words(
        texts, word_scores, list(score_columns), broadcast_bytes
    ).select(
        "doc_id",
        "training",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10((n_train_docs + 1) / smoothed_total)).alias(
            "base_score"
        ),
        (F.col("marginal") + math.log10(end_probability)).alias("score"),
    )


def _compute_expected_counts(word_counts: DataFrame, model: PieceModel) -> np.ndarray:
    """Return each piece's expected count over all `(word, count)` rows, indexed by trie node."""
    n_nodes = len(model.log_probabilities)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_nodes)
        for block in iter_text_blocks(batches, _WORD_BLOCK_BYTES, "word"):
            counts += _build_lattice(model, block["word"]).expected_uses(
                block["count"].to_numpy()
            )
        used_nodes = np.flatnonzero(counts)
        yield pa.record_batch({"node": used_nodes, "uses": counts[used_nodes]})

    partial_counts = word_counts.select("word", "count").mapInArrow(
        aggregate_partition, "node long, uses double"
    )
    totals = partial_counts.groupBy("node").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["node"].to_numpy(), totals["uses"].to_numpy(), minlength=n_nodes
    )


def _log10_likelihood(model: PieceModel, word_column: str) -> Column:
    @F.arrow_udf("double")
    def score_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            for rows in slice_by_bytes(words, _WORD_BLOCK_BYTES):
                yield pa.array(
                    _build_lattice(model, words[rows]).log_likelihoods() / math.log(10)
                )

    return score_words(word_column)


def _build_lattice(model: PieceModel, words: pa.Array) -> Lattice:
    return Lattice(model, words.cast(pa.large_binary()).to_pylist())
