"""Corpus jobs over a data directory's `documents` and `embeddings`, with production settings.

Each job applies one operator to a full table and returns per-row results, hashing large outputs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.llm import bpe, curriculum, language, vector_search
from petalworks.llm.documents import (
    limit_arrow_batches,
    ensure_min_partitions,
    text_or_empty,
    word_count,
)
from petalworks.llm.exact_dedup import find_exact_duplicates
from petalworks.llm.lattice import PieceModel
from petalworks.llm.likelihood import score_documents
from petalworks.llm.repeats import remove_repeats
from petalworks.llm.secret_spans import PATTERN_KINDS, find_secrets
from petalworks.llm.sharding import assign_shards
from petalworks.llm.simhash import find_near_duplicates
from petalworks.operators.lookup import join_lookup
from petalworks.runtime import stage
from petalworks.sources.inputs import read_input

PIECE_FILE = "piece_bpe_32k.model"
BPE_FILE = "word_bpe_49k.json"
NEIGHBOURS, QUERY_EVERY = 20, 20
SHARDS = 24
# Assigned round-robin: high-weight sources ramp down over training and low-weight sources ramp up.
SOURCE_WEIGHTS = (5, 2, 1)
SOURCE_SCHEDULES = ([1.5, 1.0, 0.5], [1.0, 1.0, 1.0], [0.25, 0.75, 2.25])


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document using pattern matching and token randomness tests."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=4)
    prediction = language.predict_language(
        language.fit_language_profiles(docs.filter(~is_held_out))
    )
    return docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every 20th embedding by inner product."""
    vectors = vector_search.prepare_vectors(read_input(spark, data_dir, "embeddings"))
    index = vector_search.build_index(vectors).for_top(NEIGHBOURS)
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    num_candidates = vector_search.estimate_candidates_for_recall(
        index, queries, NEIGHBOURS
    )
    return vector_search.search(index, queries, NEIGHBOURS, num_candidates)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once and report per-document stats."""
    return remove_repeats(_read_documents(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    piece_model = PieceModel.from_sentencepiece(
        _tokenizer_path(tokenizer_dir, PIECE_FILE)
    )
    scored = score_documents(
        _read_documents(spark, data_dir), piece_model, training=~_is_held_out(folds=7)
    )
    with_held_out_flag = scored.withColumn("training", ~F.col("training"))
    return with_held_out_flag.withColumnRenamed("training", "held_out")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id with the same whitespace-normalized text."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate component."""
    components = find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training mix."""
    sized_docs = stage(
        read_input(spark, data_dir, "documents")
        .select("doc_id", "source", word_count().alias("size"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    sources = plan_mix(sized_docs, F.col("size"))
    sample_stats = (
        curriculum.build_curriculum(sized_docs, sources, F.col("size"))
        .groupBy("document.row")
        .agg(F.sum("size").alias("taken"), F.min("position").alias("first_position"))
    )
    targets = sources.select("source", "documents", "source_size", "target")
    return (
        join_lookup(
            sized_docs.join(sample_stats, "row", "left"),
            targets,
            ["source"],
            "documents",
        )
        .fillna({"taken": 0})
        .select("doc_id", "size", "source_size", "target", "taken", "first_position")
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards of equal row count, co-locating identical texts."""
    text_bytes = text_or_empty("text").cast("binary")
    doc_metadata = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(stage(doc_metadata), SHARDS, key=F.col("text_hash")).select(
        "document.doc_id",
        "document.size",
        "document.text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def plan_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Return the production schedule and target for each source, capped at three epochs."""
    weighted_sources = curriculum.compute_source_stats(docs, size).withColumns(
        {
            "weight": curriculum.assign_by_source_rank(SOURCE_WEIGHTS),
            "schedule": curriculum.assign_by_source_rank(SOURCE_SCHEDULES),
        }
    )
    return curriculum.allocate_budget(weighted_sources, budget=1.0, max_epochs=3)


def tokenize(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    carried: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document, passing through the `carried` columns.

    Adds `n_tokens`, digests of the token ids and decoded text, and `ids`.
    """
    vocabulary = bpe.Vocabulary(_tokenizer_path(tokenizer_dir, BPE_FILE))
    tokenized = docs.select(*carried, bpe.round_trip(vocabulary).alias("coded"))
    return tokenized.select(*carried, "coded.*").select(
        *carried,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return ensure_min_partitions(read_input(spark, data_dir, "documents"))


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        2
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Path(directory) / filename
