"""Training corpus pipeline: language filtering, deduplication, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)` and reads only `docs`, the output of the previous stage.
Every stage except the last passes all input columns through unchanged, regardless of their names.
Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from petalworks.llm import curriculum, jobs, language
from petalworks.llm.documents import (
    limit_arrow_batches,
    ensure_min_partitions,
    word_count,
)
from petalworks.llm.exact_dedup import drop_exact_duplicates
from petalworks.llm.simhash import drop_near_duplicates
from petalworks.llm.stage_results import CheckpointStore, LatestResultStore
from petalworks.llm.stored_order import with_stored_position
from petalworks.sources.inputs import read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Rows with a null `lang` are excluded from fitting but still classified. Duplicates are retained.
    """
    limit_arrow_batches(spark)
    docs = ensure_min_partitions(docs)
    return language.filter_identified_languages(
        docs, language.fit_language_profiles(docs)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text (null counts as empty), keeping the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest-id row per near-duplicate cluster. Texts without words form one cluster."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled 0 to 3 times according to the source mix.

    Null is treated as a separate source, texts without words are excluded, and duplicate rows are
    counted separately.
    """
    num_words = word_count()
    return curriculum.build_curriculum(
        docs, jobs.plan_mix(docs, num_words), num_words
    ).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training `position`, token ids and digests for every row, including duplicates.

    Null text produces no tokens.
    """
    limit_arrow_batches(spark)
    positioned_df = with_stored_position(docs).select(
        "document.doc_id", "document.text", "position"
    )
    return jobs.tokenize(positioned_df, carried=["doc_id", "position"])


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("curriculum_mix", mix_sources),
    ("bpe_round_trip", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, resume_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet.

    Each output is deleted once the next is written. With a `resume_dir` on shared storage, all
    outputs are checkpointed there instead, and a rerun on the same files skips completed stages.
    """
    docs = read_input(spark, sf_dir, "documents")
    result_store = (
        CheckpointStore(docs, resume_dir) if resume_dir else LatestResultStore(spark)
    )
    for name, stage_fn in STAGES:
        docs = result_store.stored(name, partial(stage_fn, spark, docs, sf_dir))
    return docs
