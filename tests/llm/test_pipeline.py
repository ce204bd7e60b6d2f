"""Test the corpus pipeline stages individually and end to end."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from petalworks.functions.literals import create_literal_df
from petalworks.runtime import list_dir, stage, get_working_dir
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

LANGUAGES = list(SYLLABLES)
SOURCES = ["a", "b", "b", "c", None]
CLEAN_ROWS = [
    (
        n,
        generate_text(5 + 9 * n, n, LANGUAGES[n % 3]),
        LANGUAGES[n % 3],
        SOURCES[n % 5],
        None,
    )
    for n in range(40)
]


def collect_outputs(spark, rows):
    docs = stage(
        with_conflicting_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))
    )
    results = [docs]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(stage(run_stage(spark, results[-1], "unused")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_drops_expected_rows_and_keeps_others_unchanged(spark):
    long_text = generate_text(30_000, seed=50)
    edge_cases = [
        (50, long_text, None, "b", 1),
        (None, generate_text(60, 51), "en", "a", 1),
    ]
    unknown_lang_rows = [
        (n, text, None, None, 0) for n, text in enumerate([None, "", "1 2", "мир"], 60)
    ]
    duplicates = [
        CLEAN_ROWS[7],
        (70, CLEAN_ROWS[9][1].replace(" ", "\n"), "en", "c", 1),
    ]
    near_duplicates = [(80, long_text.upper() + " more", "en", "a", 1)]
    input_rows, lang_filtered, exact_deduped, near_deduped, mixed, encoded = (
        collect_outputs(
            spark,
            CLEAN_ROWS + edge_cases + unknown_lang_rows + duplicates + near_duplicates,
        )
    )

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(lang_filtered) == count_ids(
        CLEAN_ROWS + edge_cases + duplicates + near_duplicates
    )
    assert count_ids(exact_deduped) == count_ids(
        CLEAN_ROWS + edge_cases + near_duplicates
    )
    assert count_ids(near_deduped) == count_ids(CLEAN_ROWS + edge_cases)
    assert (
        count_ids(mixed).keys() <= count_ids(near_deduped).keys()
        and max(count_ids(mixed).values()) == 3
    )
    assert all(
        row in input_rows
        for row in lang_filtered + exact_deduped + near_deduped + mixed
    )
    assert count_ids(encoded) == count_ids(mixed)
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)]])
def test_empty_or_all_null_input_yields_no_rows(spark, rows):
    assert not any(collect_outputs(spark, rows)[1:])


def test_positions_follow_mix_order_regardless_of_file_size(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_literal_df(spark, CLEAN_ROWS, DOCUMENT_SCHEMA), "unused"
    )
    expected = list(enumerate(row.doc_id for row in mixed_df.collect()))
    for docs in (mixed_df, stage(mixed_df.withColumn("_metadata", F.lit("theirs")))):
        encoded_df = corpus_pipeline.encode_tokens(spark, docs, "unused")
        assert_rows_equal(encoded_df.select("position", "doc_id"), expected)


def test_run_deduplicates_texts_across_doc_ids(spark, typical_dir, sample_documents):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    output_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, typical_dir).collect()
    }
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(texts) / 2
    )


@pytest.fixture
def small_corpus(spark, tmp_path):
    create_literal_df(spark, CLEAN_ROWS[:4], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def make_filter_stages(calls, **conditions):
    """Build stages that each record their name in `calls` and filter rows by their condition."""

    def make_stage(name):
        def run_stage(spark, docs, sf_dir):
            calls.append(name)
            return stage(docs).filter(conditions[name])

        return name, run_stage

    return list(map(make_stage, conditions))


def test_run_cleans_up_intermediate_outputs(spark, small_corpus, monkeypatch):
    stages = make_filter_stages(
        [], first="doc_id > 0", second="doc_id > 1", third="true"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    initial_entry_count = len(list_dir(spark, get_working_dir(spark)))
    assert_rows_equal(corpus_pipeline.run(spark, small_corpus), CLEAN_ROWS[2:4])
    assert len(list_dir(spark, get_working_dir(spark))) == initial_entry_count + 1


def test_run_resumes_after_failure_and_restarts_when_input_changes(
    spark, small_corpus, monkeypatch
):
    def run_pipeline(second_condition):
        calls = []
        stages = make_filter_stages(calls, first="doc_id > 0", second=second_condition)
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(
            spark.newSession(), small_corpus, f"{small_corpus}/results"
        )
        return calls, sorted(row.doc_id for row in result.collect())

    with pytest.raises(Exception, match="stopped while writing"):
        run_pipeline("isnull(assert_true(doc_id < 3, 'stopped while writing'))")
    assert run_pipeline("doc_id > 1") == (["second"], [2, 3])
    assert run_pipeline("doc_id > 1") == ([], [2, 3])
    new_docs = create_literal_df(spark, CLEAN_ROWS[4:5], DOCUMENT_SCHEMA)
    new_docs.write.parquet(f"{small_corpus}/documents.parquet", mode="append")
    assert run_pipeline("doc_id > 1") == (["first", "second"], [2, 3, 4])
