"""Test Golomb coding, the fingerprint exchange and exact deduplication."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petalworks.llm import golomb, jobs, jobs_sql
from petalworks.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_candidate_duplicate_ids,
)
from petalworks.runtime import BROADCAST_SETTING
from tests.llm.corpus import edge_case_rows, generate_text, make_text_df
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_dedup(rows):
    normalized_texts = [re.sub("[ \t-\r]+", " ", text or "") for _, text in rows]
    for (doc_id, _), text in zip(rows, normalized_texts):
        group_ids = [
            row[0] for row, other in zip(rows, normalized_texts) if other == text
        ]
        keep_id = min(
            (member for member in group_ids if member is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


@settings(deadline=None, database=None)
@given(st.integers(1, 2**60), st.lists(st.integers(0, 2**60), max_size=50))
def test_golomb_round_trip(universe, raw_values):
    values = np.array(
        sorted(value % universe for value in raw_values + raw_values[:2]),
        dtype=np.int64,
    )
    decoded = golomb.decode(golomb.encode(values, universe), len(values), universe)
    assert decoded.tolist() == values.tolist()


def test_golomb_code_length_is_close_to_entropy():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 10, size=10_000))
    assert 8 * len(golomb.encode(values, 10_000 << 10)) / len(values) < 11.7


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    text = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5900).cast("string")
    hashes_df = spark.range(0, 6000, 1, 5).select("id", F.sha2(text, 256))
    candidate_ids = {
        row[0]
        for row in find_candidate_duplicate_ids(
            hashes_df.toDF("doc_id", "text_sha256"), 10
        ).collect()
    }
    paired_ids = {
        n + offset
        for n in range(100)
        for offset in (0, 5900)
        if n % 3 and (n + 5900) % 3
    }
    duplicate_ids = set(range(0, 6000, 3)) | paired_ids
    assert duplicate_ids <= candidate_ids and len(candidate_ids - duplicate_ids) < 20


@pytest.mark.parametrize("spare_bits, broadcast_bytes", [(10, 2**26), (0, 0)])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, configure, spare_bits, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    long_text = generate_text(20_000, seed=1)
    texts = [
        "a b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        long_text + "x",
        long_text + "y",
    ]
    rows = [
        *edge_case_rows([*texts, *["hot"] * 40, *map(str, range(60))]),
        (None, "a b"),
        (0, "shared"),
    ]
    result = find_exact_duplicates(make_text_df(spark, rows), spare_bits)
    assert_rows_equal(result.drop("text_hash"), brute_force_dedup(rows))


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_keeps_one_unmodified_row_per_distinct_text(spark, configure, broadcast_bytes):
    configure(BROADCAST_SETTING, broadcast_bytes)
    unique_rows = [(1, "a  b"), (2, "own text"), (3, None), (None, "x"), (None, "y")]
    duplicate_rows = [
        (1, "a  b"),
        (1, "a\nb"),
        (2, "a b"),
        (4, ""),
        (None, "x"),
        (None, "own text"),
    ]
    deduped_df = drop_exact_duplicates(
        make_text_df(spark, unique_rows + duplicate_rows)
    )
    normalized_columns = {"text": F.regexp_replace("text", r"\s+", " ")}
    assert_rows_equal(
        deduped_df.withColumns(normalized_columns).collect(),
        make_text_df(spark, unique_rows).withColumns(normalized_columns).collect(),
    )
    assert {(row.doc_id, row.text) for row in deduped_df.collect()} <= set(
        unique_rows + duplicate_rows
    )


def test_empty_table(spark):
    assert find_exact_duplicates(make_text_df(spark, [])).collect() == []


def test_job_matches_sql(spark, typical_dir):
    result = jobs.exact_dedup(spark, typical_dir)
    assert_matches_sql(result, typical_dir, jobs_sql.EXACT_DEDUP_CTE)
