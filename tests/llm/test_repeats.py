"""Test suffix sorting and repeated substring removal against brute-force implementations."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petalworks.llm import jobs
from petalworks.llm.repeats import remove_repeats
from petalworks.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.llm.corpus import with_doc_ids, edge_case_rows, generate_text, make_text_df
from tests.support import assert_rows_equal

REPETITIVE_TEXT_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"aab"]), st.integers(1, 150)
    ),
    max_size=6,
).map(lambda parts: b"".join(pattern * count for pattern, count in parts))


def brute_force_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        t[i : i + min_length] for t in texts for i in range(len(t) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), dtype=bool)
        for start in range(len(text) - min_length + 1):
            if substring_counts[text[start : start + min_length]] > 1:
                repeat_mask[start : start + min_length] = True
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), spans.tolist(), np.frombuffer(text, np.uint8)[
            ~repeat_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, min_length, **options):
    result = remove_repeats(make_text_df(spark, rows), min_length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(list, r.spans)), bytes(r.kept)) for r in result
    ]
    assert_rows_equal(actual, brute_force_repeats(rows, min_length))


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=150, database=None)
@given(
    REPETITIVE_TEXT_STRATEGY | st.binary(max_size=200),
    st.sampled_from([7, 64, 10_000]),
    st.integers(1, 3),
)
def test_buckets_are_bounded_and_form_the_suffix_array(text, max_bucket_size, stride):
    starts = range(0, len(text), stride)
    buckets = list(
        SuffixSorter(text, max_bucket_size).sorted_buckets(
            np.array(starts, dtype=np.int64)
        )
    )
    assert all(len(bucket) <= max_bucket_size for bucket in buckets)
    assert [int(s) for bucket in buckets for s in bucket] == sorted(
        starts, key=lambda i: text[i:]
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", -1])
def test_boundary_cases_match_brute_force(spark, configure, broadcast_threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    exact_length, too_short, split_across_docs, within_doc = (
        generate_text(200, seed)[:400] for seed in range(4)
    )
    texts = [
        f"1{exact_length}2",
        f"3{exact_length}4",
        f"5{too_short[:399]}6",
        f"7{too_short[:399]}8",
        split_across_docs[:200],
        split_across_docs[200:],
        split_across_docs,
        f"{within_doc}#{generate_text(300, 7)}%{within_doc}",
        "x" * 400,
        "y" * 401,
        "é" * 250 + "ü",
        "\x00" * 5000,
    ]
    assert_matches_brute_force(spark, edge_case_rows(texts), 400)


def test_frequent_passage_is_rechunked_to_fit_block_size(spark):
    boilerplate = generate_text(40, seed=5)[:58]
    texts = [
        f"{generate_text(12, n % 100)}|{boilerplate[: 40 + n % 19]}|{generate_text(12, -n)}"
        for n in range(150)
    ]
    assert_matches_brute_force(
        spark, with_doc_ids(texts + texts[:9]), 60, block_bytes=600
    )


def test_handles_thousands_of_duplicate_rows_with_same_id(spark):
    text = generate_text(300, seed=6)
    rows = [(None, text)] * 3000 + [(1, f"#{text[:500]}#"), (2, text[::-1])]
    result = (
        remove_repeats(make_text_df(spark, rows))
        .groupBy("doc_id", F.length("kept"))
        .count()
    )
    assert_rows_equal(result, [(None, 0, 3000), (1, 2, 1), (2, len(text), 1)])


def test_short_repeats_in_a_two_letter_alphabet(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(30)]
    assert_matches_brute_force(spark, with_doc_ids(texts), 16, block_bytes=5000)


def test_finds_repeat_across_chunk_boundary_in_long_text(spark):
    random_text = random.Random(4).randbytes(600_000).hex()
    rows = with_doc_ids([random_text, random_text[2**20 - 300 : 2**20 + 500]])
    spans_df = remove_repeats(make_text_df(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows_equal(spans_df, [(0, 2**20 - 300, 2**20 + 500), (1, 0, 800)])


def test_empty_table(spark):
    assert remove_repeats(make_text_df(spark, [])).collect() == []


def test_job_hashes_retained_text(spark, typical_dir, sample_documents):
    expected = brute_force_repeats(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], 400
    )
    assert_rows_equal(
        jobs.repeated_passages(spark, typical_dir),
        [
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
            for doc_id, size, spans, retained in expected
        ],
    )
