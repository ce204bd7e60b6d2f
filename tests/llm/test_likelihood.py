"""Test lattice likelihoods against a brute-force enumeration of all segmentations."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from petalworks.llm import jobs
from petalworks.llm.lattice import Lattice, PieceModel
from petalworks.llm.likelihood import score_documents
from tests.llm.corpus import with_doc_ids, edge_case_rows, generate_text, make_text_df
from tests.support import assert_rows_equal

WEIGHTS = {bytes([byte]): 1.0 for byte in range(256)} | {
    b" a": 90.0,
    b"ab": 70.0,
    b"ba": 30.0,
    b"aba": 50.0,
    b" abab": 20.0,
    "é".encode(): 10.0,
}
PROBABILITIES = {
    piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}
TOY_MODEL = PieceModel.from_scores(
    {piece: math.log(weight) for piece, weight in WEIGHTS.items()}
)


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    return PieceModel.from_sentencepiece(tokenizer_dir / jobs.PIECE_FILE)


def segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in WEIGHTS:
            yield from ([word[:end], *rest] for rest in segmentations(word[end:]))


def marginal_probability(word, probabilities):
    return sum(
        math.prod(map(probabilities.get, segmentation))
        for segmentation in segmentations(b" " + word)
    )


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(rows, is_training):
    counts = Counter(
        t for doc_id, text in rows if is_training(doc_id) for t in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        train_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in train_counts
        )
        yield doc_id, is_training(doc_id), len(train_counts), sum(
            c > 0 for c in train_counts
        ), total, score


def test_forward_algorithm_sums_over_all_segmentations():
    words = [b"a", b"abababa", "béaba".encode(), b"\x00", b"ab", b"abab"]
    expected = [math.log(marginal_probability(word, PROBABILITIES)) for word in words]
    assert Lattice(TOY_MODEL, words).log_likelihoods() == pytest.approx(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aabbzé", min_size=1, max_size=10).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_multi_segment_words_match_brute_force(words):
    word_counts = np.arange(len(words)) + 1
    piece_counts = Counter()
    for word, count in zip(words, word_counts):
        marginal = marginal_probability(word, PROBABILITIES)
        for segmentation in segmentations(b" " + word):
            for piece in segmentation:
                piece_counts[piece] += (
                    count * math.prod(map(PROBABILITIES.get, segmentation)) / marginal
                )
    lattice = Lattice(TOY_MODEL, words)
    expected = [math.log(marginal_probability(word, PROBABILITIES)) for word in words]
    assert lattice.log_likelihoods() == pytest.approx(expected)
    actual_counts = lattice.expected_uses(word_counts)
    assert sorted(actual_counts[actual_counts > 0]) == pytest.approx(
        sorted(piece_counts.values())
    )


def test_unsegmentable_word_has_zero_probability():
    model = PieceModel.from_scores({b" ": 0.0, b"a": 0.0})
    log_likelihoods = Lattice(model, [b"aza", b"a"]).log_likelihoods()
    assert log_likelihoods == pytest.approx([-math.inf, math.log(1 / 4)])


def test_very_long_word_does_not_underflow():
    (log_likelihood,) = Lattice(TOY_MODEL, [b"z" * 20_000]).log_likelihoods()
    assert log_likelihood == pytest.approx(20_001 * math.log(PROBABILITIES[b"z"]))


def test_document_scores_match_brute_force_with_model_adapted_on_training_rows_only(
    spark,
):
    texts = ["abab ab ABAB", "baba\taé", None, "abab bbb bbb bbb", ""]
    piece_counts = Counter()
    for word in b"abab ab abab baba a\xc3\xa9".split():
        for segmentation in segmentations(b" " + word):
            posterior = math.prod(
                map(PROBABILITIES.get, segmentation)
            ) / marginal_probability(word, PROBABILITIES)
            for piece in segmentation:
                piece_counts[piece] += posterior
    adapted_probs = {
        piece: (p + piece_counts[piece] / piece_counts.total()) / 2
        for piece, p in PROBABILITIES.items()
    }
    eos_prob = (3 + 1) / (8 + 2)

    def score_text(text):
        token_probs = (
            marginal_probability(t, adapted_probs) * (1 - eos_prob) if t else eos_prob
            for t in tokenize(text)
        )
        return sum(map(math.log10, token_probs))

    scored_df = score_documents(
        make_text_df(spark, with_doc_ids(texts)), TOY_MODEL, F.col("doc_id") < 3
    )
    assert_rows_equal(
        scored_df.select("doc_id", "score"), with_doc_ids(map(score_text, texts))
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 2**23])
def test_word_counts_do_not_depend_on_broadcast_threshold(
    spark, pieces, broadcast_bytes
):
    rows = edge_case_rows(generate_text(80, seed) for seed in range(12))
    is_training = F.col("doc_id") % 2 != 0
    scored_df = score_documents(
        make_text_df(spark, rows), pieces, is_training, 0.5, broadcast_bytes
    )
    result = scored_df.collect()
    assert_rows_equal(
        [row[:-1] for row in result],
        reference_unigram_scores(rows, lambda doc_id: bool(doc_id and doc_id % 2)),
    )
    assert all(-math.inf < row.score < 0 for row in result)


def test_held_out_text_scores_higher_than_reversed_text(spark, pieces):
    texts = [generate_text(200, seed) for seed in range(10)]
    docs = make_text_df(spark, with_doc_ids([*texts, texts[-1][::-1]]))
    scored_df = score_documents(docs, pieces, F.col("doc_id") < 9)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert scores[10] < 1.2 * scores[9] < 0


def test_sentencepiece_scores_are_normalized_to_probabilities(pieces):
    assert np.exp(pieces.log_probabilities).sum() == pytest.approx(1)
    common_score, rare_score = Lattice(pieces, [b"the", b"xqz"]).log_likelihoods()
    assert rare_score < common_score


@pytest.mark.parametrize("rows", [[], [(1, "ab")], [(1, None)]])
def test_empty_input_or_empty_training_set(spark, rows):
    scored_df = score_documents(make_text_df(spark, rows), TOY_MODEL, F.lit(False))
    assert_rows_equal(
        scored_df.drop("score"), reference_unigram_scores(rows, lambda _: False)
    )


def test_job_holds_out_one_seventh_of_documents(spark, typical_dir, sample_documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    expected = reference_unigram_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    assert_rows_equal(
        jobs.lattice_likelihood(spark, typical_dir).drop("score"),
        [(doc_id, not is_training, *rest) for doc_id, is_training, *rest in expected],
    )
