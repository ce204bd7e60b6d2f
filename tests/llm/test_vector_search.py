"""Test inverted multi-index vector search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from petalworks.functions.literals import create_literal_df
from petalworks.llm import jobs
from petalworks.llm.multi_index import CellLayout, Codebooks
from petalworks.llm.vector_search import (
    build_index,
    estimate_candidates_for_recall,
    search,
    prepare_vectors,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import INF, NAN, collect_rows


def make_valid_vectors_df(spark, rows):
    df = create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    return prepare_vectors(with_conflicting_columns(df))


def brute_force_top_k(vectors, k):
    """Yield top-k `(query_id, rank, vec_id, score)` from `{id: vector}` for query IDs divisible by 20."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), dtype=float)
    for query_id, query in zip(ids.tolist(), matrix):
        if query_id % 20 == 0:
            scores = np.cumsum(matrix * query, axis=1)[:, -1]
            top_k = [
                i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
            ][:k]
            yield from (
                (query_id, rank, int(ids[i]), float(scores[i]))
                for rank, i in enumerate(top_k, 1)
            )


def recall(actual, expected):
    ground_truth = {(query, vec, score) for query, _, vec, score in expected}
    return len(
        ground_truth & {(query, vec, score) for query, _, vec, score in actual}
    ) / len(ground_truth)


def test_traverse_visits_all_cells_in_ascending_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(500, 7)), 9)
    query = rng.normal(size=7)
    assert (
        list(codebooks.traverse(query))
        == np.argsort(codebooks.cell_distances(query)).tolist()
    )


def test_skewed_cell_is_sharded_and_all_its_shards_are_probed():
    layout = CellLayout(np.array([5, 0, 300, 5]), shard_rows=100)
    shards = layout.shard_of(np.full(300, 2), np.arange(-150, 150))
    assert np.bincount(shards).max() <= 100
    assert layout.visits(np.array([2]))[0].tolist() == sorted(set(shards))


def test_exhaustive_search_is_exact_with_many_ties(spark):
    matrix = np.random.default_rng(1).normal(size=(2400, 9))
    matrix[::3] = 2 * matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -40))
    vectors_df = make_valid_vectors_df(spark, vectors.items())
    full_index = build_index(vectors_df)
    pruned_index = full_index.for_top(5)
    assert (full_index.layout.sizes.sum(), pruned_index.layout.sizes.sum()) == (
        2400,
        1606,
    )
    for index in (full_index, pruned_index):
        result_df = search(index, vectors_df.filter("vec_id % 20 = 0"), 5, len(vectors))
        assert sorted(collect_rows(result_df)) == list(brute_force_top_k(vectors, 5))


def test_estimated_candidate_count_is_small_and_meets_recall_on_clustered_data(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
    vectors = dict(enumerate((centres + 0.2 * rng.normal(size=centres.shape)).tolist()))
    vectors_df = make_valid_vectors_df(spark, vectors.items())
    index = build_index(vectors_df, sample_rows=2000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    num_candidates = estimate_candidates_for_recall(
        index, queries_df, 10, sample_queries=100
    )
    assert (
        index.layout.sizes.sum() == len(vectors) and num_candidates < len(vectors) / 4
    )
    assert (
        recall(
            collect_rows(search(index, queries_df, 10, num_candidates)),
            brute_force_top_k(vectors, 10),
        )
        >= 0.9
    )


def test_invalid_vectors_are_dropped_and_short_vectors_are_zero_padded(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [1.0, -INF]]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-3.0]),
        (2, [1.0, 1.0, 9.0]),
        (None, [5.0]),
    ]
    vectors_df = make_valid_vectors_df(
        spark, rows + [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), 20, 1
    )
    assert sorted(collect_rows(result_df)) == [(0, 1, 2, 3.0), (0, 2, 1, -3.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0, 2.0]), (2, [2.0, 1.0])]])
def test_search_returns_empty_without_rows_candidates_or_queries(spark, rows):
    vectors_df = make_valid_vectors_df(spark, rows)
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert (
        search(
            index, queries_df, 3, estimate_candidates_for_recall(index, queries_df, 3)
        ).collect()
        == []
    )


def test_job_meets_target_recall_with_exact_scores(spark, typical_dir):
    table = pq.read_table(f"{typical_dir}/embeddings.parquet").to_pydict()
    expected = list(
        brute_force_top_k(dict(zip(table["vec_id"], table["embedding"])), 20)
    )
    actual = sorted(collect_rows(jobs.nearest_embeddings(spark, typical_dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.9
