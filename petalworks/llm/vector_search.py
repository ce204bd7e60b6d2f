"""Approximate maximum inner product search over an inverted multi-index.

Every row is indexed. Each query probes its nearest cells until they hold enough candidates, then is
shuffled to the shards of those cells, where the candidates are reranked on the original vectors.
`estimate_candidates_for_recall` calibrates the candidate count against a brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petalworks.llm.blocks import (
    to_list_array,
    find_equal_runs,
    positions_within_groups,
)
from petalworks.llm.documents import column
from petalworks.llm.joins import left_join_lookup
from petalworks.llm.multi_index import CellLayout, Codebooks, as_matrix
from petalworks.runtime import shuffle_partitions, stage

_MIN_SHARD_ROWS, _MAX_SHARD_VALUES = 512, 2**22
_SCORES_AT_ONCE, _PROBES_AT_ONCE = 2**20, 2**12
_MATCH_SCHEMA = "query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class VectorIndex:
    """All valid rows as `(vec_id, vector, cell)`, with the codebooks and the size of each cell."""

    entries: DataFrame
    codebooks: Codebooks
    layout: CellLayout

    def for_top(self, k: int) -> VectorIndex:
        """Return an index without the duplicate vectors that cannot appear in any top `k`.

        Equal vectors tie, and ties go to the smaller id, so only the first `k + 1` of them can be
        returned: one may be the query itself. Each task drops the others before the shuffle.
        """
        duplicate_rank = F.row_number().over(
            Window.partitionBy("cell", "vector").orderBy("vec_id")
        )
        pruned_df = self.entries.withColumn("copy", duplicate_rank).filter(
            F.col("copy") <= k + 1
        )
        return _index_from_entries(pruned_df.drop("copy"), self.codebooks)


def prepare_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the valid `(vec_id, vector)` rows, staged for use as index entries or queries.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite value. Rows are deduplicated by id, keeping the smallest vector.
    Other columns are ignored.
    """
    all_finite = (
        "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    return stage(
        df.select(column(id_column).cast("long"), column(vector_column))
        .toDF("vec_id", "vector")
        .filter(f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def build_index(
    vectors_df: DataFrame,
    rows_per_cell: int = 16,
    max_centroids: int = 1024,
    sample_rows: int = 32_768,
) -> VectorIndex:
    """Index every row from `prepare_vectors`, in cells of about `rows_per_cell` rows.

    The codebooks are fitted on at most `sample_rows` rows. They have at most `max_centroids` each,
    whose square bounds the table of cell sizes. Shorter vectors are zero-padded.
    """
    row_count, dimensions = vectors_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    sample = as_matrix(
        _sample_vectors(vectors_df, row_count, sample_rows)["vector"], dimensions or 1
    )
    codebooks = Codebooks.fit(
        sample, min(math.isqrt(row_count // rows_per_cell) + 1, max_centroids)
    )

    @F.arrow_udf("int")
    def assign_cell(vector: pa.Array) -> pa.Array:
        return pa.array(
            codebooks.cell_of(as_matrix(vector, codebooks.dimensions)), pa.int32()
        )

    return _index_from_entries(
        vectors_df.withColumn("cell", assign_cell("vector")), codebooks
    )


def estimate_candidates_for_recall(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_queries: int = 256,
) -> int:
    """Estimate how many candidates per query `search` needs to reach the target `recall` at `k`.

    Ground truth comes from a brute-force search for at most `sample_queries` queries. The depth of
    each true neighbour is the number of candidates scanned before its cell is reached.
    """
    codebooks, layout = index.codebooks, index.layout
    sample = _sample_vectors(queries_df, queries_df.count(), sample_queries)
    query_ids = sample["vec_id"].to_numpy()
    query_matrix = as_matrix(sample["vector"], codebooks.dimensions)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = _Shard(batch, codebooks.dimensions)
            yield shard.best(
                query_ids, query_matrix, query_matrix @ shard.vectors.T, k + 1
            )

    matches_df = index.entries.mapInArrow(brute_force_search, _MATCH_SCHEMA).filter(
        "vec_id != query_id"
    )
    ground_truth = _select_top_k(matches_df, k).toArrow()
    true_query_ids = ground_truth["query_id"].to_numpy()
    true_cells = ground_truth["cell"].to_numpy()
    depths = []
    rows_before = np.zeros_like(layout.sizes)
    for query_id, query in zip(query_ids, query_matrix, strict=True):
        order = np.argsort(codebooks.cell_distances(query), kind="stable")
        rows_before[order] = np.cumsum(layout.sizes[order]) - layout.sizes[order]
        depths += rows_before[true_cells[true_query_ids == query_id]].tolist()
    return int(np.quantile(depths, recall, method="higher")) + 1 if depths else k


def search(
    index: VectorIndex, queries_df: DataFrame, k: int, min_candidates: int
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's top `k` of at least `min_candidates`.

    `queries_df` comes from `prepare_vectors`, and the row with the query's own id is excluded. The
    score is the inner product of the original vectors, summed in double precision in element order.
    Ties go to the smaller id. With fewer than `k` other rows a query gets them all, and without
    rows or queries the result is empty. Duplicate query vectors are searched once.
    """
    distinct_queries_df = stage(
        queries_df.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("askers")
        )
    )
    neighbours_df = (
        _select_top_k(
            _search_shards(index, distinct_queries_df, k + 1, min_candidates), k + 1
        )
        .groupBy(F.col("query_id").alias("vec_id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias(
                "nearest"
            )
        )
        .join(distinct_queries_df, "vec_id")
        .drop("vec_id")
    )
    top_k_excluding_self = F.expr(
        f"slice(filter(nearest, found -> found.vec_id != query_id), 1, {k:d})"
    )
    return (
        left_join_lookup(
            queries_df.withColumnRenamed("vec_id", "query_id"),
            neighbours_df,
            ["vector"],
            "askers",
        )
        .select("query_id", F.posexplode(top_k_excluding_self))
        .selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
    )


def _index_from_entries(entries_df: DataFrame, codebooks: Codebooks) -> VectorIndex:
    entries_df = stage(entries_df)
    cell_counts = entries_df.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.cells, dtype=np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    rows_per_partition = (
        int(cell_sizes.sum()) // shuffle_partitions(entries_df.sparkSession) + 1
    )
    rows_per_shard = max(
        min(rows_per_partition, _MAX_SHARD_VALUES // codebooks.dimensions),
        _MIN_SHARD_ROWS,
    )
    return VectorIndex(entries_df, codebooks, CellLayout(cell_sizes, rows_per_shard))


def _search_shards(
    index: VectorIndex, queries_df: DataFrame, k: int, min_candidates: int
) -> DataFrame:
    """Return each query's top `k` entries from every shard that it probes."""
    codebooks, layout = index.codebooks, index.layout

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(layout.shard_of(cells.to_numpy(), hashes.to_numpy()))

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_probes(
                batch, codebooks, layout, max(min_candidates, k)
            )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rerank_shards(batches, codebooks.dimensions, k)

    # Sort key `turn` is 2n for shard n's entries and 2n + 1 for its queries, so only entries are buffered.
    vector_type = queries_df.schema["vector"].dataType.simpleString()
    probes_df = queries_df.select("vec_id", "vector").mapInArrow(
        build_probes, f"vec_id long, vector {vector_type}, turn long, cells array<int>"
    )
    copartitioned_df = (
        index.entries.withColumn("turn", 2 * assign_shard("cell", F.xxhash64("vec_id")))
        .unionByName(probes_df, allowMissingColumns=True)
        .repartition(
            shuffle_partitions(queries_df.sparkSession), F.shiftright("turn", 1)
        )
        .sortWithinPartitions("turn", "cell")
    )
    return copartitioned_df.mapInArrow(rerank, _MATCH_SCHEMA)


class _Shard:
    """A subset of the index entries, held in memory to score batches of queries."""

    def __init__(self, entries: pa.RecordBatch, dimensions: int) -> None:
        self.ids = entries["vec_id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = as_matrix(entries["vector"], dimensions)
        self._error_bounds = (
            np.abs(self.vectors).max(axis=0) * 4 * dimensions * np.finfo(float).eps
        )

    def rerank(self, probes: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top `k` entries in each probe's cells. Entries must be sorted by cell."""
        queries = as_matrix(probes["vector"], self.vectors.shape[1])
        cells = probes["cells"].flatten().to_numpy()
        order = np.argsort(cells, kind="stable")
        query_indices = np.repeat(
            np.arange(len(probes)), probes["cells"].value_lengths()
        )[order]
        approx_scores = np.full((len(probes), len(self.ids)), -np.inf)
        for run in find_equal_runs(cells[order]):
            cell = cells[order[run.start]]
            cell_slice = slice(*np.searchsorted(self.cells, [cell, cell + 1]))
            approx_scores[query_indices[run], cell_slice] = (
                queries[query_indices[run]] @ self.vectors[cell_slice].T
            )
        return self.best(probes["vec_id"].to_numpy(), queries, approx_scores, k)

    def best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        approx_scores: np.ndarray,
        k: int,
    ) -> pa.RecordBatch:
        """Return each query's top `k` entries, given matrix products with `-inf` for skipped ones.

        A matrix product may round equal vectors differently. Entries within its error bound of the
        k-th best score are therefore rescored in a fixed summation order, which keeps ties exact.
        """
        kth_index = max(len(self.ids) - k, 0)
        thresholds = (
            np.partition(approx_scores, kth_index)[:, kth_index]
            - np.abs(queries) @ self._error_bounds
        )
        query_indices, entry_indices = np.nonzero(
            (approx_scores >= thresholds[:, None]) & (approx_scores > -np.inf)
        )
        scores = np.zeros(len(query_indices))
        for query_components, entry_components in zip(
            queries.T, self.vectors.T, strict=True
        ):
            scores += query_components[query_indices] * entry_components[entry_indices]
        order = np.lexsort((self.ids[entry_indices], -scores, query_indices))
        top_k = order[positions_within_groups(np.bincount(query_indices)) < k]
        return pa.record_batch(
            {
                "query_id": query_ids[query_indices[top_k]],
                "vec_id": self.ids[entry_indices[top_k]],
                "cell": self.cells[entry_indices[top_k]],
                "score": scores[top_k],
            }
        )


def _sample_vectors(
    vectors_df: DataFrame, row_count: int, limit: int
) -> pa.RecordBatch:
    """Sample the `limit` rows with the smallest id hashes. The filter avoids sorting all rows."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64("vec_id"), 1) / 2.0**63
    sample_df = (
        vectors_df.filter(hash_fraction <= 2 * limit / max(row_count, 1))
        .orderBy(hash_fraction, "vec_id")
        .limit(limit)
    )
    table = sample_df.toArrow()
    return pa.record_batch(
        [array.combine_chunks() for array in table.columns], table.column_names
    )


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches_df.withColumn("rank", F.row_number().over(score_window)).filter(
        F.col("rank") <= k
    )


def _generate_probes(
    queries: pa.RecordBatch,
    codebooks: Codebooks,
    layout: CellLayout,
    min_candidates: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per query and probed shard, listing the cells to scan there."""
    buffer, buffered_count = [], 0
    for query_index, query in enumerate(
        as_matrix(queries["vector"], codebooks.dimensions)
    ):
        shards, cells = layout.visits(
            layout.first_cells(codebooks.traverse(query), min_candidates)
        )
        probed_shards, cell_counts = np.unique(shards, return_counts=True)
        buffer.append(
            (
                np.full(len(probed_shards), query_index),
                2 * probed_shards + 1,
                cell_counts,
                cells,
            )
        )
        buffered_count += len(probed_shards)
        if buffered_count >= _PROBES_AT_ONCE or query_index == len(queries) - 1:
            query_indices, sort_keys, cell_counts, cells = map(
                np.concatenate, zip(*buffer, strict=True)
            )
            probes = queries.take(query_indices).append_column(
                "turn", pa.array(sort_keys)
            )
            yield probes.append_column("cells", to_list_array(cells, cell_counts))
            buffer, buffered_count = [], 0


def _rerank_shards(
    batches: Iterator[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    keyed_chunks = (
        (batch["turn"][run.start].as_py(), batch[run])
        for batch in batches
        for run in find_equal_runs(batch["turn"].to_numpy())
    )
    shard, probe_sort_key = None, None
    for sort_key, group in groupby(keyed_chunks, itemgetter(0)):
        if sort_key % 2 == 0:
            shard = _Shard(pa.concat_batches([chunk for _, chunk in group]), dimensions)
            probe_sort_key = sort_key + 1
        elif sort_key == probe_sort_key:
            batch_size = _SCORES_AT_ONCE // len(shard.ids) + 1
            for _, probes in group:
                for start in range(0, len(probes), batch_size):
                    yield shard.rerank(probes.slice(start, batch_size), k)
