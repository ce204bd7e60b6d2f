"""Test consistent hashing: bounded loads, clockwise overflow and limited movement on resharding."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from petalworks.llm import jobs
from petalworks.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import edge_case_rows, make_text_df
from tests.support import assert_rows_equal, collect_rows


def assert_balanced_and_contiguous(assignments, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_shard_assignment(keys, ring):
    """Assign each `(point, id)` key by probing one node per pass until a shard has capacity."""
    base_capacity, remainder = divmod(len(keys), ring.shards)
    pending = [
        (doc_id, bisect_left(ring.points.tolist(), point))
        for point, doc_id in sorted(keys)
    ]
    loads = Counter()
    while pending:
        overflow = []
        for doc_id, node in pending:
            shard = int(ring.owners[node % len(ring.owners)])
            if loads[shard] < base_capacity + (shard < remainder):
                yield doc_id, shard, loads[shard]
                loads[shard] += 1
            else:
                overflow.append((doc_id, node + 1))
        pending = overflow


def test_assignment_matches_reference_with_skewed_keys(spark):
    docs = spark.range(1003).toDF("doc_id")
    key = F.when(F.col("doc_id") % 3 != 0, F.col("doc_id"))
    assignments_df = assign_shards(docs, 7, key, virtual_nodes=5).select(
        "document.doc_id", "shard", "slot"
    )
    keys = collect_rows(docs.select(F.xxhash64(key), "doc_id"))
    assert_rows_equal(
        assignments_df, reference_shard_assignment(keys, HashRing.build(7, 5))
    )
    assert_balanced_and_contiguous(collect_rows(assignments_df.drop("doc_id")), 7)


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(
            collect_rows(
                assign_shards(docs, num_shards, F.col("doc_id")).select(
                    "document.doc_id", "shard"
                )
            )
        )
        for num_shards in (24, 25)
    )
    assert (
        sum(before[doc_id] != after[doc_id] for doc_id in before) / len(before) < 2 / 25
    )


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_assigns_every_edge_case_row_and_preserves_columns(spark, shards):
    docs = make_text_df(spark, edge_case_rows())
    assignments = assign_shards(docs, shards, F.col("text")).collect()
    assert_rows_equal([row.document for row in assignments], docs.collect())
    assert_balanced_and_contiguous(
        [(row.shard, row.slot) for row in assignments], shards
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs = spark.range(500).toDF("doc_id")
    write_shards(assign_shards(docs, 2, F.col("doc_id")), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
        ] == list(range(250))


def test_empty_table(spark):
    assert assign_shards(make_text_df(spark, []), 4, F.col("text")).collect() == []


def test_job_assigns_every_document_to_a_shard(spark, typical_dir, sample_documents):
    result = jobs.ring_shards(spark, typical_dir)
    texts = {doc["doc_id"]: doc["text"].encode() for doc in sample_documents}
    assert_rows_equal(
        result.drop("shard", "slot"),
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
            for doc_id, text in texts.items()
        ],
    )
    assert_balanced_and_contiguous(collect_rows(result.select("shard", "slot")), 24)
