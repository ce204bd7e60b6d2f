"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring. A key is assigned to the next node
clockwise, skipping nodes whose shard is full. All keys in an arc probe the same nodes, so allocation
only needs a count per arc, and each row looks up its assignment by its rank on the ring.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalworks.llm.blocks import sizes_to_offsets
from petalworks.llm.documents import column
from petalworks.operators.ordering import BucketOffsets
from petalworks.runtime import stage, write_files

_RING_ORDER = ("point", "id")


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of sorted virtual node positions and the shards that own them."""

    shards: int
    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, num_shards: int, virtual_nodes: int) -> HashRing:
        """Build a ring by hashing node names, so adding a shard does not move existing nodes."""
        if num_shards < 1 or virtual_nodes < 1:
            raise ValueError("a ring needs at least one shard and one node per shard")
        names = (
            b"%d#%d" % (s, node)
            for s in range(num_shards)
            for node in range(virtual_nodes)
        )
        points = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64).view(
            np.int64
        )
        order = np.argsort(points, kind="stable")
        return cls(num_shards, points[order], order // virtual_nodes)

    def walk(self, key_counts: np.ndarray) -> np.ndarray:
        """Allocate each arc's keys and return `(first rank, shard, first slot)` rows in rank order.

        Every arc is allocated to its own node first, and overflow then advances one node at a time,
        so overflow from a hot key cannot displace other keys from their primary node.
        """
        base_size, remainder = divmod(int(key_counts.sum()), self.shards)
        loads, allocations = [0] * self.shards, []
        owners = self.owners.tolist()
        first_ranks = sizes_to_offsets(key_counts).tolist()
        pending = deque(zip(range(len(key_counts)), first_ranks, key_counts.tolist()))
        while pending:
            node, rank, count = pending.popleft()
            shard = owners[node % len(owners)]
            num_assigned = min(count, base_size + (shard < remainder) - loads[shard])
            if num_assigned:
                allocations.append((rank, shard, loads[shard]))
                loads[shard] += num_assigned
            if num_assigned < count:
                pending.append((node + 1, rank + num_assigned, count - num_assigned))
        return np.array(sorted(allocations), dtype=np.int64).reshape(-1, 3)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column,
    virtual_nodes: int = 256,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign each row a `shard` and `slot`, nesting it in `document` to avoid name collisions.

    Shard row counts differ by at most one, and slots are contiguous from 0 within each shard. Rows
    with the same `key` are colocated, in ID order, until their shard is full. Only one count per
    arc is collected to the driver, `num_shards * virtual_nodes` in total.

    Null keys are hashed normally, and null IDs sort first. Duplicate rows get separate slots. Shards
    are balanced by row count, regardless of text length. Empty input returns an empty result.
    """
    ring = HashRing.build(num_shards, virtual_nodes)
    hashed_docs = docs.select(
        F.struct("*").alias("document"),
        F.xxhash64(key).alias("point"),
        column(id_column).alias("id"),
    )
    keys = stage(hashed_docs.select(*_RING_ORDER))
    allocations = ring.walk(_count_keys_per_node(keys, ring.points))

    @F.arrow_udf("shard int, slot long")
    def assign_shard_udf(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        first_rank, shard, first_slot = allocations[
            np.searchsorted(allocations[:, 0], rank, "right") - 1
        ].T
        fields = [shard.astype(np.int32), first_slot + rank - first_rank]
        return pa.StructArray.from_arrays(fields, ["shard", "slot"])

    ranked = BucketOffsets.plan(keys, _RING_ORDER).apply(
        hashed_docs, first_id=0, output="rank"
    )
    return ranked.withColumn("place", assign_shard_udf("rank")).select(
        "document", "place.*"
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write documents to `shard=<n>` under a new `output_dir`, with file names in slot order.

    Rows are range-partitioned by shard and slot so that multiple tasks can write a large shard.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_files(sorted_docs, output_dir, partition_by="shard")


def _count_keys_per_node(keys: DataFrame, points: np.ndarray) -> np.ndarray:
    """Count the keys in the arc before each node, then in the wraparound arc after the last node."""

    @F.arrow_udf("long")
    def find_arc_udf(key_points: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(points, key_points.to_numpy()))

    counts_table = keys.groupBy(find_arc_udf("point").alias("arc")).count().toArrow()
    key_counts = np.zeros(len(points) + 1, dtype=np.int64)
    key_counts[counts_table["arc"].to_numpy()] = counts_table["count"].to_numpy()
    return key_counts
