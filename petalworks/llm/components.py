"""Connected components by repeated graph contraction over bounded blocks of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.llm.joins import left_join_lookup
from petalworks.runtime import stage

LINKS_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return `(node, root)` for each node in `links`, where `root` represents its component.

    Each task contracts about `links_per_task` links into stars. A node that belongs to several
    stars links their roots, and the resulting smaller graph is solved recursively. Roots are
    re-randomized each round, so chains shrink by a constant factor. A high-degree node appears
    only once per star.
    """
    links = stage(links)
    num_partitions = links.count() // links_per_task + 1

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (np.stack([batch["node"], batch["root"]]) for batch in batches)
        return contract_to_stars(pairs, 2 * links_per_task, seed)

    stars = links.repartition(num_partitions).mapInArrow(
        contract_partition, LINKS_SCHEMA
    )
    node_roots = stage(
        stars.groupBy("node").agg(F.sort_array(F.collect_set("root")).alias("roots"))
    )
    parents = node_roots.selectExpr("node", "roots[0] AS root")
    root_links = node_roots.selectExpr(
        "explode(roots) AS node", "roots[0] AS root"
    ).filter("node != root")
    if root_links.isEmpty():
        return parents
    merged_roots = connected_components(root_links.distinct(), links_per_task, seed + 1)
    root_mapping = merged_roots.toDF("root", "merged_root").join(
        parents.groupBy("root").count(), "root"
    )
    return left_join_lookup(parents, root_mapping, ["root"], "count").select(
        "node", F.coalesce("merged_root", "root").alias("root")
    )


def contract_to_stars(
    links: Iterable[np.ndarray], limit: int = LINKS_PER_TASK, seed: int = 0
) -> Iterator[pa.RecordBatch]:
    """Contract blocks of about `limit` links (2 x n arrays) to one `LINKS_SCHEMA` row per node."""
    buffer, num_buffered = [], 0
    for pairs in links:
        buffer.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered >= limit:
            yield _union_find(np.hstack(buffer), seed)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _union_find(np.hstack(buffer), seed)


def _union_find(pairs: np.ndarray, seed: int) -> pa.RecordBatch:
    """Run vectorized union-find. Each component's root is its node with the lowest seeded hash."""
    _, first_indices, endpoints = np.unique(
        _hash_nodes(pairs, seed), return_index=True, return_inverse=True
    )
    nodes = pairs.ravel()[first_indices]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids with a seeded 64-bit bijection that is consistent across tasks."""
    multiplier_a, multiplier_b = (
        np.random.default_rng(seed).integers(2**63, size=2, dtype=np.uint64) | 1
    )
    mixed = nodes.astype(np.uint64) * multiplier_a
    return (mixed ^ mixed >> 32) * multiplier_b
