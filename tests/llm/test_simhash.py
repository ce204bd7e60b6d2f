"""Test SimHash fingerprints, multi-index search and connected components against brute force."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, product

import pytest
import xxhash

from petalworks.functions.literals import create_literal_df
from petalworks.llm import jobs
from petalworks.llm.components import LINKS_SCHEMA, connected_components
from petalworks.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicates,
    find_candidate_matches,
)
from tests.llm.corpus import edge_case_rows, generate_text, make_text_df
from tests.support import assert_rows_equal, collect_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def clusters(edges):
    """Return the connected components of `edges` that have at least two nodes."""
    cluster_by_node = {}
    for a, b in edges:
        if a != b and b not in cluster_by_node.get(a, ()):
            merged = frozenset(
                cluster_by_node.get(a, {a}) | cluster_by_node.get(b, {b})
            )
            cluster_by_node.update(dict.fromkeys(merged, merged))
    return set(cluster_by_node.values())


def brute_force_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    labels = [doc_id for doc_id, _ in rows]
    for cluster in clusters(
        (a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 3
    ):
        for member in cluster:
            labels[member] = min(rows[i][0] for i in cluster if rows[i][0] is not None)
    return [
        (row[0], f"{bits:016x}", label)
        for row, bits, label in zip(rows, fingerprints, labels)
    ]


def make_near_duplicate_chain(count):
    """Yield texts one word edit apart, so the first and last are only transitively linked."""
    words = generate_text(400, seed=1).split()
    for i in range(count):
        words[7 * i] = f"edit{i}"
        yield " ".join(words)


@pytest.mark.parametrize("broadcast_threshold", ["10m", -1])
def test_components_match_brute_force(spark, configure, broadcast_threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    texts = [
        *make_near_duplicate_chain(40),
        "Same  THREE\nwords",
        "same three words",
        "É",
        "é",
    ]
    rows = [*edge_case_rows(texts), (None, texts[0])]
    actual = find_near_duplicates(make_text_df(spark, rows)).collect()
    assert_rows_equal(
        [
            (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id)
            for row in actual
        ],
        brute_force_clusters(rows),
    )


@pytest.mark.parametrize(
    "max_distance, segments, part_size", [(3, 2, 256), (3, 2, 4), (5, 4, 8)]
)
def test_hamming_links_preserve_components_with_fewer_edges(
    spark, max_distance, segments, part_size
):
    rng, fingerprints = random.Random(0), set()
    for centre in [0, -1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(150 if centre in (0, -1) else 3):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = create_literal_df(
        spark, [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = collect_rows(
        find_hamming_links(fingerprints_df, max_distance, segments, part_size)
    )
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert clusters(edges) == clusters(near_pairs)
    assert len(edges) < len(near_pairs)


def test_candidates_include_all_near_pairs_regardless_of_bucket_size(spark):
    rng = random.Random(1)
    halves = (
        (rng.choice([0, 0, 0, 1, 1, 2, 3]), rng.sample(range(31), 3))
        for _ in range(700)
    )
    fingerprints = {low | sum(1 << bit for bit in high) << 32 for low, high in halves}
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    candidate_pairs = {
        frozenset(pair)
        for probes, members in collect_rows(
            find_candidate_matches(fingerprints_df, 3, 2, part_size=2)
        )
        for pair in product(probes, members)
    }
    assert {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= 3
    } <= candidate_pairs


def test_skewed_bucket_avoids_all_pairs_comparison(spark):
    fingerprints_df = spark.range(20_000).selectExpr(
        "shiftleft(xxhash64(id), 32) AS fingerprint"
    )
    sizes_df = find_candidate_matches(
        fingerprints_df.distinct(), 3, 2, part_size=8
    ).selectExpr("sum(size(probing) * size(members))", "max(size(members))")
    num_comparisons, max_members = sizes_df.first()
    assert num_comparisons < 0.1 * 20_000**2 / 2 and max_members < 3 * 8


def test_connected_components_handles_chain_and_star_graphs_across_tasks(spark):
    edges = [
        *pairwise(range(150)),
        *((-1, leaf) for leaf in range(200, 300)),
        (500, 501),
    ]
    roots_df = connected_components(
        create_literal_df(spark, edges, LINKS_SCHEMA), links_per_task=60
    )
    nodes_by_root = defaultdict(list)
    for node, root in collect_rows(roots_df):
        nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, clusters(edges))
    )
    assert all(root in nodes for root, nodes in nodes_by_root.items())


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    text = generate_text(2000, seed=2)
    other_text = generate_text(50, seed=3)
    rows = [
        (5, text),
        (3, text + " end"),
        (3, text + " end"),
        (4, other_text),
        (8, None),
        (9, " "),
    ]
    deduplicated_df = drop_near_duplicates(make_text_df(spark, rows))
    assert_rows_equal(
        deduplicated_df.collect(),
        make_text_df(spark, [rows[1], rows[3], rows[4]]).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_text_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, typical_dir, sample_documents):
    expected = brute_force_clusters(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    )
    assert_rows_equal(jobs.simhash_dedup(spark, typical_dir), expected)
