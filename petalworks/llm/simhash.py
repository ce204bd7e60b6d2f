"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into segments, and each segment is the key of one hash table. Fingerprints
within Hamming distance `d` differ by at most `d // num_segments` bits in some segment, so probing
that small Hamming ball in every table finds all matches. Candidates are then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalworks.functions.literals import nested_literal
from petalworks.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    contract_to_stars,
)
from petalworks.llm.documents import identity_columns, text_or_empty
from petalworks.llm.joins import filter_kept_documents, left_join_lookup
from petalworks.runtime import stage

_SEED = 42
_SHINGLES_AT_ONCE, _PAIRS_AT_ONCE = 2**15, 2**20


def simhash(text_column: str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint of the full text: the bits set in over half its shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than one shingle is
    treated as a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return fingerprint_udf(text_or_empty(text_column))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `cluster` and `component_id` for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. `component_id`
    is the smallest ID in the connected component, and `cluster` is a representative fingerprint
    that identifies it even if IDs are null or non-unique. Fingerprints are deduplicated before the
    search.

    Null and blank texts have fingerprint 0 and are linked normally. Duplicate rows share a
    component. `component_id` is null only if every ID in the component is null. Other columns are
    ignored, and empty input returns an empty result.
    """
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    hashed_docs = stage(
        docs.select(*identity_columns(id_column, text_column), fingerprint)
    )
    fingerprints = stage(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(find_hamming_links(fingerprints, max_distance))
    members = stage(
        fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("root IS NOT NULL OR rows > 1")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = members.groupBy("root").agg(
        F.min("first").alias("component_id"), F.count("*").alias("members")
    )
    component_lookup = left_join_lookup(
        members, component_ids, ["root"], "members"
    ).drop("first")
    return left_join_lookup(
        hashed_docs, component_lookup, ["fingerprint"], "rows"
    ).select(
        *hashed_docs.columns,
        F.coalesce("root", "fingerprint").alias("cluster"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID, unchanged, in each `find_near_duplicates` component."""
    components = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    keep_flags = components.selectExpr(
        "*", "cluster AS group", "doc_id <=> component_id AS kept"
    )
    return filter_kept_documents(docs, keep_flags, id_column, text_column)


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int = 3,
    num_segments: int = 2,
    part_size: int = 256,
) -> DataFrame:
    """Return edges that transitively connect distinct `fingerprint` values within `max_distance`.

    Each task reduces its verified pairs to a spanning star per cluster, which preserves the
    connected components without shuffling every pair.
    """
    has_match = f"exists(probing, a -> exists(members, b -> bit_count(a ^ b) <= {max_distance:d}))"
    matches = find_candidate_matches(
        fingerprints, max_distance, num_segments, part_size
    ).filter(has_match)

    def verify_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(_find_near_pairs(batches, max_distance))

    return matches.mapInArrow(verify_matches, LINKS_SCHEMA).filter("node != root")


def find_candidate_matches(
    fingerprints: DataFrame, max_distance: int, num_segments: int, part_size: int
) -> DataFrame:
    """Pair lists of `probing` fingerprints with lists of candidate `members` from the hash tables.

    Input fingerprints should be distinct. A bucket with more than `part_size` members is split into
    sub-buckets by XOR-folding the remaining bits into a `part` number. Folding never increases
    Hamming distance, so each sub-bucket is only compared with those within a Hamming ball of its
    number, rather than with the whole bucket.
    """
    if num_segments not in (2, 4, 8):
        raise ValueError("a fingerprint is cut into 2, 4 or 8 segments")
    width = 64 // num_segments
    entries = fingerprints.select("fingerprint", F.inline(_segment_buckets(width)))
    required_bits = F.ceil(F.log2(F.count("*") / part_size)).cast("int").alias("bits")
    skewed_buckets = stage(
        entries.groupBy("bucket").agg(required_bits).filter("bits > 0")
    )
    max_bits = skewed_buckets.agg(F.max("bits")).first()[0] or 0

    def assign_sub_buckets(df: DataFrame) -> DataFrame:
        return _folded(df.join(skewed_buckets, "bucket", "left").fillna({"bits": 0}))

    sub_buckets = assign_sub_buckets(entries).groupBy("bucket", "bits", "part")
    hash_table = stage(sub_buckets.agg(F.collect_list("fingerprint").alias("members")))
    remaining_distance = max_distance - F.bit_count("flipped")
    valid_masks = F.filter(
        _hamming_ball(max_bits, max_distance),
        lambda mask: (mask < F.expr("shiftleft(1L, bits)"))
        & (F.bit_count(mask) <= remaining_distance),
    )
    probe_masks = F.when(F.col("bits") > 0, valid_masks).otherwise(F.array(F.lit(0)))
    # Compare each sub-bucket pair once: probe from the one with more bits, or the higher key on a tie.
    probes = (
        hash_table.toDF("own_bucket", "own_bits", "part", "probing")
        .withColumn(
            "flipped", F.explode(_hamming_ball(width, max_distance // num_segments))
        )
        .withColumn("bucket", F.expr("own_bucket ^ flipped"))
        .filter("own_bits > 0 OR bucket <= own_bucket")
        .transform(assign_sub_buckets)
        .filter("bits < own_bits OR bits = own_bits AND bucket <= own_bucket")
        .withColumn("step", F.explode(probe_masks))
        .filter(
            "flipped != 0 OR (part ^ step) < part OR step = 0 AND size(probing) > 1"
        )
        .selectExpr("bucket", "part ^ step AS part", "probing")
    )
    return probes.join(hash_table, ["bucket", "part"]).select("probing", "members")


def _segment_buckets(width: int) -> Column:
    """Return each segment's `bucket` (its index and bits) and unfolded `part` (all other bits)."""

    def build_entry(index: int) -> Column:
        segment_bits = F.shiftrightunsigned("fingerprint", index * width).bitwiseAND(
            (1 << width) - 1
        )
        other_bits = F.col("fingerprint").bitwiseXOR(
            F.shiftleft(segment_bits, index * width)
        )
        return F.struct(
            (segment_bits + (index << width)).alias("bucket"), other_bits.alias("part")
        )

    return F.array(*map(build_entry, range(64 // width)))


def _folded(df: DataFrame) -> DataFrame:
    """Fold `part` down to `bits` bits by XORing each dropped bit into a fixed lower bit.

    Folding incrementally gives the same result as folding in a single step.
    """
    for shift in (32, 16, 8, 4, 2, 1):
        kept_width = f"greatest(bits, {shift})"
        high_bits = f"shiftleft(shiftrightunsigned(part, {kept_width}), {kept_width})"
        df = df.withColumn(
            "part", F.expr(f"part ^ {high_bits} ^ ({high_bits} >>> {shift})")
        )
    return df.withColumn("part", F.expr("IF(bits > 0, part, 0)"))


def _hamming_ball(width: int, radius: int) -> Column:
    masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(width), distance)
    ]
    return nested_literal(masks, "array<bigint>")


def _find_near_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for probes, members in zip(batch["probing"], batch["members"], strict=True):
            candidates = members.values.to_numpy()
            num_pairs = len(probes) * len(members)
            for queries in np.array_split(
                probes.values.to_numpy(), num_pairs // _PAIRS_AT_ONCE + 1
            ):
                distances = np.bitwise_count(
                    (queries[:, None] ^ candidates).view(np.uint64)
                )
                rows, columns = np.nonzero(distances <= max_distance)
                yield np.stack([queries[rows], candidates[columns]])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, dtype=np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_AT_ONCE)):
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
