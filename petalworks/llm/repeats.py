"""Remove long duplicate substrings from a corpus using blockwise suffix arrays.

The corpus does not fit in a single task, so its windows of `length` bytes are partitioned by
content, which guarantees that identical windows are colocated:

1. A window's anchor is the substring at the minimum hash among its first `reach` positions.
   Consecutive windows usually share an anchor and are grouped into a chunk.
2. A chunk whose anchor is unique in the corpus has no repeats, so its text is never shuffled.
   Identical chunks are deduplicated and shuffled once, along with their count.
3. Chunks are shuffled by anchor, and `suffix_sort` finds the repeated windows in each block.
4. If a skewed anchor, such as part of a boilerplate notice, has too many distinct chunks for one
   block, they are split again using longer anchors, up to the full window length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from petalworks.llm.blocks import (
    sizes_to_offsets,
    positions_within_groups,
    run_start_mask,
    iter_text_blocks,
)
from petalworks.llm.documents import IDENTITY_COLUMNS, select_identity_and_text
from petalworks.llm.joins import SparseTable, left_join_lookup
from petalworks.llm.suffix_sort import find_repeated_starts, substrings
from petalworks.runtime import shuffle_partitions, stage

_HASHED_BYTES = 8
_HASH_FACTOR = 0x9E3779B97F4A7C15
_PLACE_MASK = 0xFFFFFFFF
_REACH_SHRINKS_BY = 8
_MAX_JOINED_WINDOWS = 1024
_DIGEST_BYTES = 16
_TEXT_BLOCK_BYTES = 2**20
_CHUNK_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "size": pa.int32(),
        "anchor": pa.int64(),
        "sightings": pa.int32(),
        "digest": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    block_bytes: int = 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each input row.

    A byte of UTF-8 text is removed if it falls in a substring of `length` bytes that also occurs
    elsewhere, in the same or another document. All occurrences are removed, so no tie-breaking is
    needed. Spans are maximal `(start, end)` byte ranges and may split a character, so `kept` is
    binary. Each task sorts the suffixes of at most about twice `block_bytes` at a time.

    Null text is treated as empty, and text shorter than `length` is unchanged. Duplicate rows count
    as repeats of each other. IDs may be null or non-unique. Other columns are ignored, and empty
    input returns an empty result.
    """
    if length < _HASHED_BYTES:
        raise ValueError(f"repeats must be at least {_HASHED_BYTES} bytes long")
    texts = select_identity_and_text(docs, id_column, text_column).select(
        F.struct(*IDENTITY_COLUMNS).alias("key"), F.col("text").cast("binary")
    )
    reach = min(length * 4 // 5, length - _HASHED_BYTES + 1)
    repeated_spans = _merge_ranges(
        "key", _find_repeated_ranges(texts, length, reach, block_bytes)
    )

    @F.arrow_udf("binary")
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(text, spans.to_pylist(), strict=True)
        return pa.array(
            [ranges and _remove_spans(doc.as_py(), ranges) for doc, ranges in rows],
            pa.binary(),
        )

    affected_text = F.when(F.isnotnull("spans"), F.col("text"))
    return (
        SparseTable(repeated_spans, ["key"])
        .join_to(texts, "left")
        .select(
            "key.doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce(remove_spans_udf(affected_text, "spans"), "text").alias("kept"),
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, length: int, reach: int, block_bytes: int
) -> DataFrame:
    """Return `(key, start, end)` per run of repeated windows in `(key, text)`. Ranges may overlap."""
    occurrences = stage(_find_shared_anchor_chunks(texts, length, reach))
    chunks = stage(_deduplicate_chunks(texts, occurrences))
    anchor_sizes = chunks.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed = SparseTable(
        anchor_sizes.where(F.col("size") > block_bytes).drop("size"), ["anchor"]
    )
    if reach == 1 or skewed.rows.isEmpty():
        ranges = _find_repeats_in_chunks(chunks, length, block_bytes)
    else:
        copy_number = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(2))))
        to_rechunk = skewed.join_to(chunks, "inner").select(
            "digest", "text", copy_number
        )
        next_reach = max(reach // _REACH_SHRINKS_BY, 1)
        ranges = _find_repeats_in_chunks(
            skewed.join_to(chunks, "left_anti"), length, block_bytes
        ).union(
            _find_repeated_ranges(
                to_rechunk.toDF("key", "text", "copy"), length, next_reach, block_bytes
            )
        )
    copy_counts = chunks.groupBy("digest").agg(F.max("copies").alias("copies"))
    chunk_spans = _merge_ranges("digest", ranges).join(copy_counts, "digest")
    chunk_offsets = occurrences.select("key", "digest", F.col("start").alias("offset"))
    return (
        left_join_lookup(chunk_offsets, chunk_spans, ["digest"], "copies")
        .select("key", "offset", F.inline("spans"))
        .selectExpr("key", "offset + start AS start", "offset + `end` AS `end`")
    )


def _merge_ranges(key_column: str, ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into maximal `spans`, grouped by `key_column`.

    Each range represents a separate set of windows, so ranges are never nested and only need to be
    compared with their neighbours.
    """
    first_ranges = "filter(ranges, (r, i) -> i = 0 OR r.start > ranges[i - 1].end)"
    last_ranges = (
        "filter(ranges, (r, i) -> i + 1 = size(ranges) OR r.end < ranges[i + 1].start)"
    )
    spans = f"zip_with({first_ranges}, {last_ranges}, (a, b) -> struct(a.start AS start, b.end AS `end`))"
    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        "ranges"
    )
    return (
        ranges.groupBy(key_column)
        .agg(sorted_ranges)
        .selectExpr(key_column, f"{spans} AS spans")
    )


def _find_shared_anchor_chunks(texts: DataFrame, length: int, reach: int) -> DataFrame:
    """Return the location, without text, of each chunk whose anchor occurs more than once."""
    schema = StructType([texts.schema["key"], *from_arrow_type(_CHUNK_TYPE)])
    chunks = stage(texts.mapInArrow(partial(_chunk_texts, length, reach), schema))
    shared_anchors = (
        chunks.groupBy("anchor")
        .agg((F.sum("sightings") > 1).alias("shared"), F.count("*").alias("pieces"))
        .where("shared")
    )
    joined = left_join_lookup(
        chunks.drop("sightings"), shared_anchors, ["anchor"], "pieces"
    )
    return joined.where("shared").drop("shared")


def _deduplicate_chunks(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct chunk with its `copies` count and the `text` of its first occurrence."""
    requests = (
        occurrences.groupBy("digest", "anchor", "size")
        .agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("first")
        )
        .groupBy(F.col("first.key").alias("key"))
        .agg(
            F.collect_list(
                F.struct("digest", "anchor", "size", "copies", "first.start")
            )
        )
        .toDF("key", "wanted")
    )
    source_texts = (
        SparseTable(requests, ["key"]).join_to(texts, "inner").select("text", "wanted")
    )
    schema = "digest binary, anchor long, size int, copies long, text binary"
    return source_texts.mapInArrow(_fetch_chunks, schema)


def _find_repeats_in_chunks(
    chunks: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Return `(digest, start, end)` for each run of repeated windows within a chunk."""
    partitioned = chunks.repartition(shuffle_partitions(chunks.sparkSession), "anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        partial(_search_blocks, length, block_bytes),
        "digest binary, start long, end long",
    )


def _chunk_texts(
    length: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _TEXT_BLOCK_BYTES):
        rows, chunks = [], []
        for row, text in enumerate(block["text"].to_pylist()):
            for offset in range(0, len(text) - length + 1, _TEXT_BLOCK_BYTES):
                segment = text[offset : offset + _TEXT_BLOCK_BYTES + length - 1]
                for start, size, anchor, anchor_count in _chunk_text(
                    segment, length, reach
                ):
                    digest = hashlib.sha256(segment[start : start + size]).digest()
                    chunks.append(
                        (
                            offset + start,
                            size,
                            anchor,
                            anchor_count,
                            digest[:_DIGEST_BYTES],
                        )
                    )
                    rows.append(row)
        chunk_batch = pa.RecordBatch.from_struct_array(pa.array(chunks, _CHUNK_TYPE))
        yield chunk_batch.add_column(
            0, "key", block["key"].take(pa.array(rows, pa.int64()))
        )


def _chunk_text(text: bytes, length: int, reach: int) -> list[list[int]]:
    """Return each chunk's start, size, anchor hash and number of anchor occurrences.

    Periodic text repeats the same anchor many times in a row. Those windows are merged into one
    chunk to avoid emitting a chunk per period.
    """
    num_windows = len(text) - length + 1
    anchor_bytes = length - reach + 1
    words = substrings(text, "<u8")[: num_windows + reach - 1]
    min_hashes = (words * _HASH_FACTOR | _PLACE_MASK) - np.arange(
        len(words), dtype=np.uint64
    )
    width = 1
    while step := min(width, reach - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    starts = np.flatnonzero(run_start_mask(min_hashes))
    positions = (~min_hashes[starts] & _PLACE_MASK).tolist()
    hashes = b"".join(
        [xxhash.xxh3_64_digest(text[pos : pos + anchor_bytes]) for pos in positions]
    )
    anchors = np.frombuffer(hashes, dtype="<i8")
    boundaries = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(starts // _MAX_JOINED_WINDOWS)
    )
    sizes = np.diff(starts[boundaries], append=num_windows) + length - 1
    anchor_counts = np.diff(boundaries, append=len(starts))
    return np.column_stack(
        [starts[boundaries], sizes, anchors[boundaries], anchor_counts]
    ).tolist()


def _fetch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each requested chunk once per task, even if rows share the same ID and text."""
    seen = set()
    for block in iter_text_blocks(batches, _TEXT_BLOCK_BYTES):
        first_digests = pc.list_element(block["wanted"], 0).field("digest").to_pylist()
        unseen = {
            digest: row
            for row, digest in enumerate(first_digests)
            if digest not in seen
        }
        seen.update(unseen)
        block = block.take(pa.array(unseen.values(), pa.int64()))
        texts, counts = (
            block["text"].to_pylist(),
            block["wanted"].value_lengths().to_numpy(),
        )
        requests = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
        rows = np.repeat(np.arange(len(texts)), counts).tolist()
        locations = zip(
            rows,
            requests["start"].to_pylist(),
            requests["size"].to_pylist(),
            strict=True,
        )
        chunks = pa.array(
            [texts[row][pos : pos + size] for row, pos, size in locations], pa.binary()
        )
        yield requests.drop_columns("start").append_column("text", chunks)


def _search_blocks(
    length: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search anchor-sorted chunks in blocks, keeping all chunks of an anchor in the same block."""
    block, buffered_bytes = [], 0
    for batch in batches:
        for chunk in batch.to_pylist():
            if buffered_bytes >= block_bytes and chunk["anchor"] != block[-1]["anchor"]:
                yield _search_block(block, length)
                block, buffered_bytes = [], 0
            block.append(chunk)
            buffered_bytes += chunk["size"]
    if block:
        yield _search_block(block, length)


def _search_block(block: list[dict], length: int) -> pa.RecordBatch:
    sizes = np.array([chunk["size"] for chunk in block])
    offsets = sizes_to_offsets(sizes)[:-1]
    window_counts = sizes - length + 1
    starts = np.repeat(offsets, window_counts) + positions_within_groups(window_counts)
    is_repeated = find_repeated_starts(
        b"".join(chunk["text"] for chunk in block), starts, length
    )
    is_repeated[starts] |= np.repeat(
        [chunk["copies"] > 1 for chunk in block], window_counts
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    chunk_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    return pa.record_batch(
        {
            "digest": pa.array([chunk["digest"] for chunk in block]).take(
                chunk_indices
            ),
            "start": run_starts - offsets[chunk_indices],
            "end": run_ends - offsets[chunk_indices] + length - 1,
        }
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    gaps = zip(
        [0, *(s["end"] for s in spans)],
        [*(s["start"] for s in spans), None],
        strict=True,
    )
    return b"".join(text[start:end] for start, end in gaps)
