"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders et al., 2013).

1. Each partition sorts short fingerprints of its texts and sends one compressed message to the
   owner of each fingerprint range.
2. Each owner responds to every message with a bitmap of the fingerprints it saw more than once.
3. Only the flagged candidates are grouped by their full text, which eliminates hash collisions.

Messages and responses are staged in shared storage, so a retried task cannot apply a bitmap to
the wrong rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalworks.llm import golomb
from petalworks.llm.blocks import to_list_array
from petalworks.llm.documents import IDENTITY_COLUMNS, select_identity_and_text
from petalworks.llm.joins import SparseTable, filter_kept_documents, left_join_lookup
from petalworks.runtime import shuffle_partitions, stage

# Matches ASCII whitespace runs except a single space, which is most common and already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# The exchange is all-to-all, so use as few senders and owners as memory allows.
_ROWS_PER_SENDER = 2_000_000
_ROWS_PER_OWNER = 4_000_000
_OWNERS_FOR_SPEED = 256
_FINGERPRINT_DIGITS = 15
_MESSAGE_SCHEMA = "sender long, owner long, count int, code binary, doc_ids array<long>, slots array<int>"
_RESPONSE_SCHEMA = "sender long, owner long, bitmap array<long>"


def find_exact_duplicates(
    docs: DataFrame,
    extra_bits: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` per row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    The smallest id in each group is kept. `text_sha256` is computed after this normalization and
    `text_hash` before it. About one in `2 ** extra_bits` unique texts is a false positive, which
    costs extra verification but does not affect the result.

    Null text is treated as empty, and long texts are compared in full. Identical rows each count
    towards `group_size` and get the same `kept` value. A null id is kept only if its group has no
    other id. Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_identity_and_text(docs, id_column, text_column).withColumn(
        "text", F.regexp_replace("text", _IRREGULAR_SPACE, " ")
    )
    digests = stage(texts.select(*IDENTITY_COLUMNS, _text_digest()))
    candidates = SparseTable(
        find_candidate_duplicate_ids(digests, extra_bits), ["doc_id"]
    ).narrow(texts)
    duplicate_groups = (
        candidates.groupBy("text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(
            _text_digest(),
            "keep_id",
            "group_size",
            F.col("group_size").alias("matches"),
        )
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return left_join_lookup(
        digests, duplicate_groups, ["text_sha256"], "matches"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one row per group found by `find_exact_duplicates`, with all columns unchanged."""
    dedup_results = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column
    )
    keep_flags = dedup_results.withColumnRenamed("text_sha256", "group")
    return filter_kept_documents(docs, keep_flags, id_column, text_column)


def find_candidate_duplicate_ids(digests: DataFrame, extra_bits: int) -> DataFrame:
    """Return the `doc_id` of each row with a non-unique fingerprint, derived from `text_sha256`."""
    num_rows = digests.count()
    min_owners = min(shuffle_partitions(digests.sparkSession), _OWNERS_FOR_SPEED)
    num_owners = max(min_owners, num_rows // _ROWS_PER_OWNER)
    exchange = _FingerprintExchange(
        min(num_rows << extra_bits, 16**_FINGERPRINT_DIGITS) // num_owners + 1
    )
    hash_prefix = F.conv(
        F.substring("text_sha256", 1, _FINGERPRINT_DIGITS), 16, 10
    ).cast("long")
    fingerprint = (hash_prefix % (num_owners * exchange.owned_range)).alias(
        "fingerprint"
    )

    def respond(owner_messages: pa.Table) -> pa.Table:
        return exchange.answer(owner_messages)

    messages = stage(
        digests.select("doc_id", fingerprint).mapInArrow(exchange.send, _MESSAGE_SCHEMA)
    )
    responses = (
        messages.drop("doc_ids", "slots")
        .groupBy("owner")
        .applyInArrow(respond, _RESPONSE_SCHEMA)
    )
    flagged_ids_sql = (
        "filter(doc_ids, (id, i) -> getbit(bitmap[slots[i] div 64], slots[i] % 64) = 1)"
    )
    joined = messages.join(responses, ["sender", "owner"])
    return joined.select(F.explode(F.expr(flagged_ids_sql)).alias("doc_id"))


@dataclass(frozen=True)
class _FingerprintExchange:
    """Sender and owner sides of the fingerprint exchange.

    Owner `i` handles the `owned_range` fingerprints starting at `i * owned_range`.
    """

    owned_range: int

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one message per sender and owner, along with each document's slot in it."""
        first_sender = TaskContext.get().partitionId() << 32
        for sender, batch in enumerate(
            _coalesce_batches(batches, _ROWS_PER_SENDER), first_sender
        ):
            yield self._messages(sender, batch.sort_by("fingerprint"))

    def answer(self, messages: pa.Table) -> pa.Table:
        """Return a bitmap per message, flagging fingerprints this owner received more than once."""
        fingerprints = [
            golomb.decode(message["code"], message["count"], self.owned_range)
            for message in messages.to_pylist()
        ]
        _, inverse, counts = np.unique(
            np.concatenate(fingerprints), return_inverse=True, return_counts=True
        )
        ends = np.cumsum(messages["count"].to_numpy())
        bitmaps = [
            _pack_bitmap(flags) for flags in np.split(counts[inverse] > 1, ends[:-1])
        ]
        return messages.select(["sender", "owner"]).append_column(
            "bitmap", pa.array(bitmaps)
        )

    def _messages(self, sender: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = batch["fingerprint"].to_numpy()
        # Two copies suffice to detect a duplicate; the cap keeps hot keys from overloading owners.
        distinct, counts = np.unique(fingerprints, return_counts=True)
        outgoing = np.repeat(distinct, np.minimum(counts, 2))
        owners, docs_per_owner = np.unique(
            fingerprints // self.owned_range, return_counts=True
        )
        starts = np.searchsorted(outgoing, owners * self.owned_range)
        payloads = np.split(outgoing % self.owned_range, starts[1:])
        slots = np.searchsorted(outgoing, fingerprints) - np.repeat(
            starts, docs_per_owner
        )
        return pa.record_batch(
            {
                "sender": np.full(len(owners), sender),
                "owner": owners,
                "count": pa.array(map(len, payloads), pa.int32()),
                "code": [
                    golomb.encode(values, self.owned_range) for values in payloads
                ],
                "doc_ids": to_list_array(batch["doc_id"], docs_per_owner),
                "slots": to_list_array(slots.astype(np.int32), docs_per_owner),
            }
        )


def _text_digest() -> Column:
    return F.sha2("text", 256).alias("text_sha256")


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view(
        "<i8"
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine `batches` into blocks of about `target_rows`, as larger messages compress better."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
