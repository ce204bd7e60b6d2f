"""Join aggregates back onto rows while avoiding large broadcasts and partition skew."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from petalworks.functions.literals import identifier, quote_identifiers
from petalworks.runtime import checkpoint, max_broadcast_bytes, shuffle_partitions

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_FIELD_BYTES, _ROW_BYTES = 8, 32
_SALT_BUCKETS_PER_PARTITION = 8
_BYTES_PER_FILTER_WORD = 40
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


class LookupSize(NamedTuple):
    """Estimated size of a lookup table and the number of rows that match its keys."""

    table_bytes: int
    matching_rows: int


def lookup_size_agg(table: DataFrame, matches: str) -> Column:
    """Build the aggregate for a `LookupSize`. `matches` is SQL for each entry's match count."""
    var_width_cols = [
        f.name for f in table.schema if not isinstance(f.dataType, _FIXED_WIDTH_TYPES)
    ]
    widths = [
        f"coalesce(octet_length(string({identifier(name)})), 0)"
        for name in var_width_cols
    ]
    row_bytes = " + ".join(
        [str(_ROW_BYTES + _FIELD_BYTES * len(table.columns)), *widths]
    )
    return F.expr(
        f"struct(coalesce(sum(IF({matches} > 0, {row_bytes}, 0)), 0), coalesce(sum({matches}), 0))"
    )


def measure_lookup(table: DataFrame, matches: str) -> LookupSize:
    """Estimate the size of an already materialized lookup table."""
    return LookupSize(
        *table.agg(lookup_size_agg(table, identifier(matches))).first()[0]
    )


def join_on(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = " AND ".join(
        f"{identifier(a)} <=> {identifier(b)}" for a, b in right_keys.items()
    )
    joined_df = rows.join(table.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined_df.drop(*right_keys.values())


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    matches: str,
    size: LookupSize | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Left-join `table`, which has one entry per key, onto `rows`.

    `matches` names the column of `table` that holds the row count per key; it is not returned.
    The table's size is estimated unless `size` is provided. The table is broadcast if it fits in
    `max_bytes`, which defaults to the session's broadcast threshold. Otherwise a salted shuffle
    join spreads hot keys across multiple tasks.
    """
    if size is None:
        table = checkpoint(table)
        size = measure_lookup(table, matches)
    if max_bytes is None:
        max_bytes = max_broadcast_bytes(rows.sparkSession)
    if size.table_bytes <= max_bytes:
        return join_on(rows, F.broadcast(table.drop(matches)), keys)
    return _salted_join(rows, table, keys, matches, size.matching_rows)


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling it, into possible key matches and definite non-matches.

    The Bloom filter is built from the keys of `build_df`, which must have the same types. Its size
    is set by the broadcast threshold: the default gives a false positive rate under 2% at ten
    million keys. The rate rises beyond that, but there are never false negatives.
    """
    if rows.select(*keys).dtypes != build_df.select(*keys).dtypes:
        raise ValueError(
            f"{', '.join(keys)} must have the same types on both sides to hash alike"
        )
    num_words = max(max_broadcast_bytes(rows.sparkSession) // _BYTES_PER_FILTER_WORD, 1)
    key_hash = f"xxhash64({quote_identifiers(keys)})"
    word_index = F.expr(f"shiftrightunsigned({key_hash}, 24) % {num_words}")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({key_hash} >> {n} & 63))" for n in (0, 6, 12, 18)
        )
    )
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    columns = list(map(identifier, rows.columns))
    return probed_df.filter(may_match).select(columns), probed_df.filter(
        ~may_match
    ).select(columns)


def bloom_anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `rows` against `existing_df`, prefiltering the latter to reduce the shuffle."""
    candidates_df, _ = split_by_bloom_filter(existing_df.select(*keys), rows, keys)
    return join_on(rows, candidates_df, keys, "left_anti")


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    matches: str,
    total_rows: int,
) -> DataFrame:
    """Join by salting rows with hot keys and replicating their lookup entries for each salt.

    Fewer than `max_buckets` keys can overflow a salt bucket, which bounds the hot key broadcast.
    The salt is a hash of the row's content, so it is deterministic across task retries.
    """
    max_buckets = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    bucket_size = total_rows // max_buckets + 1
    lookup_df = table.withColumn("_shards", F.ceil(F.col(matches) / bucket_size)).drop(
        matches
    )
    hot_keys_df = lookup_df.filter("_shards > 1").select(*keys, "_shards")
    hashable_cols = (
        identifier(name)
        for name, dtype in rows.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    )
    salt = F.coalesce(F.pmod(F.xxhash64(*hashable_cols), "_shards"), F.lit(0))
    salted_df = (
        join_on(rows, F.broadcast(hot_keys_df), keys)
        .withColumn("_shard", salt)
        .drop("_shards")
    )
    replicated_df = lookup_df.withColumn(
        "_shard", F.expr("explode(sequence(0L, _shards - 1))")
    )
    return join_on(salted_df, replicated_df.drop("_shards"), [*keys, "_shard"]).drop(
        "_shard"
    )
