"""Encode and decode text with a byte-level BPE vocabulary in the `tokenizers` JSON format.

Text is split into words by the tokenizer file's normalizer and pre-tokenizer, so Unicode handling
matches the reference implementation. `plain_words` is a fast path for cases where it is known to
give the same result. Merges are applied by `merge_tree`. Words are deduplicated within each block
before encoding, and neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from petalworks.llm import plain_words
from petalworks.llm.blocks import (
    to_list_array,
    slice_by_bytes,
    slice_by_size,
    sizes_to_offsets,
)
from petalworks.llm.documents import column, valid_utf8_text
from petalworks.llm.merge_tree import MergeTable

_TEXT_BYTES_AT_ONCE = 12 * 2**20
_DISTINCT_BYTES_AT_ONCE = 2**18
_IDS_AT_ONCE = 2**17
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """Lookup tables from a tokenizer file. Their size bounds the data sent to each executor."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_options(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)
        self.inner_symbols = _symbol_ids(vocab, "")
        self.final_symbols = _symbol_ids(vocab, suffix)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.added).items()
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self.text_rules = json.dumps(
            config | {"model": empty_model, "added_tokens": []}
        )
        self.has_plain_words = plain_words.supports_tokenizer(config)


def encode_text(vocabulary: Vocabulary, text_column: str = "text") -> Column:
    """Encode text as token ids, without adding special tokens, truncating or padding.

    Null or empty text yields an empty array. A special token that appears literally in the text
    maps to its own id. Pairs of equal rank are merged leftmost first. Rows are encoded
    independently, so duplicate rows, other columns and empty tables need no special handling.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _Codec(vocabulary).encode_all(batches)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every reference.
    return encode.asNondeterministic()(valid_utf8_text(text_column))


def decode_tokens(vocabulary: Vocabulary, ids_column: str = "ids") -> Column:
    """Decode token ids with the tokenizer's decoder, or join tokens with spaces if it has none.

    Special tokens are kept. Null and unknown ids are skipped; a null list yields an empty string.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _Codec(vocabulary).decode_all(batches)

    return decode(column(ids_column))


def round_trip(vocabulary: Vocabulary, text_column: str = "text") -> Column:
    """Encode and decode in a single UDF, returning a struct of token `ids` and decoded `text`."""

    @F.arrow_udf("ids array<int>, text string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(vocabulary)
        for ids in codec.encode_all(batches):
            texts = pa.concat_arrays(list(codec.decode_all([ids])))
            yield pa.StructArray.from_arrays([ids, texts], ["ids", "text"])

    return encode_and_decode.asNondeterministic()(valid_utf8_text(text_column))


class _Codec:
    """Per-task encoder and decoder for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        rules = tokenizers.Tokenizer.from_str(vocabulary.text_rules)
        self._normalize = (
            rules.normalizer.normalize_str if rules.normalizer is not None else str
        )
        self._split = rules.pre_tokenizer.pre_tokenize_str
        self._decoder = rules.decoder
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        probe_words = [
            word for word, _ in self._split(self._normalize("a \t\n\v\f\r. ."))
        ]
        has_whitespace_tokens = any(
            token.split() != [token] for token in vocabulary.added
        )
        self._drops_white_space = (
            probe_words == ["a", ".", "."] and not has_whitespace_tokens
        )
        self._byte_points = _byte_points()

    def encode_all(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, _TEXT_BYTES_AT_ONCE):
                yield self._encode(texts[row_slice])
                # Arrow's allocator would otherwise retain the memory freed by each block.
                pa.default_memory_pool().release_unused()

    def decode_all(self, batches: Iterable[pa.ListArray]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(_list_lengths(ids), _IDS_AT_ONCE):
                yield self._decode(ids[row_slice])

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        if self._drops_white_space:
            chunks = pc.ascii_split_whitespace(texts)
        else:
            chunks = to_list_array(texts, np.ones(len(texts), dtype=np.int64))
        return _encode_distinct(chunks, self._encode_chunks)

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        vocab = self._vocabulary.tokens
        tokens = vocab.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocab)))
        )
        valid_offsets = sizes_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        token_lists = to_list_array(
            tokens.drop_null(),
            np.diff(valid_offsets[sizes_to_offsets(_list_lengths(ids))]),
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in token_lists], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        if not self._vocabulary.has_plain_words:
            return _encode_in_chunks(chunks, self._encode_by_rules)
        is_plain = plain_words.is_plain(chunks)
        words = plain_words.split(chunks.filter(is_plain))
        plain_ids = _encode_distinct(
            words, lambda distinct: _encode_in_chunks(distinct, self._encode_bytes)
        )
        fallback_ids = _encode_in_chunks(
            chunks.filter(pc.invert(is_plain)), self._encode_by_rules
        )
        indices = pc.rank(is_plain, tiebreaker="first").to_numpy() - 1
        return pa.concat_arrays([fallback_ids, plain_ids]).take(indices)

    def _encode_by_rules(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks into added tokens and words, and apply BPE once per distinct word."""
        added_index = {
            token: index for index, token in enumerate(self._vocabulary.added)
        }
        word_index: dict[str, int] = {}
        indices, offsets = [], [0]
        for chunk in chunks.to_pylist():
            for part in self._added.split(chunk):
                if part in added_index:
                    indices.append(added_index[part])
                elif part:
                    for word, _ in self._split(self._normalize(part)):
                        indices.append(
                            word_index.setdefault(
                                word, len(added_index) + len(word_index)
                            )
                        )
            offsets.append(len(indices))
        added_ids = pa.array(
            [[token_id] for token_id in self._vocabulary.added.values()],
            _TOKEN_IDS_TYPE,
        )
        code_points = np.frombuffer(
            "".join(word_index).encode("utf-32-le"), dtype=np.uint32
        )
        ids = pa.concat_arrays(
            [
                added_ids,
                self._merge(code_points, np.fromiter(map(len, word_index), np.int64)),
            ]
        )
        return _concat_lists(ids.take(pa.array(indices, pa.int64())), np.diff(offsets))

    def _encode_bytes(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE to the UTF-8 bytes of normalized, pre-tokenized words."""
        joined = pc.binary_join(
            to_list_array(words.cast(pa.binary()), np.array([len(words)])), b""
        )
        code_points = self._byte_points[
            np.frombuffer(joined[0].as_buffer(), dtype=np.uint8)
        ]
        return self._merge(code_points, pc.binary_length(words).to_numpy())

    def _merge(self, code_points: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the token ids of consecutive words given as byte-level alphabet code points."""
        symbols = self._vocabulary.inner_symbols[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._vocabulary.final_symbols[
            code_points[last_indices]
        ]
        ids, sizes = self._vocabulary.merges.merge_words(symbols, lengths)
        return to_list_array(ids.astype(np.int32), sizes)


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by `counts`."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(sizes_to_offsets(counts)), lists.values
    )


def _encode_distinct(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids for each list, encoding each distinct string once."""
    dict_array = lists.flatten().dictionary_encode()
    return _concat_lists(
        encode(dict_array.dictionary).take(dict_array.indices), _list_lengths(lists)
    )


def _encode_in_chunks(
    strings: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    slices = slice_by_bytes(strings, _DISTINCT_BYTES_AT_ONCE)
    return pa.chunked_array(
        [encode(strings[row_slice]) for row_slice in slices], _TOKEN_IDS_TYPE
    ).combine_chunks()


def _byte_points() -> np.ndarray:
    """Map bytes to code points: printable bytes to themselves, the rest sequentially from 256."""
    byte_values = np.arange(256)
    is_printable = np.isin(
        byte_values, list(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    )
    return np.where(is_printable, byte_values, 255 + np.cumsum(~is_printable))


def _symbol_ids(ids: dict[str, int], suffix: str) -> np.ndarray:
    """Map each byte-level alphabet code point to the token id of its character plus `suffix`."""
    alphabet = tokenizers.pre_tokenizers.ByteLevel.alphabet()
    if any(character + suffix not in ids for character in alphabet):
        raise ValueError("the vocabulary must have a symbol for every byte")
    table = np.zeros(ord(max(alphabet)) + 1, dtype=np.int64)
    table[list(map(ord, alphabet))] = [
        ids[character + suffix] for character in alphabet
    ]
    return table


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    if model.get("type") != "BPE" or "ByteLevel" not in step_types:
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = {option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)}
    for token in config["added_tokens"]:
        unsupported |= {
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token.get(option)
        }
    if config["normalizer"] is None:
        unsupported.discard("normalized")
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(unsupported))}"
        )
