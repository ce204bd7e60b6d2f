"""A vectorized fast path for normalizing and pre-tokenizing the most common text chunks.

Most space-delimited chunks are one word, optionally followed by a punctuation mark. If a tokenizer
is known to only lowercase the word and split off the punctuation, these chunks can be processed in
bulk instead of going through its rules one at a time.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

# Latin, Greek and Cyrillic letters that never compose under NFC and lowercase to a single letter.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-Ωά-ώЀ-џ"
_PUNCTUATION = ".,;:!?"

# The normalizer and pre-tokenizer steps of tokenizers that merge within lowercased words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def supports_tokenizer(config: dict) -> bool:
    """Return whether the configured tokenizer splits every plain chunk exactly as `split` does."""
    steps = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    added_tokens = pa.array(
        [token["content"] for token in config["added_tokens"]], pa.string()
    )
    return (
        len(steps) == len(_SUPPORTED_NORMALIZERS)
        and all(
            step | expected == step
            for step, expected in zip(steps, _SUPPORTED_NORMALIZERS, strict=True)
        )
        and not pc.match_substring_regex(
            added_tokens, f"^[{_LETTERS}{_PUNCTUATION}]*$"
        ).true_count
    )


def is_plain(chunks: pa.Array) -> pa.BooleanArray:
    """Return whether each chunk is supported letters followed by at most one punctuation mark."""
    return pc.match_substring_regex(chunks, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$")


def split(chunks: pa.Array) -> pa.ListArray:
    """Split each plain chunk into its lowercased word and its trailing punctuation mark, if any."""
    normalized = pc.utf8_lower(chunks)
    for mark in _PUNCTUATION:
        normalized = pc.replace_substring(normalized, mark, f" {mark}")
    return pc.split_pattern(normalized, " ")
