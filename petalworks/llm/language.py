"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters in lowercased words, padded
with a space on each side. A text is assigned the language whose profile has the smallest
out-of-place distance to its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalworks.llm.blocks import iter_text_blocks
from petalworks.llm.documents import column, valid_utf8_text

UNDETERMINED = "und"

_SPACE, _CODE_POINT_BITS = ord(" "), 21
_BLOCK_BYTES, _GRAMS_AT_ONCE = 4 * 2**20, 2**16
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageProfiles:
    """The rank of each of the sorted `grams` (rows) in each language (columns); -1 if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    profile_size: int

    def nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the language nearest to a ranked n-gram profile, and 1 - normalized distance."""
        rows = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[rows]
        has_rank = (self.grams[rows] == profile)[:, None] & (ranks >= 0)
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(has_rank, rank_diffs, self.profile_size).sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], 1 - distances[best] / (
            len(profile) * self.profile_size
        )


def fit_language_profiles(
    docs: DataFrame,
    profile_size: int = 1000,
    max_languages: int = 256,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Rank each language's n-grams by frequency over the full text of its documents.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Ties are broken by n-gram length, then code points. Counts are pre-aggregated within tasks, so a
    dominant language does not cause skew. Raises `ValueError` if there are more than
    `max_languages` languages.
    """
    labelled = docs.select(
        column(language_column).cast("string").alias("lang"),
        valid_utf8_text(text_column).alias("text"),
    ).filter("lang IS NOT NULL")
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    ranked = (
        labelled.mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= profile_size)
        .limit(max_languages * profile_size + 1)
        .toArrow()
    )
    languages, columns = np.unique(ranked["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")
    ngrams, rows = np.unique(ranked["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams), len(languages)), -1, dtype=np.min_scalar_type(-profile_size)
    )
    ranks[rows, columns] = ranked["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, profile_size)


def predict_language(
    profiles: LanguageProfiles, text_column: str = "text", document_grams: int = 300
) -> Column:
    """Return a struct of `lang` and a `score` from 0 (no shared n-grams) to 1 (identical ranks).

    N-grams are counted over the full text, without truncation, and the top `document_grams` are
    compared. Ties between languages are broken by name. Returns `und` with score 0 if the text is
    null or has no letters, or if `profiles` has no languages.
    """
    top_k = min(document_grams, profiles.profile_size)

    def predict(text: str, counter: _NgramCounter) -> tuple[str, float]:
        if not profiles.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = counter.count(text)
        return profiles.nearest(ngrams[np.argsort(-counts, kind="stable")[:top_k]])

    @F.arrow_udf("lang string, score double")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter()
        for texts in batches:
            yield pa.array(
                [predict(text.as_py(), counter) for text in texts], _PREDICTION_TYPE
            )

    return predict_batches(valid_utf8_text(text_column))


def filter_identified_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose text is in one of the fitted languages, with all columns unchanged.

    Rows are dropped if their text is null, has no letters or scores below `min_score`; duplicate
    rows get the same result. If `profiles` has no languages, texts cannot be scored, so every text
    containing a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(valid_utf8_text(text_column).rlike(r"\p{L}"))
    prediction = predict_language(profiles, text_column)
    return docs.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


class _NgramCounter:
    """Counts n-grams, each losslessly packed into one integer."""

    def __init__(self) -> None:
        self._folded = np.zeros(0x110000, dtype=np.uint32)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of `text` in ascending order, and their counts."""
        codes = self._fold(text)
        partial_counts = [
            np.unique(
                _extract_ngrams(codes[start : start + _GRAMS_AT_ONCE + 2]),
                return_counts=True,
            )
            for start in range(0, len(codes), _GRAMS_AT_ONCE)
        ]
        if len(partial_counts) == 1:
            return partial_counts[0]
        ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)

    def _fold(self, text: str) -> np.ndarray:
        """Return lowercase code points, mapping all but letters and combining marks to spaces."""
        code_points = np.frombuffer(f" {text}  ".encode("utf-32-le"), dtype=np.uint32)
        normalized = self._folded[code_points]
        if normalized.all():
            return normalized
        for code_point in np.unique(code_points[normalized == 0]):
            is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
            )
        return self._folded[code_points]


def _extract_ngrams(codes: np.ndarray) -> np.ndarray:
    """Return the n-grams that start before the last two codes and lie within one padded word."""
    first = codes[:-2].astype(np.int64)
    second = codes[1:-1]
    third = codes[2:]
    bigrams = first << _CODE_POINT_BITS | second
    trigrams = bigrams << _CODE_POINT_BITS | third
    first_in_word = first != _SPACE
    second_in_word = second != _SPACE
    return np.concatenate(
        [
            first[first_in_word],
            bigrams[first_in_word | second_in_word],
            trigrams[second_in_word],
        ]
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        texts_by_language: dict[str, list[str]] = {}
        for row in block.to_pylist():
            texts_by_language.setdefault(row["lang"], []).append(row["text"])
        for language, texts in texts_by_language.items():
            ngrams, counts = counter.count(" ".join(texts))
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": labels, "gram": ngrams, "count": counts})
