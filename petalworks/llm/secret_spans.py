"""Detect credentials in text using known patterns and statistical randomness tests.

Each long token is checked with the tests in `randomness`, under the null hypothesis that it is a
random key. If the hypothesis is rejected, the token is cleared as ordinary text; tokens that are
not cleared are reported. Two false discovery rates are controlled over the corpus's distinct tokens:

- Keys among the cleared tokens, using the Benjamini-Hochberg (1995) step-up procedure.
- Ordinary text among the reported tokens. Keys have uniform p-values, so the count above 0.5 bounds
  the number of keys (Storey, 2002), and detections far beyond that bound are also cleared.

Thresholds are stratified by encoding and length band because the tests are far more powerful on
long tokens, whose tiny p-values would otherwise loosen the threshold for short keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from petalworks.functions.literals import nested_literal
from petalworks.llm.documents import select_identity_and_text
from petalworks.llm.randomness import (
    max_entropy_bits,
    infer_encoding,
    run_randomness_tests,
)
from petalworks.runtime import stage

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
# Both patterns always match within a token, so only tokens need to be searched.
_IN_TOKEN_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encoding": pa.string(),
        "p_value": pa.float64(),
    }
)
_BANDS_PER_DOUBLING = 2
_LEVELS_PER_HALVING = 16
_SMALLEST_P_VALUE = 2.0**-64


def find_secrets(
    docs: DataFrame,
    false_clearance_rate: float = 0.01,
    false_alarm_rate: float = 0.5,
    min_bits: float = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and `spans` of `(kind, start, end, encoding, p_value)` for each input row.

    Span kinds are `assign` (a keyword and its assigned value), `access` (a cloud access key ID),
    `hex` and `random`. Pattern matches are always reported. A token is tested if its maximum
    entropy is at least `min_bits`. The expected fraction of keys among tokens cleared by the tests
    is at most `false_clearance_rate`, and detections are cut off once a conservative estimate of
    their false discovery rate exceeds `false_alarm_rate`. Offsets are in code points, with an
    exclusive end. Spans may overlap and are sorted by start, then by kind in the order above.

    Null or empty text has no spans, and text is never truncated. Null IDs and duplicate rows are
    scanned normally; tokens with tied p-values are classified the same way. Other columns are
    ignored, and empty input returns an empty result.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def scan_spans_udf(texts: pa.Array) -> pa.Array:
        spans = [
            sorted(_scan_spans(text.as_py(), min_bits), key=_span_sort_key)
            for text in texts
        ]
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    texts = select_identity_and_text(docs, id_column, text_column)
    scanned = stage(
        texts.select("doc_id", scan_spans_udf(F.make_valid_utf8("text")).alias("spans"))
    )
    tested_spans = scanned.select(F.explode("spans").alias("span")).where(
        "span.p_value IS NOT NULL"
    )
    thresholds = compute_clearance_thresholds(
        tested_spans, false_clearance_rate, false_alarm_rate
    )
    threshold_map = nested_literal(thresholds, "map<string,int>")

    def should_report(span: Column) -> Column:
        threshold = F.try_element_at(threshold_map, _stratum(span))
        return threshold.isNull() | (_evidence_level(span) < threshold)

    return scanned.withColumn("spans", F.filter("spans", should_report))


def compute_clearance_thresholds(
    tested_spans: DataFrame, false_clearance_rate: float, false_alarm_rate: float
) -> dict[str, int]:
    """Return the minimum evidence level that clears a token, per stratum of the `span` column.

    Both rules use a histogram of p-values, rounded up to keep the step-up procedure valid. Its size
    is bounded by the number of encodings, length bands and levels, regardless of the token count.
    """
    span = F.col("span")
    stratum_window = Window.partitionBy("stratum")
    histogram = (
        tested_spans.select(
            _stratum(span).alias("stratum"),
            _evidence_level(span).alias("level"),
            "span.p_value",
        )
        .groupBy("stratum", "level")
        .agg(F.count_distinct("p_value").alias("tokens"))
    )
    p_value = F.pow(2.0, -F.col("level") / _LEVELS_PER_HALVING)
    token_count = F.sum("tokens")
    ecdf = token_count.over(stratum_window.orderBy(F.desc("level"))) / token_count.over(
        stratum_window
    )
    high_p_count = F.sum(F.when(p_value > 0.5, F.col("tokens")).otherwise(0)).over(
        stratum_window
    )
    # Use an upper confidence bound so that sampling noise cannot clear a small set of keys.
    max_keys = 2 * (high_p_count + 2 * F.sqrt(high_p_count) + 3)
    reported_count = token_count.over(stratum_window.orderBy("level"))
    is_rejected = p_value <= false_clearance_rate * ecdf
    exceeds_alarm_rate = max_keys < (1 - false_alarm_rate) * reported_count
    cleared_levels = histogram.withColumn(
        "clears", is_rejected | exceeds_alarm_rate
    ).where("clears")
    return dict(cleared_levels.groupBy("stratum").agg(F.min("level")).collect())


def _stratum(span: Column) -> Column:
    """Return the encoding and length band of a tested token, or null for a pattern match."""
    band = F.floor(F.log2(span["end"] - span["start"]) * _BANDS_PER_DOUBLING)
    return F.concat(span["encoding"], F.lit(":"), band.cast("string"))


def _evidence_level(span: Column) -> Column:
    p_value = F.greatest(span["p_value"], F.lit(_SMALLEST_P_VALUE))
    return F.floor(-F.log2(p_value) * _LEVELS_PER_HALVING)


def _scan_spans(text: str, min_bits: float) -> Iterator[tuple]:
    """Yield spans for pattern matches and for tested tokens with their p-values."""
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield "assign", *match.span(), None, None
    for token in _TOKEN_PATTERN.finditer(text):
        for kind, pattern in _IN_TOKEN_PATTERNS.items():
            for match in pattern.finditer(text, *token.span()):
                yield kind, *match.span(), None, None
        encoding = infer_encoding(token[0])
        if encoding and max_entropy_bits(token[0], encoding) >= min_bits:
            yield RANDOM_KIND, *token.span(), encoding, run_randomness_tests(
                token[0], encoding
            ).combined()


def _span_sort_key(span: tuple) -> tuple[int, int]:
    kind, start, *_ = span
    return start, (*PATTERN_KINDS, RANDOM_KIND).index(kind)
