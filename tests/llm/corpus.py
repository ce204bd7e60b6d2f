"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalworks.functions.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion the of".split(),
    "de": "sch ei ch ung ver be ge zu ö ä keit lich der und".split(),
    "fr": "é è ou ai eau le que ment ç oi elle eux de la".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row rows key size score kept rank point id shard slot fingerprint text_hash keep_id spans ids "
    "document position epoch target weight count word training component_id _shard _slice"
).split()


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def edge_case_texts() -> list[str | None]:
    """Return null, empty and blank texts, unusual characters, and a very long word and text."""
    return [
        None,
        "",
        " ",
        " \t\n\v\f\r ",
        "a",
        "two words",
        "12345 !!!",
        "nul\x00byte \x1c\x1f\x85 no\xa0break em line",
        "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE é K ǅ 日本語のテキスト 🙂🙂 ▁mark",
        "It's THEY'RE we'll  'd 3.14 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
        "ab" * 3000,
        generate_text(30_000, seed=99),
    ]


def with_doc_ids(texts: Iterable[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def edge_case_rows(texts: Iterable[str | None] = ()) -> list[tuple]:
    """Return `(doc_id, text)` for `texts` and the edge cases, plus a duplicate row and null ids."""
    duplicate_row = (-7, generate_text(150, seed=77))
    null_id_rows = [
        (None, generate_text(150, seed=78)),
        (None, generate_text(150, seed=79)),
    ]
    return [
        *with_doc_ids([*texts, *edge_case_texts()]),
        duplicate_row,
        duplicate_row,
        *null_id_rows,
    ]


def make_text_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition `(doc_id, text)` DataFrame, plus columns with conflicting names."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("theirs"))
    return df.withColumns(
        extra_columns | {"dotted.name": F.create_map(F.lit("a"), F.lit(1))}
    )
