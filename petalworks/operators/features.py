"""Row-level feature transformations. Each is a projection, so a chain of them runs in one stage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalworks.functions.instants import timestamp_literal
from petalworks.functions.literals import identifier, text_literal
from petalworks.functions.numeric import finite_or_null_sql, round_half_up
from petalworks.spec import DatasetSpec, indicator_name

GOLD_SCALE = 3


def unpack_features(
    df: DataFrame, array_column: str, names: Sequence[str]
) -> DataFrame:
    """Replace an array with one double column per name, by position; null where it is too short."""
    columns = {
        name: F.get(array_column, i).cast("double") for i, name in enumerate(names)
    }
    return df.withColumns(columns).drop(array_column)


def decode_labels(
    df: DataFrame, code_column: str, classes: Mapping[int, str], label_column: str
) -> DataFrame:
    """Add the class name of each code; null for a null or unknown code."""
    cases = " ".join(
        f"WHEN {code:d} THEN {text_literal(name)}" for code, name in classes.items()
    )
    return df.withColumn(
        label_column, F.expr(f"CASE {identifier(code_column)} {cases} END")
    )


def encode_labels(
    df: DataFrame, label_column: str, classes: Mapping[int, str], code_column: str
) -> DataFrame:
    """Add the code of each class name; null for a null or unknown name."""
    cases = " ".join(
        f"WHEN {text_literal(name)} THEN {code:d}" for code, name in classes.items()
    )
    return df.withColumn(
        code_column, F.expr(f"CASE {identifier(label_column)} {cases} END")
    )


def with_label(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add the dataset's class name column."""
    return decode_labels(df, spec.code, spec.classes, spec.label)


def stamp_lineage(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant lineage columns, such as the run timestamp or source name."""
    return df.withColumns(
        {
            name: timestamp_literal(v) if isinstance(v, datetime) else F.lit(v)
            for name, v in values.items()
        }
    )


def add_products(df: DataFrame, products: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add the unrounded product of each pair of columns."""
    return _add_arithmetic_columns(df, products, "*")


def add_ratios(df: DataFrame, ratios: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add the unrounded quotient of each pair of columns; null for a zero divisor."""
    return df.withColumns({name: F.try_divide(*pair) for name, pair in ratios.items()})


def add_derived(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add the dataset's products and ratios."""
    return add_ratios(add_products(df, spec.products), spec.ratios)


def add_interactions(
    df: DataFrame, interactions: Mapping[str, tuple[str, str]], scale: int = GOLD_SCALE
) -> DataFrame:
    """Add the rounded product of each pair of columns."""
    return round_columns(add_products(df, interactions), interactions, scale)


def add_totals(
    df: DataFrame, totals: Mapping[str, Sequence[str]], scale: int = GOLD_SCALE
) -> DataFrame:
    """Add the rounded sum of each list of columns; null if any of them is null."""
    return round_columns(_add_arithmetic_columns(df, totals, "+"), totals, scale)


def round_columns(
    df: DataFrame, columns: Iterable[str], scale: int = GOLD_SCALE
) -> DataFrame:
    """Round double columns in place, half up."""
    return df.withColumns({column: round_half_up(column, scale) for column in columns})


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null, so that aggregates skip them."""
    return df.withColumns(
        {column: F.expr(finite_or_null_sql(column)) for column in columns}
    )


def one_hot(df: DataFrame, column: str, categories: Iterable[str]) -> DataFrame:
    """Add a 0/1 column `is_<category>` per category; all zeros for a null or unlisted value."""
    column_sql = identifier(column)
    return df.withColumns(
        {
            indicator_name(c): F.expr(f"int({column_sql} <=> {text_literal(c)})")
            for c in categories
        }
    )


def computed_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, blocking predicate pushdown so later filters do not recompute `columns`.

    Spark pushes a filter below projections by inlining their expressions, which multiplies the
    work when columns depend on each other. It cannot do that for a generator's output.
    """
    other_columns = (column for column in df.columns if column not in columns)
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def _add_arithmetic_columns(
    df: DataFrame, operands: Mapping[str, Sequence[str]], operator: str
) -> DataFrame:
    def build_sql(columns: Sequence[str]) -> str:
        return f" {operator} ".join(
            f"double({identifier(column)})" for column in columns
        )

    return df.withColumns(
        {name: F.expr(build_sql(columns)) for name, columns in operands.items()}
    )
