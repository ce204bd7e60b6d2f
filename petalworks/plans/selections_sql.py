"""Shared DuckDB SQL fragments, and helpers that reproduce Spark's numeric semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from petalworks.datasets import FLOWERS


def select_list(
    template: str | Callable[[str], str], columns: Iterable[str] = FLOWERS.measures
) -> str:
    """Build a SELECT list by applying a format string or function to each column name."""
    return ", ".join(
        map(template.format if isinstance(template, str) else template, columns)
    )


def all_of(template: str, columns: Iterable[str] = FLOWERS.measures) -> str:
    """Apply a predicate template to each column and combine the results with AND."""
    return "(" + " AND ".join(template.format(column) for column in columns) + ")"


def rounded(expr: str) -> str:
    """Round a double's decimal form half up to three places; DuckDB rounds the binary value."""
    rounded_expr = f"round(({expr})::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE"
    return f"CASE WHEN abs({expr}) < 1e15 THEN {rounded_expr} ELSE {expr} END"


def stddev(expr: str, over: str = "") -> str:
    """Build a sample stddev that is NaN where DuckDB would raise and exactly zero for a constant."""
    return f"""CASE WHEN count({expr}) {over} < 2 THEN NULL
        WHEN bool_or(NOT isfinite({expr})) {over} THEN 'NaN'::DOUBLE
        WHEN min({expr}) {over} = max({expr}) {over} THEN 0
        ELSE stddev_samp(CASE WHEN isfinite({expr}) THEN {expr} END) {over} END"""


def rounded_mean(column: str) -> str:
    return f"{rounded(f'avg({column})')} AS avg_{column}"


def rounded_statistics(column: str) -> str:
    return f"""{rounded_mean(column)}, {rounded(stddev(column))} AS std_{column},
        {rounded(f"min({column})")} AS min_{column}, {rounded(f"max({column})")} AS max_{column}"""


def standardized(column: str) -> str:
    """Build an expression for a column's z-score over all rows."""
    stddev_expr = f"nullif({stddev(column, 'OVER ()')}, 0)"
    return (
        f"({column} - avg({column}) OVER ()) / {stddev_expr} AS {column}_standardized"
    )


def unpivot(relation: str, columns: Iterable[str] = FLOWERS.measures) -> str:
    """Build a subquery that unpivots `columns` of `relation` into `column_name` and `value`."""
    name_literals = select_list("'{0}'", columns)
    return f"""(SELECT *, unnest([{name_literals}]) AS column_name, unnest([{select_list("{0}", columns)}]) AS value
        FROM {relation})"""


def as_integer(expr: str, data_type: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?\d+')
        THEN try_cast({expr} AS {data_type}) END"""


def as_double(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


MEASURES = select_list("{0}")
SPECIES = "CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END"
MEASURES_NOT_NULL = all_of("{0} IS NOT NULL")
MEASURES_FINITE = all_of("isfinite({0})")
MEASURES_PLAUSIBLE = all_of("{0} > 0 AND {0} < 20")

AREAS = """sepal_length_cm * sepal_width_cm AS sepal_area_cm2,
    petal_length_cm * petal_width_cm AS petal_area_cm2"""
RATIOS = """sepal_length_cm / nullif(petal_length_cm, 0) AS sepal_petal_length_ratio,
    sepal_width_cm / nullif(petal_width_cm, 0) AS sepal_petal_width_ratio"""
TOTAL_AREA = f"""{rounded("sepal_length_cm * sepal_width_cm + petal_length_cm * petal_width_cm")}
    AS total_area_cm2"""
INTERACTIONS = f"""{rounded("sepal_length_cm * petal_length_cm")} AS sepal_length_x_petal_length,
    {rounded("sepal_width_cm * petal_width_cm")} AS sepal_width_x_petal_width"""
INDICATORS = select_list(
    "(species IS NOT DISTINCT FROM '{0}')::INT AS is_{0}", FLOWERS.labels
)
STATISTICS = f"""avg(value) AS mean, {stddev("value")} AS stddev,
    min(value) AS min_value, max(value) AS max_value"""

RAW_READINGS = f"(SELECT *, {SPECIES} AS species FROM iris_measurements)"
READINGS = f"(SELECT DISTINCT * FROM {RAW_READINGS})"
FINITE_READINGS = (
    f"(SELECT * FROM {READINGS} WHERE {MEASURES_FINITE} AND species IS NOT NULL)"
)
CLEAN_ROWS = f"""(SELECT DISTINCT {MEASURES}, target, species FROM {RAW_READINGS}
    WHERE {MEASURES_NOT_NULL} AND species IS NOT NULL)"""
FINITE_ROWS = f"(SELECT * FROM {CLEAN_ROWS} WHERE {MEASURES_FINITE})"
TRAINING_ROWS = f"(SELECT * FROM {CLEAN_ROWS} WHERE {MEASURES_PLAUSIBLE})"
FEATURE_NAMES = (
    f"""(SELECT unnest([{select_list("'{0}'", FLOWERS.features)}]) AS feature)"""
)
SAMPLES = """(SELECT sample_id, features[1] AS sepal_length_cm, features[2] AS sepal_width_cm,
    features[3] AS petal_length_cm, features[4] AS petal_width_cm, target FROM iris_vectors)"""
SHEET_COLUMNS = (*FLOWERS.measures, "target")
TRIMMED_SHEETS = f"""(
    SELECT entry_id, sheet_id, {select_list("nullif(trim({0}, ' ' || chr(9)), '') AS {0}", SHEET_COLUMNS)}
    FROM iris_field_sheets)"""
LATEST_CHANGES = """(SELECT * FROM iris_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number()
        OVER (PARTITION BY measurement_id ORDER BY corrected_at DESC, correction_id DESC) = 1)"""
