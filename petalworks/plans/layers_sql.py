"""DuckDB reference queries for the layer jobs. Run timestamp columns are excluded."""

from __future__ import annotations

from petalworks.datasets import FLOWERS, LINE_ITEMS
from petalworks.plans.selections_sql import (
    AREAS,
    CLEAN_ROWS,
    RAW_READINGS,
    MEASURES_FINITE,
    INDICATORS,
    INTERACTIONS,
    MEASURES,
    MEASURES_NOT_NULL,
    RATIOS,
    SAMPLES,
    SPECIES,
    TOTAL_AREA,
    TRIMMED_SHEETS,
    as_double,
    as_integer,
    select_list,
    all_of,
    rounded,
    rounded_mean,
    rounded_statistics,
    standardized,
)


def _percentiles(partition_col: str, output_cols: dict[str, str]) -> str:
    return ", ".join(
        f"{rounded(f'percent_rank() OVER (PARTITION BY {partition_col} ORDER BY {input_col})')} AS {output_col}"
        for input_col, output_col in output_cols.items()
    )


def _bronze_columns(source_expr: str) -> str:
    lineage = f"{source_expr} AS _source, '1.0' AS _source_version"
    return f"{MEASURES}, target, {SPECIES} AS species, {lineage}"


LAYER_SIZES = f"""
SELECT 'bronze_iris' AS table_name, count(*) AS row_count, 9 AS column_count FROM iris_measurements
UNION ALL SELECT 'silver_iris', count(*), 19 FROM {CLEAN_ROWS}
UNION ALL SELECT 'gold_species_summary', count(DISTINCT target), 25 FROM {CLEAN_ROWS}
UNION ALL SELECT 'gold_iris_features', count(*), 28 FROM {CLEAN_ROWS}
"""

LAYER_RECONCILIATION = f"""
WITH combinations AS (
    SELECT species, count(*) AS copies, {MEASURES_NOT_NULL} AND species IS NOT NULL AS complete
    FROM {RAW_READINGS} GROUP BY {MEASURES}, species)
SELECT coalesce(species, 'unknown') AS species, sum(copies)::BIGINT AS bronze_rows,
    sum(copies - 1)::BIGINT AS duplicate_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
    count(*) FILTER (complete) AS silver_rows, silver_rows AS summary_count,
    silver_rows AS feature_rows
FROM combinations GROUP BY 1
"""

BRONZE_ROWS = (
    f"""SELECT {_bronze_columns("'iris_measurements'")} FROM iris_measurements"""
)

BRONZE_ROWS_OF_VECTORS = (
    f"""SELECT sample_id, {_bronze_columns("'iris_vectors'")} FROM {SAMPLES}"""
)

BRONZE_ROWS_OF_CSV = rf"""
WITH split AS (
    SELECT file_name,
        [regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN string_split(line_text, ',')] AS fields
    FROM iris_csv_lines WHERE line_no != 1),
sound AS (
    SELECT file_name,
        try_cast(fields[1] AS DOUBLE) AS sepal_length_cm,
        try_cast(fields[2] AS DOUBLE) AS sepal_width_cm,
        try_cast(fields[3] AS DOUBLE) AS petal_length_cm,
        try_cast(fields[4] AS DOUBLE) AS petal_width_cm,
        try_cast(fields[5] AS BIGINT) AS target
    FROM split
    WHERE len(fields) = 5
        AND list_bool_and([regexp_full_match(field, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')
            FOR field IN fields[1:4]])
        AND (fields[5] = '' OR regexp_full_match(fields[5], '[+-]?\d+') AND target IS NOT NULL))
SELECT {_bronze_columns("file_name")} FROM sound
"""

BRONZE_ROWS_OF_JSON = rf"""
WITH objects AS (
    SELECT file_name, CASE WHEN json_valid(line_text) THEN line_text END AS line
    FROM iris_json_lines WHERE NOT regexp_matches(line_text, ',\s*\}}$')),
sound AS (
    SELECT file_name, {select_list("try_cast(line ->> '{0}' AS DOUBLE) AS {0}")},
        try_cast(line ->> 'target' AS BIGINT) AS target,
        coalesce(json_type(line, 'target'), 'NULL') AS target_type,
        [{select_list("coalesce(json_type(line, '{0}'), 'NULL')")}] AS measure_types
    FROM objects
    WHERE json_type(line) = 'OBJECT'
        AND list_has_all(['NULL', 'DOUBLE', 'BIGINT', 'UBIGINT'], measure_types)
        AND (target_type = 'NULL' OR target_type IN ('BIGINT', 'UBIGINT') AND target IS NOT NULL))
SELECT {_bronze_columns("file_name")} FROM sound
"""

BRONZE_ROWS_OF_SHEETS = f"""
WITH typed AS (
    SELECT entry_id, sheet_id, {select_list(lambda measure: f"{as_double(measure)} AS {measure}")},
        {as_integer("target", "BIGINT")} AS target, list_count([{MEASURES}, target]) AS filled
    FROM {TRIMMED_SHEETS}),
sized AS (SELECT *, greatest({select_list("IF({0} > 0, {0}, NULL)")}) AS largest FROM typed),
units AS (
    SELECT sheet_id, IF(2 * count(*) FILTER (largest >= 20) > count(largest), 10, 1) AS per_cm
    FROM sized GROUP BY sheet_id),
converted AS (
    SELECT * REPLACE ({select_list("{0} / per_cm AS {0}")})
    FROM typed JOIN units USING (sheet_id))
SELECT entry_id, {_bronze_columns("'sheet_' || sheet_id")}
FROM converted WHERE list_count([{MEASURES}, target]) = filled
"""

_BRONZE_BY_ORIGIN = {
    "iris_measurements": BRONZE_ROWS,
    "iris_vectors": BRONZE_ROWS_OF_VECTORS,
    "iris_csv_lines": BRONZE_ROWS_OF_CSV,
    "iris_json_lines": BRONZE_ROWS_OF_JSON,
    "iris_field_sheets": BRONZE_ROWS_OF_SHEETS,
    "iris_landed": "FROM iris_landed",
}
_ALL_BRONZE_ROWS = " UNION ALL ".join(
    f"SELECT {MEASURES}, target, '{origin}' AS origin FROM ({query})"
    for origin, query in _BRONZE_BY_ORIGIN.items()
)

CLEAN_ROWS_OF_ALL_SOURCES = f"""
WITH seen AS (
    SELECT {MEASURES}, target::INT AS target, {SPECIES} AS species, count(*) AS times_seen,
        string_agg(DISTINCT origin, ',' ORDER BY origin) AS origins
    FROM ({_ALL_BRONZE_ROWS}) WHERE {MEASURES_FINITE} AND target IN (0, 1, 2) GROUP BY {MEASURES}, target)
SELECT *, {select_list(standardized)} FROM seen
"""

SILVER_ROWS = f"""
WITH kept AS (
    SELECT * FROM iris_landed WHERE {MEASURES_NOT_NULL} AND species IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {MEASURES}, species
        ORDER BY _ingestion_timestamp, _source, target NULLS FIRST) = 1)
SELECT {MEASURES}, {select_list(standardized)}, {AREAS}, {RATIOS}, target::INT AS target, species,
    _ingestion_timestamp, 1.0::DOUBLE AS _data_quality_score, '1.0.0' AS _transformation_version,
    _source
FROM kept
"""

SPECIES_SUMMARY = f"""
SELECT species, target::INT AS target, count(*) AS record_count, {select_list(rounded_statistics)},
    {select_list(rounded_mean, FLOWERS.derived)}, '1.0.0' AS _aggregation_version
FROM (SELECT *, {AREAS}, {RATIOS} FROM {CLEAN_ROWS}) GROUP BY species, target ORDER BY target
"""

FLOWER_FEATURES = f"""
SELECT row_number() OVER (ORDER BY {MEASURES}, species) AS record_id, species,
    target::INT AS target, {MEASURES}, {select_list(standardized)}, {AREAS}, {TOTAL_AREA}, {RATIOS},
    {INTERACTIONS}, {_percentiles("species", FLOWERS.percentiles)}, {INDICATORS},
    '1.0.0' AS _feature_engineering_version, true AS _is_ml_ready
FROM {CLEAN_ROWS}
"""

_CLEAN_LINE_ITEMS = f"""(
    SELECT DISTINCT l_extendedprice AS price, l_discount AS discount, l_quantity AS quantity,
        l_tax AS tax, l_returnflag AS label
    FROM lineitem
    WHERE {all_of("{0} IS NOT NULL", LINE_ITEMS.measures)} AND label IN ('A', 'N', 'R'))"""

RETURN_FLAG_SUMMARY = f"""
SELECT label, (strpos('ANR', label) - 1)::INT AS code, count(*) AS record_count,
    {select_list(rounded_statistics, LINE_ITEMS.measures)}, {select_list(rounded_mean, LINE_ITEMS.derived)}
FROM (
    SELECT *, price * discount AS price_x_discount, quantity * tax AS quantity_x_tax,
        price / nullif(quantity, 0) AS price_per_quantity,
        discount / nullif(tax, 0) AS discount_per_tax
    FROM {_CLEAN_LINE_ITEMS})
GROUP BY label ORDER BY code
"""

LINE_ITEM_FEATURES = f"""
SELECT row_number() OVER (ORDER BY price, discount, quantity, tax, label) AS record_id, label,
    price, discount, quantity, tax, {select_list(standardized, LINE_ITEMS.measures)},
    {rounded("price * discount + quantity * tax")} AS total,
    {rounded("price * quantity")} AS price_x_quantity,
    {rounded("discount * tax")} AS discount_x_tax,
    {_percentiles("label", LINE_ITEMS.percentiles)},
    (label = 'A')::INT AS is_a, (label = 'N')::INT AS is_n, (label = 'R')::INT AS is_r
FROM {_CLEAN_LINE_ITEMS}
"""
