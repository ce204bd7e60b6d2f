"""DuckDB reference queries for the data quality jobs."""

from petalworks.datasets import FLOWERS
from petalworks.plans.selections_sql import (
    RAW_READINGS,
    MEASURES,
    MEASURES_NOT_NULL,
    READINGS,
    SHEET_COLUMNS,
    SPECIES,
    STATISTICS,
    TRAINING_ROWS,
    TRIMMED_SHEETS,
    as_double,
    as_integer,
    select_list,
    unpivot,
)

_CHECKS_PASSED = " + ".join(f"({column} IS NOT NULL)::INT" for column in FLOWERS.key)

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS null_count,
        count(*) AS total_rows FROM iris_landed"""
    for column in FLOWERS.key
)

STAGE_COUNTS = f"""
WITH combinations AS (SELECT DISTINCT {MEASURES}, species FROM {RAW_READINGS})
SELECT 'loaded' AS stage, count(*) AS row_count FROM iris_measurements
UNION ALL SELECT 'deduplicated', count(*) FROM combinations
UNION ALL SELECT 'complete', count(*) FROM combinations WHERE {MEASURES_NOT_NULL} AND species IS NOT NULL
"""

DEDUPLICATED_READINGS = f"""
SELECT measurement_id, site_id, received_at, {MEASURES}, target, species FROM {RAW_READINGS}
QUALIFY row_number()
    OVER (PARTITION BY {MEASURES}, species ORDER BY received_at, measurement_id) = 1
"""

READING_SCORES = f"""
SELECT measurement_id, ({_CHECKS_PASSED}) / 5 AS _data_quality_score,
    concat_ws(',', {select_list("CASE WHEN {0} IS NULL THEN '{0}' END", FLOWERS.key)}) AS failed_checks
FROM {READINGS}
"""

TYPED_ENTRIES = f"""
WITH typed AS (
    SELECT *, {select_list(lambda measure: f"{as_double(measure)} AS typed_{measure}")},
        {as_integer("target", "INT")} AS typed_target
    FROM {TRIMMED_SHEETS})
SELECT entry_id, {select_list("typed_{0} AS {0}", SHEET_COLUMNS)}, concat_ws(',',
    {select_list("IF(typed.{0} IS NOT NULL AND typed_{0} IS NULL, '{0}', NULL)", SHEET_COLUMNS)})
    AS invalid_columns
FROM typed
"""

SHEET_COLUMN_TYPES = f"""
SELECT sheet_id, column_name, count(value) AS value_count,
    CASE value_count WHEN 0 THEN 'void'
        WHEN count({as_integer("value", "BIGINT")}) THEN 'bigint'
        WHEN count({as_double("value")}) THEN 'double' ELSE 'string' END AS data_type
FROM {unpivot(TRIMMED_SHEETS, SHEET_COLUMNS)} GROUP BY sheet_id, column_name
"""

REJECTED_ROWS = f"""
WITH marked AS (
    SELECT measurement_id,
        CASE WHEN NOT {MEASURES_NOT_NULL} THEN 'null_measure' WHEN species IS NULL THEN 'unknown_species'
            WHEN row_number() OVER (PARTITION BY {MEASURES}, target
                ORDER BY received_at, measurement_id) > 1 THEN 'duplicate' END AS reason
    FROM {RAW_READINGS})
SELECT measurement_id, reason, count(*) AS rejected_rows
FROM marked WHERE reason IS NOT NULL GROUP BY ALL
"""

BATCH_QUALITY_RESULTS = f"""
WITH readings AS (
    SELECT batch_id, measurement_id, {_CHECKS_PASSED} AS passed, count(*) AS copies
    FROM {RAW_READINGS} GROUP BY ALL)
SELECT batch_id, sum(copies)::BIGINT AS delivered_rows, count(*) AS readings,
    count(*) FILTER (passed = 5) AS complete_readings, sum(passed) / (5 * count(*)) AS mean_score,
    10 * complete_readings >= 9 * count(*) AS accepted
FROM readings GROUP BY batch_id
"""

READINGS_IN_MILLIMETRES = f"""
WITH scales AS (
    SELECT species AS tried, column_name, {STATISTICS}
    FROM {unpivot(TRAINING_ROWS)} GROUP BY species, column_name),
fits AS (
    SELECT measurement_id, bool_and(abs(value - mean) <= 4 * coalesce(stddev, 0)) AS as_given,
        bool_and(abs(value / 10 - mean) <= 4 * coalesce(stddev, 0)) AS divided
    FROM {unpivot(READINGS)} JOIN scales USING (column_name)
    WHERE value > 0 AND isfinite(value) GROUP BY measurement_id, tried)
SELECT measurement_id, {select_list("IF({0} > 0, {0} / 10, {0}) AS {0}")}, species FROM {READINGS}
WHERE measurement_id IN (
    SELECT measurement_id FROM fits GROUP BY ALL HAVING bool_or(divided) AND NOT bool_or(as_given))
"""

_DECLARED_KEYS = f"""[{select_list("'{0}'")}, 'target']"""

JSON_SCHEMA_DRIFT = rf"""
WITH objects AS (
    SELECT file_name, line_no, CASE WHEN json_valid(line_text) THEN line_text END AS line
    FROM iris_json_lines WHERE NOT regexp_matches(line_text, ',\s*\}}$')),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(line) || {_DECLARED_KEYS})) AS field_name
    FROM objects WHERE json_type(line) = 'OBJECT'),
typed AS (
    SELECT *, '/' || field_name AS path, json_type(line, path) AS kind,
        CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind LIKE '%BIGINT' AND try_cast(line ->> path AS BIGINT) IS NOT NULL
            THEN 'integer'
            WHEN kind IN ('UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS value_type
    FROM fields)
SELECT file_name, field_name, value_type,
    CASE WHEN field_name NOT IN {_DECLARED_KEYS} THEN 'undeclared'
        WHEN value_type = 'absent' THEN 'missing'
        WHEN value_type IN ('null', 'integer') OR value_type = 'number' AND field_name != 'target'
        THEN 'ok' ELSE 'wrong_type' END AS status,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM typed GROUP BY ALL
"""

DUPLICATE_GROUPS = f"""
SELECT {MEASURES}, count(*) AS row_count, count(DISTINCT _source) AS source_count,
    count(DISTINCT species) AS species_count, species_count > 1 AS label_conflict,
    min(_ingestion_timestamp) AS first_ingested, max(_ingestion_timestamp) AS last_ingested
FROM iris_landed WHERE {MEASURES_NOT_NULL} GROUP BY {MEASURES} HAVING count(*) > 1
"""

LABEL_CODE_AUDIT = f"""
SELECT target, species,
    CASE WHEN target IS NULL THEN 'missing_code' WHEN target NOT IN (0, 1, 2) THEN 'unmapped_code'
        WHEN species IS NULL THEN 'missing_name' WHEN species = {SPECIES} THEN 'ok'
        ELSE 'mismatch' END AS status,
    count(*) AS row_count
FROM iris_landed GROUP BY target, species
"""

LOAD_CHANGES = f"""
WITH loads AS (
    SELECT _source, _ingestion_timestamp, list(DISTINCT row({MEASURES}, species)) AS records
    FROM iris_landed GROUP BY ALL),
paired AS (
    SELECT *, lag(_ingestion_timestamp) OVER history AS previous_timestamp,
        lag(records, 1, []) OVER history AS previous_records
    FROM loads WINDOW history AS (PARTITION BY _source ORDER BY _ingestion_timestamp)),
compared AS (SELECT *, len(list_intersect(records, previous_records)) AS kept FROM paired)
SELECT _source, _ingestion_timestamp, previous_timestamp, len(records) - kept AS added, kept,
    len(previous_records) - kept AS removed
FROM compared
"""
