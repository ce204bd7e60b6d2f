"""DuckDB reference queries that recompute each incremental job's final result in one batch."""

from petalworks.plans.selections_sql import (
    RAW_READINGS,
    MEASURES_FINITE,
    FINITE_READINGS,
    FINITE_ROWS,
    MEASURES,
    MEASURES_NOT_NULL,
    READINGS,
    SPECIES,
    STATISTICS,
    LATEST_CHANGES,
    select_list,
    unpivot,
    standardized,
)

_RUN_NUMBER = "IF(received_at < TIMESTAMPTZ '2025-06-01 00:00:00+00', 1, 2)"

MERGED_SILVER_ROWS = f"""
WITH seen AS (
    SELECT {MEASURES}, species, count(*) AS times_seen,
        min(_ingestion_timestamp) AS first_ingested, max(_ingestion_timestamp) AS last_ingested
    FROM iris_landed WHERE {MEASURES_NOT_NULL} AND species IS NOT NULL GROUP BY ALL)
SELECT *, {select_list(standardized)} FROM seen
"""

STABLE_RECORD_IDS = f"""
WITH seen AS (
    SELECT {MEASURES}, target, species, min({_RUN_NUMBER}) AS run_no
    FROM {RAW_READINGS} WHERE {MEASURES_NOT_NULL} AND species IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY run_no, {MEASURES}, target) AS record_id, {MEASURES}, species,
    run_no
FROM seen
"""

DAILY_SUMMARY = f"""
SELECT timezone('UTC', measured_at)::DATE AS day, species, count(*) AS reading_count,
    {select_list("avg({0}) AS avg_{0}")}, max(max({_RUN_NUMBER})) OVER (PARTITION BY day) AS written_in_run
FROM {FINITE_READINGS} WHERE measured_at IS NOT NULL GROUP BY day, species
"""

CORRECTED_READINGS = f"""
WITH readings AS {READINGS}, changes AS {LATEST_CHANGES}
SELECT measurement_id, site_id, {MEASURES}, target, NULL::BIGINT AS correction_id
FROM readings ANTI JOIN changes USING (measurement_id)
UNION ALL
SELECT measurement_id, site_id, {select_list("changes.{0}")}, changes.target, correction_id
FROM changes LEFT JOIN readings USING (measurement_id) WHERE change_type = 'upsert'
"""

CORRECTED_STATISTICS = f"""
WITH original AS {FINITE_ROWS},
corrected AS (
    SELECT DISTINCT {MEASURES}, target, {SPECIES} AS species FROM ({CORRECTED_READINGS})
    WHERE {MEASURES_FINITE} AND species IS NOT NULL),
gained AS (FROM corrected EXCEPT FROM original),
lost AS (FROM original EXCEPT FROM corrected)
SELECT species, column_name, count(*) AS record_count,
    (SELECT count(*) FROM gained WHERE gained.species = final.species) AS added,
    (SELECT count(*) FROM lost WHERE lost.species = final.species) AS removed, {STATISTICS}
FROM {unpivot("corrected")} AS final GROUP BY species, column_name
"""

READING_VERSIONS = f"""
WITH entries AS (
    SELECT measurement_id, NULL::BIGINT AS correction_id, NULL::TIMESTAMPTZ AS valid_from,
        true AS starts, {MEASURES}, target
    FROM {READINGS}
    UNION ALL
    SELECT measurement_id, correction_id, corrected_at, change_type = 'upsert', {MEASURES}, target
    FROM iris_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number()
        OVER (PARTITION BY measurement_id, corrected_at ORDER BY correction_id DESC) = 1)
SELECT measurement_id, (sum(starts::INT) OVER in_time)::INT AS version_no, correction_id,
    valid_from, lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current,
    {MEASURES}, target
FROM entries WINDOW in_time AS (PARTITION BY measurement_id ORDER BY valid_from NULLS FIRST)
QUALIFY starts
"""
