"""DuckDB reference queries for the streaming jobs' final output, excluding batch timestamps."""

from petalworks.plans.selections_sql import (
    AREAS,
    CLEAN_ROWS,
    RAW_READINGS,
    MEASURES_FINITE,
    FINITE_ROWS,
    MEASURES,
    RATIOS,
    READINGS,
    STATISTICS,
    LATEST_CHANGES,
    select_list,
    unpivot,
)

STREAMED_BRONZE_ROWS = f"""
SELECT measurement_id, {MEASURES}, target, species, 'iris_measurements' AS _source,
    '1.0' AS _source_version
FROM {RAW_READINGS}
"""

STREAMED_CLEAN_ROWS = f"""
SELECT {MEASURES}, {AREAS}, {RATIOS}, target::INT AS target, species FROM {CLEAN_ROWS}
"""

SPECIES_STATISTICS = f"""
SELECT species, column_name, count(*) AS record_count, {STATISTICS}
FROM {unpivot(FINITE_ROWS)} GROUP BY species, column_name
"""

HOURLY_PROFILE = f"""
WITH timed AS (SELECT *, coalesce(measured_at, received_at) AS event_time FROM {RAW_READINGS})
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start,
    count(*) AS total_rows, {select_list("count(*) FILTER ({0} IS NULL) AS null_{0}")},
    count(*) FILTER (species IS NULL) AS null_species,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 86400000000) AS late_rows
FROM timed GROUP BY hour_start
"""

OUTLIER_ALERTS = f"""
WITH fitted AS (SELECT DISTINCT {MEASURES}, species FROM iris_landed WHERE {MEASURES_FINITE}),
scales AS (
    SELECT species, column_name, {STATISTICS}
    FROM {unpivot("fitted")} GROUP BY species, column_name)
SELECT measurement_id, species, count(*)::INT AS extreme_count,
    max(abs(value - mean) / stddev) AS max_abs_z
FROM {unpivot(READINGS)} JOIN scales USING (species, column_name)
WHERE isfinite(value) AND stddev > 0 AND abs(value - mean) / stddev > 4
GROUP BY measurement_id, species
"""

LATEST_CORRECTIONS = f"""
SELECT measurement_id, correction_id, corrected_at, change_type = 'delete' AS is_deleted,
    {select_list("IF(is_deleted, NULL, {0}) AS {0}")}, IF(is_deleted, NULL, target) AS target
FROM {LATEST_CHANGES}
"""
