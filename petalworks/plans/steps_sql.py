"""DuckDB reference queries for the single-step jobs, excluding run timestamps."""

from petalworks.datasets import FLOWERS
from petalworks.plans.selections_sql import (
    AREAS,
    CLEAN_ROWS,
    RAW_READINGS,
    INDICATORS,
    INTERACTIONS,
    MEASURES,
    MEASURES_NOT_NULL,
    RATIOS,
    SAMPLES,
    TOTAL_AREA,
    select_list,
    rounded_mean,
    rounded_statistics,
    standardized,
)

NAMED_MEASURES = f"SELECT * FROM {SAMPLES}"

DECODED_SPECIES = f"SELECT measurement_id, target, species FROM {RAW_READINGS}"

ROWS_WITH_LINEAGE = f"""
SELECT measurement_id, {MEASURES}, target, 'iris_measurements' AS _source, '1.0' AS _source_version
FROM iris_measurements
"""

COMPLETE_ROWS = (
    f"SELECT * FROM iris_landed WHERE {MEASURES_NOT_NULL} AND species IS NOT NULL"
)

Z_SCORES = f"SELECT *, {select_list(standardized)} FROM {CLEAN_ROWS}"

LANDED_AREAS = f"SELECT {MEASURES}, species, {AREAS} FROM iris_landed"

LANDED_RATIOS = f"SELECT {MEASURES}, species, {RATIOS} FROM iris_landed"

LANDED_INTERACTIONS = f"SELECT {MEASURES}, species, {INTERACTIONS} FROM iris_landed"

LANDED_TOTAL_AREAS = (
    f"SELECT {MEASURES}, species, {AREAS}, {TOTAL_AREA} FROM iris_landed"
)

LANDED_INDICATORS = f"SELECT {MEASURES}, species, {INDICATORS} FROM iris_landed"

SOURCE_SUMMARY = f"""
SELECT _source, species, count(*) AS record_count, {select_list(rounded_statistics)},
    {select_list(rounded_mean, FLOWERS.derived)}
FROM (SELECT *, {AREAS}, {RATIOS} FROM iris_landed) GROUP BY _source, species
"""

SORTED_CLEAN_ROWS = f"SELECT * FROM {CLEAN_ROWS} ORDER BY target, {MEASURES}"
