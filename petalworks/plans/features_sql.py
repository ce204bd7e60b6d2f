"""DuckDB reference queries for the feature jobs."""

from petalworks.datasets import FLOWERS
from petalworks.plans.selections_sql import (
    AREAS,
    CLEAN_ROWS,
    FEATURE_NAMES,
    FINITE_ROWS,
    INDICATORS,
    RATIOS,
    READINGS,
    SAMPLES,
    SPECIES,
    select_list,
    unpivot,
    rounded,
    stddev,
)


def _site_percent_rank(measure: str) -> str:
    rank_expr = (
        f"percent_rank() OVER (PARTITION BY site_id ORDER BY {measure} NULLS FIRST)"
    )
    return f"{rounded(rank_expr)} AS {FLOWERS.percentiles[measure]}"


def _fitted_z_score(measure: str) -> str:
    return f"""(new.{measure} - (SELECT avg({measure}) FROM fitted))
        / (SELECT nullif({stddev(measure)}, 0) FROM fitted) AS {measure}_standardized"""


def _fitted_rank(measure: str) -> str:
    return f"""(SELECT avg((fitted.{measure} < new.{measure})::INT) FROM fitted
        WHERE fitted.species = new.species) AS {FLOWERS.percentiles[measure]}"""


MEASURE_MOMENTS = " UNION ALL ".join(
    f"""SELECT '{measure}' AS column_name, count(*) AS row_count, avg({measure}) AS mean,
        {stddev(measure)} AS stddev FROM {CLEAN_ROWS}"""
    for measure in FLOWERS.measures
)

READING_ROW_NUMBERS = f"""
SELECT measurement_id, measured_at,
    row_number() OVER (ORDER BY measured_at NULLS FIRST, measurement_id) AS record_id
FROM {READINGS}
"""

SITE_PERCENT_RANKS = (
    f"SELECT measurement_id, site_id, {select_list(_site_percent_rank)} FROM {READINGS}"
)

SAMPLE_FEATURES = f"""
WITH fitted AS {FINITE_ROWS},
new AS (
    SELECT sample_id, {SPECIES} AS species, {select_list("IF(isfinite({0}), {0}, NULL) AS {0}")}
    FROM {SAMPLES})
SELECT sample_id, species, {select_list(_fitted_z_score)}, {select_list(_fitted_rank)}, {INDICATORS} FROM new
"""

ELEMENT_Z_SCORES = f"""
WITH elements AS (
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS position, label,
        unnest(embedding)::DOUBLE AS value
    FROM embeddings)
SELECT vec_id, position, label,
    (value - avg(value) OVER feature) / nullif({stddev("value", "OVER feature")}, 0) AS standardized
FROM elements WHERE isfinite(value) WINDOW feature AS (PARTITION BY position)
"""

FEATURE_READINESS = f"""
WITH features AS (SELECT *, {AREAS}, {RATIOS} FROM {CLEAN_ROWS})
SELECT feature, count(column_name) AS row_count, row_count - count(value) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
    count(*) FILTER (isfinite(value) AND value <= 0) AS non_positive_count,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    null_count + non_finite_count = 0 AND coalesce(min_value < max_value, false) AS is_ready
FROM {FEATURE_NAMES}
    LEFT JOIN {unpivot("features", FLOWERS.features)} ON feature = column_name
GROUP BY feature
"""
