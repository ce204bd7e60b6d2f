"""DuckDB reference queries for the analytics jobs."""

from itertools import combinations

from petalworks.datasets import FLOWERS
from petalworks.plans.selections_sql import (
    AREAS,
    CLEAN_ROWS,
    FEATURE_NAMES,
    FINITE_READINGS,
    FINITE_ROWS,
    MEASURES,
    RATIOS,
    TOTAL_AREA,
    select_list,
    unpivot,
    stddev,
)


def _pairs(columns: tuple[str, ...]) -> str:
    """Build SQL for one row per column pair, with names `col_a`, `col_b` and values `a`, `b`."""
    pairs = ", ".join(
        f"{{col_a: '{a}', col_b: '{b}', "
        f"a: IF({b} IS NULL, NULL, {a}), b: IF({a} IS NULL, NULL, {b})}}"
        for a, b in combinations(sorted(columns), 2)
    )
    return f"unnest([{pairs}], recursive := true)"


_PEARSON = """CASE WHEN count(a) < 2 THEN NULL
    WHEN bool_or(NOT isfinite(a) OR NOT isfinite(b)) THEN 'NaN'::DOUBLE
    WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) FILTER (isfinite(a) AND isfinite(b))
    END"""
_VALUES = unpivot(FINITE_ROWS)

FEATURE_CORRELATIONS = f"""
WITH scoped AS (SELECT *, {AREAS}, {RATIOS}, unnest(['all', species]) AS scope FROM {CLEAN_ROWS})
SELECT scope, col_a, col_b, count(a) AS pair_count, {_PEARSON} AS corr
FROM (SELECT scope, {_pairs(FLOWERS.features)} FROM scoped) GROUP BY scope, col_a, col_b
"""

RANK_CORRELATIONS = f"""
WITH ranks AS (
    SELECT species, {select_list("rank() OVER (PARTITION BY species ORDER BY {0})"
                          " + (count(*) OVER (PARTITION BY species, {0}) - 1) / 2 AS {0}")}
    FROM {FINITE_ROWS})
SELECT species, col_a, col_b, count(*) AS record_count, {_PEARSON} AS rank_corr
FROM (SELECT species, {_pairs(FLOWERS.measures)} FROM ranks) GROUP BY species, col_a, col_b
"""

POSITION_CORRELATIONS = f"""
WITH elements AS (
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT, unnest(embedding)::DOUBLE
    FROM embeddings)
SELECT position_a, position_b, count(*) AS pair_count, {_PEARSON} AS corr
FROM elements AS low(vec_id, position_a, a) JOIN elements AS high(vec_id, position_b, b)
    USING (vec_id)
WHERE position_a < position_b AND isfinite(a) AND isfinite(b) GROUP BY position_a, position_b
"""

EXPLAINED_VARIANCE = f"""
WITH features AS (SELECT *, {AREAS}, {RATIOS} FROM {FINITE_ROWS}),
shifted AS (
    SELECT column_name AS feature, species, value - min(value) OVER (PARTITION BY column_name) AS x
    FROM {unpivot("features", FLOWERS.features)} WHERE isfinite(value)),
centred AS (
    SELECT feature, x, avg(x) OVER (PARTITION BY feature) AS overall,
        avg(x) OVER (PARTITION BY feature, species) AS own
    FROM shifted)
SELECT feature, count(x) AS value_count, sum((own - overall) ^ 2) AS between_ss,
    sum((x - own) ^ 2) AS within_ss,
    between_ss / nullif(between_ss + within_ss, 0) AS explained_share
FROM {FEATURE_NAMES} LEFT JOIN centred USING (feature) GROUP BY feature
"""

OUTLIER_VALUES = f"""
SELECT {MEASURES}, species, column_name,
    (value - avg(value) OVER peers) / nullif({stddev("value", "OVER peers")}, 0) AS z_score
FROM {_VALUES} WINDOW peers AS (PARTITION BY species, column_name) QUALIFY abs(z_score) > 3
"""

CLIPPED_MOMENTS = f"""
WITH RECURSIVE kept AS (
    SELECT species, column_name, value, 0 AS pass FROM {_VALUES}
    UNION ALL
    SELECT species, column_name, value, pass + 1 FROM kept WHERE pass < 20
    WINDOW peers AS (PARTITION BY species, column_name)
    QUALIFY coalesce(abs(value - avg(value) OVER peers)
        <= 3 * nullif({stddev("value", "OVER peers")}, 0), true)),
passes AS (
    SELECT species, column_name, pass, count(*) AS n, avg(value) AS mean,
        {stddev("value")} AS stddev
    FROM kept GROUP BY species, column_name, pass)
SELECT species, column_name, (count(DISTINCT n) - 1)::INT AS rounds, min(n) AS kept_count,
    max(n) - min(n) AS removed_count, max(mean) FILTER (pass = 20) AS mean,
    max(stddev) FILTER (pass = 20) AS stddev
FROM passes GROUP BY species, column_name
"""

QUARTILES = f"""
SELECT species, column_name, count(*) AS record_count, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {_VALUES} GROUP BY species, column_name
"""

HISTOGRAM_BINS = f"""
WITH bins AS (
    SELECT species, column_name, floor(value * 4) / 4 + 0.0 AS bin_start, count(*) AS record_count
    FROM {_VALUES} GROUP BY ALL)
SELECT *, sum(record_count) OVER (PARTITION BY species, column_name ORDER BY bin_start)
    / sum(record_count) OVER (PARTITION BY species, column_name) AS cumulative_share
FROM bins
"""

MONTHLY_DRIFT = f"""
WITH readings AS (
    SELECT date_trunc('month', timezone('UTC', measured_at))::DATE AS taken, species, column_name,
        value
    FROM {unpivot(FINITE_READINGS)} WHERE measured_at IS NOT NULL),
curves AS (
    SELECT *, cume_dist() OVER ascending AS baseline_share,
        count(*) FILTER (taken = month) OVER ascending
            / count(*) FILTER (taken = month) OVER whole AS month_share
    FROM (SELECT DISTINCT taken AS month, species FROM readings) JOIN readings USING (species)
    WINDOW whole AS (PARTITION BY month, species, column_name),
        ascending AS (PARTITION BY month, species, column_name ORDER BY value))
SELECT month, species, column_name, count(*) FILTER (taken = month) AS reading_count,
    avg(value) FILTER (taken = month) AS month_mean, avg(value) AS baseline_mean,
    {stddev("value")} AS baseline_stddev, max(abs(month_share - baseline_share)) AS ks_distance
FROM curves GROUP BY month, species, column_name
"""

LARGEST_PER_SITE = f"""
SELECT site_id, species, (row_number() OVER (PARTITION BY site_id, species
        ORDER BY total_area_cm2 DESC, measurement_id))::INT AS place,
    measurement_id, total_area_cm2
FROM (SELECT *, {TOTAL_AREA} FROM {FINITE_READINGS} WHERE site_id IS NOT NULL)
QUALIFY place <= 10
"""

AREAS_BY_REGION = f"""
WITH located AS (
    SELECT coalesce(region_name, 'unknown') AS region_name, species, site_id, {AREAS}
    FROM {FINITE_READINGS} LEFT JOIN field_sites USING (site_id))
SELECT CASE WHEN region_name IS NULL THEN IF(species IS NULL, 'total', 'species')
        ELSE IF(species IS NULL, 'region', 'region_species') END AS level,
    region_name, species, count(*) AS reading_count, count(DISTINCT site_id) AS site_count,
    {select_list(lambda a: f"avg({a}) AS avg_{a}, {stddev(a)} AS std_{a}", FLOWERS.products)}
FROM located GROUP BY CUBE (region_name, species) HAVING count(*) > 0
"""
