"""DuckDB reference queries with exact results for validating the approximate jobs."""

from petalworks.datasets import FLOWERS
from petalworks.plans.selections_sql import (
    MEASURES_FINITE,
    FINITE_ROWS,
    MEASURES,
    MEASURES_NOT_NULL,
    READINGS,
    select_list,
    unpivot,
)


def _rank(measure: str) -> str:
    output_col = FLOWERS.percentiles[measure]
    return (
        f"percent_rank() OVER (PARTITION BY species ORDER BY {measure}) AS {output_col}"
    )


EXACT_PERCENT_RANKS = f"""
SELECT {MEASURES}, species, {select_list(_rank)}, count(*) OVER (PARTITION BY species) AS n
FROM {FINITE_ROWS}
"""

SORTED_SITE_VALUES = f"""
SELECT site_id, column_name, list(value ORDER BY value) AS sorted_values
FROM {unpivot(READINGS)} WHERE site_id IS NOT NULL AND isfinite(value) GROUP BY ALL
"""

EXACT_STAGE_COUNTS = f"""
SELECT IF(grouping(_source) = 1, 'total', 'source') AS level, _source, count(*) AS loaded,
    count(DISTINCT row({MEASURES}, species)) AS deduplicated,
    count(DISTINCT row({MEASURES}, species)) FILTER ({MEASURES_NOT_NULL} AND species IS NOT NULL) AS complete
FROM iris_landed GROUP BY ROLLUP (_source)
"""

FREQUENT_READINGS = f"""
SELECT {MEASURES}, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM iris_measurements WHERE {MEASURES_FINITE} GROUP BY {MEASURES}
QUALIFY 1000 * estimated_count >= total_rows
"""
