"""DuckDB reference queries for the table maintenance jobs."""

from petalworks.plans.layers_sql import BRONZE_ROWS_OF_SHEETS, LAYER_SIZES

FORMATS_AND_SIZES = f"""
WITH converted AS (
    SELECT table_name, row_count FROM ({LAYER_SIZES})
    UNION ALL SELECT 'readings', count(*) FROM iris_measurements),
sound AS (SELECT count(*) AS entries FROM ({BRONZE_ROWS_OF_SHEETS}))
SELECT 'before' AS phase, table_name, 'parquet' AS table_format, row_count FROM converted
UNION ALL SELECT 'after', table_name, 'orc', row_count FROM converted
UNION ALL SELECT 'after', 'bronze_sheets', 'orc', entries FROM sound
UNION ALL SELECT 'after', 'quarantine_sheets', 'orc',
    (SELECT count(*) FROM iris_field_sheets) - entries FROM sound
"""

SIZES_AFTER_EACH_TASK = f"""
WITH early_rows AS (
    FROM iris_measurements WHERE received_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
early AS ({LAYER_SIZES.replace("iris_measurements", "early_rows")}),
late AS (
    SELECT *, CASE table_name WHEN 'bronze_iris' THEN 2 WHEN 'silver_iris' THEN 3 ELSE 4 END AS task
    FROM ({LAYER_SIZES}))
SELECT task_no, table_name, IF(task_no < task, early.row_count, late.row_count) AS row_count,
    late.column_count
FROM early JOIN late USING (table_name), (VALUES (1), (2), (3), (4)) AS tasks(task_no)
"""
