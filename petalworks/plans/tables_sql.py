"""DuckDB reference queries for the table jobs."""

RAW_ROWS = "SELECT * FROM iris_measurements"

LANDED_ROWS = "SELECT * FROM iris_landed"

COLUMN_LISTING = """
WITH sizes AS (
    SELECT 'iris_measurements' AS table_name, count(*) AS row_count FROM iris_measurements
    UNION ALL SELECT 'iris_landed', count(*) FROM iris_landed
    UNION ALL SELECT 'iris_vectors', count(*) FROM iris_vectors)
SELECT table_name, ordinal_position::INT AS position, column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE[]' THEN 'array<double>'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
    (count(*) OVER (PARTITION BY table_name))::INT AS column_count, row_count
FROM information_schema.columns JOIN sizes USING (table_name)
"""
