"""DuckDB reference query for cross-validation. The other models are tested with NumPy."""

from petalworks.plans.selections_sql import MEASURES, STATISTICS, TRAINING_ROWS, unpivot

CONFUSION_MATRIX = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY {MEASURES}, target) - 1 AS number,
        (number % 5)::INT AS fold
    FROM {TRAINING_ROWS}),
cells AS {unpivot("numbered")},
models AS (
    SELECT held_out AS fold, species AS candidate, column_name, count(*) AS n, {STATISTICS}
    FROM (SELECT *, unnest(range(5)) AS held_out FROM cells) AS copies
    WHERE copies.fold != held_out GROUP BY held_out, species, column_name),
scores AS (
    SELECT number, candidate,
        ln(max(n)) - sum(ln(stddev) + ((value - mean) / stddev) ^ 2 / 2) AS score
    FROM cells JOIN models USING (fold, column_name)
    WHERE stddev > 0 GROUP BY number, candidate HAVING count(*) = 4),
choices AS (SELECT number, arg_max(candidate, score) AS choice FROM scores GROUP BY number)
SELECT fold, species, coalesce(choice, 'unknown') AS predicted_species, count(*) AS record_count
FROM numbered LEFT JOIN choices USING (number) GROUP BY ALL
"""
