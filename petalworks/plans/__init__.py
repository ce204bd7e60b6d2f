"""Runnable jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also take a target `schema`, which defaults to a new schema in the working
directory. Each `<module>_sql` holds independent DuckDB reference queries for the jobs in
`<module>`, and the tests compare their results.
"""
