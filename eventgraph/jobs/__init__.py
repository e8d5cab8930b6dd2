"""Built-in jobs. Each takes a SparkSession and a folder of tables and returns a DataFrame.

Each ``<topic>_sql`` module holds DuckDB reference queries for the jobs in ``<topic>``, written
for readability rather than scale. The tests compare the results of the two.
"""
