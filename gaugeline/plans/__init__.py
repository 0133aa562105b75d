"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query reads its tables from a data directory and composes the library's operators with default
parameters. Queries that write data run the actual job in a new workspace and return its output.

Where a query can be expressed in SQL, the adjacent ``NAME_SQL`` constant is a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two results.
"""
