"""Query entry points: each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output accept an `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Queries expressible in SQL have a matching `*_SQL` constant with a DuckDB
reference implementation over views named after the tables; the tests compare the two results.
"""
