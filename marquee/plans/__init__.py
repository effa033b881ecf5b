"""Title-catalog queries and jobs assembled from the generic operators.

Each query is a function of input DataFrames returning a lazy DataFrame, and a
``*_job(spark, root)`` function that reads the catalog tables under ``root``
and applies it. Where a query's result can be stated in SQL, the statement sits
beside the code as a module constant; the tests run it on DuckDB over the same
tables and compare.
"""
