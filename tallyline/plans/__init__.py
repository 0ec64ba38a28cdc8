"""Named queries and batch jobs.

Every query is a function ``(spark, folder) -> DataFrame`` reading the input
tables in ``folder``. Where a query's result can be stated in SQL, the module
holds that SQL as a constant next to the function; it runs on DuckDB over the
same tables and serves as an independent check in the tests.
"""
