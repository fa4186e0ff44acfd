"""Ready-to-run jobs over a lake root.

Every job takes ``(spark, root)`` where ``root`` holds the lake's tables as
``<root>/<name>.parquet`` (the three change logs, ``producer_product_range`` and
``gold_partition``), plus keyword parameters with the documented defaults. Each returns a
DataFrame; jobs that write data write under a new folder of the session's checkpoint root and
return what they read back. Where a job's result can be stated in SQL, the SQL sits beside it as
a module constant and the test suite compares the two on DuckDB.
"""
