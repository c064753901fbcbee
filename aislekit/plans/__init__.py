"""Jobs: each reads the chain's tables from a root folder and returns a DataFrame.

Every job function takes ``(spark, root)`` where ``root`` holds one Parquet
table per feed (``order_lines.parquet``, ``products.parquet``, ...). Jobs that
also persist a result have a ``write_*`` companion taking an output path.
Where a job's result can be stated in SQL, a DuckDB query over the same
tables sits beside it as a ``*_SQL`` constant and the tests compare the two.
"""
