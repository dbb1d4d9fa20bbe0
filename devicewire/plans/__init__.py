"""Named queries: each is a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  A query returns
a DataFrame; streaming queries run their stream to the end of the available
input first and return the table it produced.
"""
