"""Named jobs. Each is a function of ``(spark, tables_dir)`` that reads the Parquet
tables in ``tables_dir`` and returns a DataFrame; jobs that save tables write
them under the session's workspace root (see ``activitylake.config``).

Where a job's answer can be stated in plain SQL, the module also holds that
SQL as a top-level constant over views named like the tables; the tests run it
in DuckDB and compare.
"""
