"""End-to-end jobs and reports over whole stored tables.

Every public function here that takes ``(spark, data_dir)`` reads the named Parquet
tables under ``data_dir`` and returns the result as a lazy DataFrame.  Module-level
``*_SQL`` constants state the same results in plain SQL over the same tables; the
test suite runs them on DuckDB and compares.
"""
