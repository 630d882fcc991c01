"""Named jobs over the log's tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the
Parquet tables stored in ``folder`` and returns its result lazily.  Jobs
whose result can be stated in SQL carry that statement beside them, as a
DuckDB query over the same tables, so tests can check one against the
other.
"""
