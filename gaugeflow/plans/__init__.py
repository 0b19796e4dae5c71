"""Runnable jobs over a folder of ingest tables.

Each function takes ``(spark, base)``, where ``base`` is the folder holding the
tables as ``<name>.parquet``, pins the session to UTC and returns the job's
result as a lazy DataFrame.  Parameters a job needs (a processing stamp, a
subscribe time, a table and version) have defaults suitable for the gauge
feed and can be overridden by keyword.
"""
