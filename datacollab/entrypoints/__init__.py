"""Runnable jobs: each function takes a session and the folder holding the
clean room's tables (``<root>/<table>.parquet``) and returns a DataFrame.

Jobs that write (control tables, results, the request log) write under the
session's work folder (``spark.checkpoint.dir``) and return what they wrote.
"""
