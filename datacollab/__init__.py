"""datacollab: governed multi-party analytics on Spark.

Participants of a data clean room register datasets and code, one keeper
reviews the others' code, approved code runs as jobs that match the parties'
tables, and every request lands in an append-only request log.  This package
derives the control tables (datasets, code, approvals, jobs, event outcomes,
runs) from that log with Spark DataFrames, in batch or as a stream, checks and
records new requests, and runs the match jobs with their output modes.

Every operator takes and returns DataFrames; readers and writers sit at the
edges (``datacollab.sources``), and ``datacollab.entrypoints`` wires the
operators to a folder of Parquet tables.
"""

__all__ = ["session"]
