"""Structured Streaming jobs over the request log and the run observations.

Each job reads appended Parquet files from a source folder, records its
progress in a checkpoint folder and writes with exactly-once file sinks or
idempotent per-batch writes, so a stop and restart at any point neither loses
nor repeats rows.  Triggers are the caller's choice; ``*_available`` helpers
process what is there now and stop.
"""
