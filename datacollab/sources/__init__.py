"""Readers and writers: tables, the request log, code sources and results."""
