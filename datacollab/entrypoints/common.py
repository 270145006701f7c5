"""Shared helpers of the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datacollab import session
from datacollab.operators.registry import Replay
from datacollab.sources.tables import read_table

# Defaults of the parameterised reports.
DEFAULT_AS_OF = "2024-07-01 00:00:00"
DEFAULT_AT = "2024-04-01 00:00:00"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


DATASETS = ("DATA",)
CODE = ("CODE",)
APPROVALS = ("CODE", "CODE_REQUEST_APPROVED", "CODE_REQUEST_REJECTED")
JOBS = (*APPROVALS, "JOB")


def replay(spark: SparkSession, root: str, event_types: tuple[str, ...] | None = None, log: str = "log_events") -> Replay:
    """The replay of the table ``log``; ``event_types`` limits it to the requests a
    table needs (``None`` replays every event, as the event outcomes need)."""
    session.configure(spark)
    session.work_dir(spark)
    return Replay(table(spark, root, log), table(spark, root, "participants"), event_types=event_types)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of a job."""
    return session.scratch_path(spark, name)


def write_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write a control table to a new folder and read it back.

    The folder is new for every run, so nothing earlier can be lost by a
    failed write; replacing a table in place goes through
    :func:`datacollab.sources.results.overwrite_result` instead.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
