"""The whole way of a request: checked, logged, replayed and answered.

Whether a request succeeds depends on those before it, logged or new.  New
events therefore get ids that follow the log's, in the order of their requests,
and the whole log is replayed once with them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datacollab.operators import intake
from datacollab.plans.numbering import number_rows

REFUSED = "REFUSED"
EVENT = ("event_id", *intake.EVENT_COLUMNS)


def check_requests(requests: DataFrame, catalog: DataFrame, sources: DataFrame, code: DataFrame) -> DataFrame:
    """Requests of every kind through their checks.

    Returns ``request_id, position`` (of a decision's code name, else NULL),
    ``kind, error`` and the columns of the event, NULL where there is an error.
    """
    checked = {
        "DATA": intake.check_data_requests(requests, catalog),
        "CODE": intake.check_code_requests(requests, sources),
        "JOB": intake.check_job_requests(requests),
        "DECISION": intake.check_decisions(requests, code),
    }
    position = {"DECISION": F.col("position")}
    return reduce(DataFrame.unionByName, [
        df.select("request_id", position.get(kind, F.lit(None)).cast("int").alias("position"), F.lit(kind).alias("kind"),
                  "error", *intake.EVENT_COLUMNS) for kind, df in checked.items()])


def number_events(checked: DataFrame, log: DataFrame) -> DataFrame:
    """Gives each row without an error an ``event_id`` after those of ``log``, by request and position."""
    last = log.agg(F.coalesce(F.max("event_id"), F.lit(0))).first()[0]
    valid = number_rows(checked.where(F.col("error").isNull()), ["request_id", "position"], "event_id")
    refused = checked.where(F.col("error").isNotNull()).withColumn("event_id", F.lit(None).cast("long"))
    return valid.withColumn("event_id", F.col("event_id") + F.lit(last)).unionByName(refused)


def answer_requests(numbered: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What became of each request: its event's outcome, or the error that kept it out of the log."""
    found = outcomes.select("event_id", "status", F.col("error").alias("_error"))
    return numbered.join(found, "event_id", "left").select(
        "request_id", "position", "kind", F.coalesce("status", F.lit(REFUSED)).alias("status"),
        F.coalesce("_error", "error").alias("error"))
