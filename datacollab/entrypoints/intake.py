"""Jobs that check form requests and append the valid ones to the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.entrypoints.common import output_folder, table, write_table
from datacollab.operators import intake, requests
from datacollab.operators.registry import Replay
from datacollab.session import materialize
from datacollab.sources.results import append_events, overwrite_result


def _record(checked: DataFrame, spark: SparkSession, name: str, log_path: str | None) -> DataFrame:
    """Fix the checked rows, append the valid ones' events to the log (made
    if absent) and return the checked rows."""
    base = output_folder(spark, name)
    done = overwrite_result(checked, f"{base}/checked")
    append_events(done.where(F.col("error").isNull()).select(*intake.EVENT_COLUMNS), log_path or f"{base}/log")
    return done.select(*checked.columns)


def register_datasets(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    checked = intake.check_data_requests(table(spark, root, "form_requests"), table(spark, root, "catalog_tables"))
    return _record(checked, spark, "register-datasets", log_path)


def register_code(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    checked = intake.check_code_requests(table(spark, root, "form_requests"), table(spark, root, "code_sources"))
    return _record(checked, spark, "register-code", log_path)


def submit_jobs(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    checked = intake.check_job_requests(table(spark, root, "form_requests"))
    return _record(checked, spark, "submit-jobs", log_path)


def record_decisions(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    checked = intake.check_decisions(table(spark, root, "form_requests"), table(spark, root, "code_items"))
    return _record(checked, spark, "record-decisions", log_path).drop(*intake.SENDER_COLUMNS)


def process_form_requests(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Takes all submitted forms into the log and tells each sender the outcome.

    New events are appended at ``log_path`` (default: a new work folder), and
    the event status table of the whole log, old and new, is written.
    """
    log = table(spark, root, "linked_log")
    base = output_folder(spark, "process-requests")
    checked = materialize(requests.check_requests(table(spark, root, "form_requests"), table(spark, root, "catalog_tables"),
                                                  table(spark, root, "code_sources"), table(spark, root, "code_items")), "checked")
    numbered = materialize(requests.number_events(checked, log), "numbered")
    events = numbered.where(F.col("event_id").isNotNull()).select(*requests.EVENT)
    append_events(events, log_path or f"{base}/log")
    whole = log.select(*requests.EVENT).unionByName(events)
    outcomes = write_table(Replay(whole, table(spark, root, "participants")).event_outcomes(), f"{base}/event-status")
    return requests.answer_requests(numbered, outcomes)


def request_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return intake.request_error_summary(
        table(spark, root, "form_requests"), table(spark, root, "catalog_tables"),
        table(spark, root, "code_sources"), table(spark, root, "code_items"),
    )
