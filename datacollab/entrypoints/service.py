"""Jobs over the service's own tables: review queue, code lists, defaults,
code distribution and run status."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from datacollab.entrypoints.common import DEFAULT_AS_OF, output_folder, table, write_table
from datacollab.operators import log as L
from datacollab.operators import reviews, runs, sharing
from datacollab.session import materialize
from datacollab.sources.files import write_files


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_queue(
        table(spark, root, "code_items"), table(spark, root, "approval_status"), table(spark, root, "log_events")
    )


def approved_code_names(spark: SparkSession, root: str) -> DataFrame:
    return reviews.approved_code_names(table(spark, root, "code_items"), table(spark, root, "approval_status"))


def show_default_parameters(spark: SparkSession, root: str) -> DataFrame:
    return reviews.default_parameters(table(spark, root, "code_items"))


def stale_pending_code(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return reviews.stale_pending_code(
        table(spark, root, "approval_status"), table(spark, root, "code_items"), as_of, days
    )


def duplicate_notebooks(spark: SparkSession, root: str) -> DataFrame:
    return reviews.duplicate_notebooks(table(spark, root, "code_items"))


def _copy_files(spark: SparkSession, root: str, deliveries: DataFrame, folder: str | None) -> None:
    """Copies the code files into each recipient's folder below ``folder``.

    Files whose text is nowhere to be found are listed in a table that a warning names.
    """
    texts = sharing.code_texts(table(spark, root, "code_sources"), L.parse_code_events(table(spark, root, "log_events")))
    files = materialize(sharing.code_files(deliveries, texts), "code-texts")
    materialize(write_files(files.where("content IS NOT NULL"), folder or output_folder(spark, "code-files")), "copied-files")
    lost = files.where("content IS NULL").select("names")
    if lost.take(1):
        path = output_folder(spark, "code-files-without-text")
        warnings.warn(f"{write_table(lost, path).count()} code files have no text and were not copied; see {path}", stacklevel=3)


def distribute_code(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Decide who receives which code file, copy the files and write the
    manifest, one folder per recipient."""
    d = sharing.distribute_code(table(spark, root, "code_items"), table(spark, root, "participants"))
    _copy_files(spark, root, d, folder)
    manifest = d.select("recipient", "code_id", "owner", "path")
    return write_table(manifest, output_folder(spark, "code-manifest"), partition_by=("recipient",))


def backfill_code_for_new_collaborator(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Copy the keeper's code files that collaborators lack, and list them."""
    missing = sharing.backfill_code(
        table(spark, root, "code_items"), table(spark, root, "participants"), table(spark, root, "code_deliveries")
    )
    _copy_files(spark, root, missing, folder)
    return missing.select("recipient", "code_id", "path")


def _obs(spark, root) -> DataFrame:
    return table(spark, root, "run_observations")


def poll_run_status(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The runs control table at ``as_of``, written and read back."""
    return write_table(runs.poll_run_status(_obs(spark, root), as_of), output_folder(spark, "control-runs"))


def active_runs(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return runs.active_runs(_obs(spark, root), as_of)


def job_run_durations(spark: SparkSession, root: str) -> DataFrame:
    return runs.job_run_durations(_obs(spark, root)).drop("first_seen")


def run_state_transitions(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_state_transitions(_obs(spark, root))


def top_run_errors(spark: SparkSession, root: str) -> DataFrame:
    return runs.top_run_errors(_obs(spark, root))


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    jobs = L.parse_job_events(table(spark, root, "log_events"))
    return runs.run_duration_quantiles(runs.job_run_durations(_obs(spark, root)), jobs)


def runs_per_participant_daily(spark: SparkSession, root: str) -> DataFrame:
    jobs = L.parse_job_events(table(spark, root, "log_events"))
    return runs.runs_per_participant_daily(runs.job_run_durations(_obs(spark, root)), jobs)


