"""Jobs that derive the control tables from the request log, and reports
built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.entrypoints.common import (
    APPROVALS, CODE, DATASETS, DEFAULT_AT, JOBS, output_folder, replay, table, write_table,
)
from datacollab.operators import changes, data_access, reviews, runs, sharing


def dataset_registry(spark: SparkSession, root: str) -> DataFrame:
    """The dataset control table, written and read back."""
    return write_table(replay(spark, root, DATASETS).dataset_registry(), output_folder(spark, "control-data"))


def code_registry(spark: SparkSession, root: str) -> DataFrame:
    """The code control table, written and read back."""
    return write_table(replay(spark, root, CODE).code_registry(), output_folder(spark, "control-code"))


def approval_states(spark: SparkSession, root: str) -> DataFrame:
    """The approval status control table, written and read back."""
    states = replay(spark, root, APPROVALS, log="linked_log").approval_states()
    return write_table(states, output_folder(spark, "control-approval-status"))


def admit_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The jobs control table, written and read back."""
    return write_table(replay(spark, root, JOBS).admit_jobs(), output_folder(spark, "control-jobs"))


def event_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The event status control table, written and read back."""
    return write_table(replay(spark, root).event_outcomes(), output_folder(spark, "control-event-status"))


def approval_status_asof(spark: SparkSession, root: str, at: str = DEFAULT_AT) -> DataFrame:
    return replay(spark, root, APPROVALS).approval_states(at=at)


def pending_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    return replay(spark, root, APPROVALS).status_backlog()


def code_version_history(spark: SparkSession, root: str) -> DataFrame:
    v = replay(spark, root, CODE).code_versions()
    return v.select(
        "event_id", "code_id", F.col("name").alias("code_name"), "action", "version", "notebook_hash",
        F.col("owner").alias("participant_name"), F.col("timestamp").alias("submitted_at"),
    )


def code_registry_by_name_history(spark: SparkSession, root: str) -> DataFrame:
    """All requests for each code name in log order, with the item each one
    met: explains to participants why a request was refused."""
    h = replay(spark, root, CODE).name_history()
    return h.select(
        "event_id", F.col("name").alias("code_name"), F.col("place").cast("int").alias("place"),
        F.col("timestamp").alias("submitted_at"), "action", F.col("participant_name").alias("requester"),
        F.when(F.col("error").isNull(), "OK").otherwise("ERROR").alias("status"), "error",
        F.col("met_id").alias("code_id"), F.col("met_owner").alias("owner"),
    )


def review_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """The keeper's decision on each version of the collaborators' code, and how long it took."""
    return replay(spark, root, APPROVALS, log="linked_log").review_turnaround()


def review_turnaround_quantiles(spark: SparkSession, root: str, accuracy: int = 100_000) -> DataFrame:
    """Median and 90th percentile of review hours per collaborator."""
    t = replay(spark, root, APPROVALS).review_turnaround(with_owner=True).where(F.col("hours").isNotNull())
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    g = t.groupBy("participant_name").agg(F.count(F.lit(1)).alias("decided"), q.alias("_q"))
    return g.select("participant_name", "decided", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def approval_rate_by_participant(spark: SparkSession, root: str) -> DataFrame:
    return reviews.approval_rate_by_participant(replay(spark, root, APPROVALS).approval_states())


def control_table_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where the service's tables disagree with the log that names their ids."""
    r = replay(spark, root, APPROVALS, log="linked_log")
    return reviews.control_table_drift(
        table(spark, root, "code_items"), table(spark, root, "approval_status"),
        r.code_registry(), r.approval_states(),
    )


def dangling_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Registered datasets whose table is gone from the catalog."""
    reg = replay(spark, root, DATASETS).dataset_registry()
    cat = table(spark, root, "catalog_tables").select(F.col("table_name").alias("name"))
    return reg.join(cat, "name", "left_anti").select("name", "participant_name", "location", "format")


def outdated_dataset_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Registered datasets that moved or changed in the catalog since, for their owners to update."""
    return changes.outdated_registrations(replay(spark, root, DATASETS).dataset_registry(), table(spark, root, "catalog_tables"))


def code_changes_for_review(spark: SparkSession, root: str) -> DataFrame:
    """What each collaborator code version changes since the one the keeper last decided on."""
    r = replay(spark, root, APPROVALS, log="linked_log")
    return changes.notebook_changes(r.versions_to_review(), r.log)


def cross_party_usage(spark: SparkSession, root: str) -> DataFrame:
    r = replay(spark, root, JOBS)
    owners = r.segments.select("code_id", "owner").distinct()
    return sharing.cross_party_usage(r.admit_jobs(), owners)


def job_outcomes(spark: SparkSession, root: str) -> DataFrame:
    jobs = replay(spark, root, JOBS).admit_jobs()
    return runs.job_outcomes(jobs, table(spark, root, "run_observations"))


def data_access_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whose jobs name which parties' tables.  Each data owner's rows are
    written to a folder of their own, which can be shared with that owner."""
    participants = table(spark, root, "participants")
    r = replay(spark, root, JOBS, log="linked_log")
    jobs = r.admitted_versions()
    named = data_access.tables_named_by_versions(r.log, jobs.select("version_event_id"), participants)
    access = data_access.table_access(jobs, named, table(spark, root, "run_observations"))
    return write_table(access, output_folder(spark, "data-access"), partition_by=("data_owner",))


def _write_views(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write each viewer's rows to that viewer's folder and read them back."""
    path = output_folder(spark, name)
    return write_table(df, path, partition_by=("viewer",)).select(*df.columns)


def visible_datasets(spark: SparkSession, root: str) -> DataFrame:
    reg = replay(spark, root, DATASETS).dataset_registry()
    views = sharing.visible_rows(reg, table(spark, root, "participants"))
    return _write_views(views, spark, "views-data")


def visible_jobs(spark: SparkSession, root: str) -> DataFrame:
    jobs = replay(spark, root, JOBS).admit_jobs()
    views = sharing.visible_rows(jobs, table(spark, root, "participants"), jobs=True)
    return _write_views(views, spark, "views-jobs")


def visible_code(spark: SparkSession, root: str) -> DataFrame:
    views = sharing.visible_rows(table(spark, root, "code_items"), table(spark, root, "participants"))
    return _write_views(views, spark, "views-code")


def visible_approvals(spark: SparkSession, root: str) -> DataFrame:
    views = sharing.visible_rows(table(spark, root, "approval_status"), table(spark, root, "participants"))
    return _write_views(views, spark, "views-approval-status")


def event_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests per participant, event type, status and error: how many of
    each party's requests the service accepted, ignored or refused, and why."""
    outcomes = replay(spark, root).event_outcomes()
    return outcomes.groupBy("participant_name", "event_type", "status", "error").agg(
        F.count(F.lit(1)).alias("events")
    )


def admitted_jobs_without_output(spark: SparkSession, root: str) -> DataFrame:
    """Admitted jobs whose parameters name no output path: the code must
    write to ``output``, so these runs will fail or write nowhere."""
    jobs = replay(spark, root, JOBS).admit_jobs()
    out = sharing.output_path(F.col("parameters"))
    return jobs.where(~F.coalesce(out.isNotNull() & (out != ""), F.lit(False))).select(
        "job_id", "job_name", "participant_name", "code_id", "parameters", "submitted_timestamp"
    )
