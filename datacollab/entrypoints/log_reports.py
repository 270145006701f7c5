"""Jobs over the request log alone: typed history and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab import schemas
from datacollab.entrypoints.common import output_folder, table, write_table
from datacollab.operators import log as L
from datacollab.operators import sharing
from datacollab.plans import ordered
from datacollab.plans.split_scan import Scan
from datacollab.sources.results import overwrite_result


def _log(spark, root) -> DataFrame:
    return table(spark, root, "log_events")


def parse_data_events(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_data_events(_log(spark, root))


def parse_code_events(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_code_events(_log(spark, root))


def parse_job_events(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_job_events(_log(spark, root))


def parse_decision_events(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_decision_events(_log(spark, root))


def latest_decisions(spark: SparkSession, root: str) -> DataFrame:
    return L.latest_decisions(_log(spark, root))


def daily_request_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.daily_request_counts(_log(spark, root))


def participant_activity(spark: SparkSession, root: str) -> DataFrame:
    return L.participant_activity(_log(spark, root))


def backdated_events(spark: SparkSession, root: str) -> DataFrame:
    return L.backdated_events(_log(spark, root))


def request_sessions(spark: SparkSession, root: str) -> DataFrame:
    return L.request_sessions(_log(spark, root))


def jobs_per_code(spark: SparkSession, root: str) -> DataFrame:
    """How often each code name is requested in job submissions."""
    jobs = L.parse_job_events(_log(spark, root))
    return jobs.groupBy("code_name").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.countDistinct("participant_name").alias("submitters"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def notebook_hash_audit(spark: SparkSession, root: str) -> DataFrame:
    """Code requests whose recorded hash does not match the notebook text."""
    code = L.parse_code_events(_log(spark, root))
    actual = F.sha2(F.col("notebook_contents"), 256)
    claimed = F.col("notebook_contents_hash")
    bad = claimed.isNull() | actual.isNull() | (claimed != actual)
    return code.where(bad).select("event_id", "code_name", claimed.alias("claimed_hash"), actual.alias("actual_hash"))


def dataset_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dataset requests that change the schema recorded by the previous
    INSERT or UPDATE of the same name (accepted or not)."""
    data = L.parse_data_events(_log(spark, root)).where(F.col("action").isin("INSERT", "UPDATE"))
    w = ordered.scan(data.withColumn("_one", F.lit(1)), ["data_metastore_name"], ["timestamp", "event_id"],
                     [Scan("_n", "sum", "_one", True), Scan("old_schema", "prev", "schema")])
    changed = (F.col("_n") > 1) & ~F.col("old_schema").eqNullSafe(F.col("schema"))
    return w.where(changed).select(
        F.col("data_metastore_name").alias("name"), "event_id", "timestamp", "participant_name",
        "old_schema", F.col("schema").alias("new_schema"),
    )


def job_parameters(spark: SparkSession, root: str) -> DataFrame:
    return sharing.job_parameters(L.parse_job_events(_log(spark, root)))


def shared_output_paths(spark: SparkSession, root: str) -> DataFrame:
    return sharing.shared_output_paths(L.parse_job_events(_log(spark, root)))


def compact_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the log without copies, partitioned by event type and UTC date.

    The type is kept as written in the rows; the folder layout uses it with a
    prefix so that an empty type keeps its own folder.
    """
    compacted = L.compact_event_log(_log(spark, root)).withColumn(
        "type_key", F.concat(F.lit("t_"), F.col("event_type"))
    )
    path = output_folder(spark, "compacted-log")
    overwrite_result(compacted, path, partition_by=("type_key", "event_date"),
                     cluster_by=("type_key", "event_date", "event_id"))
    cols = [*schemas.LOG_SCHEMA.fieldNames(), "event_date"]
    read = spark.read.schema(compacted.schema).parquet(path)
    return read.select(*cols)


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Split the log into a folder of well-formed events and one of rejected
    ones, in a single write; return the rejected ones with their reason."""
    log, participants = _log(spark, root), table(spark, root, "participants")
    checked = L.first_defect(L.distinct_events(log), participants).withColumn("well_formed", F.col("defect").isNull())
    split = write_table(checked, output_folder(spark, "checked-log"), partition_by=("well_formed",))
    return split.where(~F.col("well_formed")).select(
        "event_id", "event_type", "participant_name", F.col("defect").alias("reason"), "payload")
