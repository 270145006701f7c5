"""The list of admitted jobs that never started, kept current from two streams.

The request log says which jobs are admitted, the polls of the job service which
ones have a run.  Either stream may be late by any time: a late request can admit
or refuse a job, and a late poll takes its job off the list.  Both are therefore
kept as tables of their own, and every batch of either stream publishes the list
anew from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from datacollab.operators.runs import never_started
from datacollab.sources.results import has_data
from datacollab.sources.versions import ResultVersions
from datacollab.streaming.common import read_stream
from datacollab.streaming.control_streams import read_control_table, start_refresh
from datacollab.streaming.run_streams import OBSERVATION_SCHEMA, RUN_BUCKETS, upsert


class IdleJobs:
    """The list's tables below one folder, and the streams that keep them current."""

    def __init__(self, spark: SparkSession, folder: str, wait_minutes: int = 60):
        self.spark, self.folder, self.wait = spark, folder.rstrip("/"), wait_minutes
        self.list = ResultVersions(spark, f"{self.folder}/list")

    def publish(self) -> None:
        """Publishes the list as the two tables have it now."""
        seen = f"{self.folder}/seen"
        if has_data(self.spark, seen) and has_data(self.spark, f"{self.folder}/control/jobs"):
            jobs = read_control_table(self.spark, f"{self.folder}/control", "jobs", with_event_id=True)
            now = self.list.current()
            idle = never_started(jobs, self.spark.read.parquet(seen), self.wait)
            self.list.publish(idle, now.run_id + 1 if now else 1)
            self.list.remove_replaced()

    def start_requests(self, source: str, participants: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Follows the request log at ``source``."""
        return start_refresh(self.spark, source, participants, f"{self.folder}/control", f"{self.folder}/requests-checkpoint",
                             available_now=available_now, then=self.publish, tables=("jobs",))

    def start_polls(self, source: str, available_now: bool = True) -> StreamingQuery:
        """Follows the run observations at ``source``; of each job, the latest one is kept."""
        def keep(batch: DataFrame, _: int) -> None:
            upsert(batch, f"{self.folder}/seen", "job_id", F.pmod(F.xxhash64("job_id"), F.lit(RUN_BUCKETS)))
            self.publish()

        polls = read_stream(self.spark, source, OBSERVATION_SCHEMA).groupBy("job_id").agg(F.max("observed_at").alias("observed_at"))
        writer = polls.writeStream.outputMode("update").foreachBatch(keep).option(
            "checkpointLocation", f"{self.folder}/polls-checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")).start()
