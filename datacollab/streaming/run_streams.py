"""The runs table kept current from a stream of run observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from datacollab.functions import time as T
from datacollab.operators.runs import RUN_COLUMNS, is_terminal
from datacollab.session import materialize
from datacollab.sources.results import has_data
from datacollab.streaming.common import read_stream, run_available

OBSERVATION_SCHEMA = StructType([
    StructField("observation_id", LongType(), True),
    StructField("run_id", LongType(), True),
    StructField("job_id", StringType(), True),
    StructField("state", StringType(), True),
    StructField("observed_at", TimestampType(), True),
    StructField("run_page_url", StringType(), True),
    StructField("error", StringType(), True),
    StructField("error_trace", StringType(), True),
])

# Runs are spread over this many folders of the runs table; an update
# rewrites only the folders of the runs it touches.
RUN_BUCKETS = 64


def latest_observations(stream: DataFrame) -> DataFrame:
    """Per run, the observation with the greatest (observed_at,
    observation_id) seen so far.  Repeats and late rows that are not the
    latest change nothing."""
    cols = [c for c in RUN_COLUMNS if c != "run_id"]
    g = stream.groupBy("run_id").agg(
        F.max_by(F.struct(*cols), F.struct("observed_at", "observation_id")).alias("_l")
    )
    return g.select("run_id", *[F.col("_l." + c).alias(c) for c in cols])


def upsert(batch: DataFrame, output: str, key: str, bucket: Column) -> None:
    """Replace the rows of the keys in ``batch`` in the table at ``output``.

    ``bucket`` deals keys over a fixed number of folders.  Only those that the
    batch touches are read and rewritten (dynamic partition overwrite commits
    them together), so a batch costs the size of its buckets, and a retried
    batch gives the same table.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("bucket", bucket.cast("int"))
    if has_data(spark, output):
        rows = materialize(rows, "upsert-batch")  # a stream's batch is computed anew at each use
        touched = rows.select("bucket").distinct()
        current = spark.read.schema(rows.schema).parquet(output).join(F.broadcast(touched), "bucket", "left_semi")
        kept = current.join(rows.select(key), key, "left_anti")
        rows = kept.unionByName(rows)
    staged = materialize(rows, "upsert")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(output)


def upsert_runs(batch: DataFrame, output: str, buckets: int = RUN_BUCKETS) -> None:
    """Replace the rows of the runs in ``batch`` in the runs table at ``output``."""
    upsert(batch, output, "run_id", F.pmod(F.col("run_id"), F.lit(buckets)))


def start_run_status(spark: SparkSession, source: str, output: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the table of each run's latest observation current."""
    latest = latest_observations(read_stream(spark, source, OBSERVATION_SCHEMA))
    writer = latest.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_runs(batch, output)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def runs_table(spark: SparkSession, output: str, days: int = 30) -> DataFrame:
    """The runs table from the upserted latest observations: runs that are
    active, or seen within ``days`` of the latest observation read."""
    latest = spark.read.parquet(output).drop("bucket")
    # One value: the latest observation time read so far.
    as_of = latest.agg(F.max("observed_at")).first()[0]
    if as_of is None:
        return latest.select(*RUN_COLUMNS)
    since = F.timestamp_micros(F.unix_micros(T.timestamp_literal(as_of)) - F.lit(days * T.MICROS_PER_DAY))
    keep = ~is_terminal(F.col("state")) | (F.col("observed_at") >= since)
    return latest.where(keep).select(*RUN_COLUMNS)


def run_status_available(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    run_available(start_run_status(spark, source, output, checkpoint))
    return runs_table(spark, output)


