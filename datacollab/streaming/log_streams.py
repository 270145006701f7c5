"""Streaming jobs over the participants' request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from datacollab import schemas
from datacollab.streaming.common import latest_version, read_stream, run_available


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The participants' logs under ``source`` as one stream with the log's
    fixed schema; ``participant_name`` comes from each log's folder."""
    return read_stream(spark, source, schemas.LOG_SCHEMA, max_files_per_trigger)


def distinct_event_stream(stream: DataFrame) -> DataFrame:
    """Drops rows whose ``event_id`` was seen before, however late they come.

    No watermark bounds how late a copy may arrive, so the seen ids are kept
    as streaming state (one small entry per event, spread over the shuffle
    partitions; use the RocksDB state store for large logs).
    """
    return stream.dropDuplicates(["event_id"])


def start_ingest(spark: SparkSession, source: str, output: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Consolidate new log rows into ``output`` (Parquet, exactly once)."""
    events = distinct_event_stream(log_stream(spark, source, max_files_per_trigger))
    writer = events.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def ingest_available(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Run :func:`start_ingest` over what is in ``source`` now; return the log."""
    run_available(start_ingest(spark, source, output, checkpoint))
    return spark.read.schema(schemas.LOG_SCHEMA).parquet(output)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct events per UTC hour, event type (as written) and participant."""
    distinct = distinct_event_stream(stream)
    return distinct.groupBy(
        F.window("timestamp", "1 hour").alias("w"), "event_type", "participant_name"
    ).agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "event_type", "participant_name", "events",
    )


def start_hourly_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep hourly counts current; late rows update their own hour.

    No watermark: an hour's count stays open for rows however late.  Each
    trigger writes the whole (small) table of counts to
    ``output/batch_id=<n>``; a retried batch rewrites its own folder.
    """
    counts = hourly_counts(log_stream(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_counts_available(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    run_available(start_hourly_counts(spark, source, output, checkpoint))
    return read_hourly_counts(spark, output)


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    path = latest_version(spark, output)
    if path is None:
        raise FileNotFoundError(f"no counts written under {output}")
    return spark.read.parquet(path)


