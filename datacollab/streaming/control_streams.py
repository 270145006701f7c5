"""The control tables kept current as requests stream in.

Each micro-batch of new (not yet seen) log rows is parsed once and added to
a stored, narrow copy of the log, filed in folders by the key its replay is
grouped by.  The batch then names the keys it can
change: its dataset names, its code and job code names, and the code names
whose ids its decisions name.  Only those keys' history is replayed (with
the batch replay, so results equal it whatever order or lateness the rows
came in), and their rows replace the earlier rows of each control table.  A
table of every code id ever accepted maps the ids that decisions name to their
code names.

All tables are filed by the same key, so a batch reads and rewrites only the
folders that its keys fall into.  Folders of the stored log that have gathered
many files are rewritten as few, so the number of files stays bounded.  A
retried batch gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from datacollab import schemas
from datacollab.operators.registry import Replay
from datacollab.session import materialize
from datacollab.sources.results import count_files, has_data
from datacollab.streaming.common import replace_keys, run_available
from datacollab.streaming.log_streams import distinct_event_stream, log_stream

CONTROL_TABLE_NAMES = ("data", "code", "approval_status", "jobs", "event_status")
DECISIONS = list(schemas.DECISION_TYPES)

# Folders that each table is filed in by its replay key.
KEY_BUCKETS = 16
# Files that a folder of the stored log may gather before it is rewritten.
MOST_FILES = 32


def _key(kind: str, value) -> Column:
    """The replay key of a dataset (D), a code name (C) or a code id (I); NULL has one of its own."""
    return F.coalesce(F.concat(F.lit(kind + ":"), value), F.lit(kind))


def _replay_key(df: DataFrame) -> Column:
    et = F.col("event_type")
    return (
        F.when(et == "DATA", _key("D", df["data_metastore_name"]))
        .when(et.isin("CODE", "JOB"), _key("C", df["code_name"]))
        .when(et.isin(*DECISIONS), _key("I", df["uuid"]))
        .otherwise(_key("E", df["event_id"].cast("string")))
    )


def _bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


def _buckets_of(keys: DataFrame) -> list[int]:
    """The folders holding ``keys`` (one column ``_key``); at most KEY_BUCKETS values."""
    return [r[0] for r in keys.select(_bucket(F.col("_key")).alias("b")).distinct().collect()]


def _tables(replay: Replay, names: Iterable[str]) -> Iterator[tuple[str, DataFrame]]:
    """The control tables ``names`` of the replayed keys, each row with its ``_key``."""
    def keyed(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumn("_key", _key(kind, F.col("name")))

    def jobs() -> DataFrame:
        return replay.job_outcomes.where(F.col("admitted")).select(
            "event_id", F.col("uuid").alias("job_id"), "job_name", "participant_name", "code_id", "notebook_hash",
            "parameters", "compute", "schedule", F.col("timestamp").alias("submitted_timestamp"), _key("C", F.col("code_name")).alias("_key"),
        )

    make = {
        "data": lambda: keyed(replay.dataset_registry(), "D"), "code": lambda: keyed(replay.code_registry(), "C"),
        "approval_status": lambda: keyed(replay.approval_states(with_name=True), "C"),
        "code_ids": lambda: keyed(replay.segments.select("code_id", "name"), "C"), "jobs": jobs,
        "event_status": lambda: replay.event_outcomes().join(
            replay.typed.select("event_id", _replay_key(replay.typed).alias("_key")), "event_id"),
    }
    for name in names:
        yield name, make[name]()


def _touched_events(spark: SparkSession, new: DataFrame, output: str) -> DataFrame:
    """All stored events of the keys that the events of ``new`` can change."""
    log = spark.read.parquet(f"{output}/typed")

    def stored(kinds: list[str], keys: DataFrame) -> DataFrame:
        keys = materialize(keys.distinct(), "touched-keys")
        return log.where(F.col("_bucket").isin(_buckets_of(keys)) & F.col("event_type").isin(*kinds)).join(keys, "_key", "left_semi")

    et = F.col("event_type")
    named = new.where(et.isin("DATA", "CODE", "JOB")).select("_key")
    decided = new.where(et.isin(*DECISIONS)).select(F.col("uuid").alias("code_id"), "_key")
    if has_data(spark, f"{output}/code_ids"):
        ids = read_control_table(spark, output, "code_ids")
        named = named.unionByName(ids.join(decided, "code_id", "left_semi").select(_key("C", F.col("name")).alias("_key")))
    requests = materialize(stored(["DATA", "CODE", "JOB"], named), "touched-requests")
    ids = requests.where(et == "CODE").select(_key("I", F.col("uuid")).alias("_key"))
    decisions = stored(DECISIONS, ids.unionByName(decided.select("_key")))
    # A batch that was tried before is stored twice.
    return reduce(DataFrame.unionByName, [requests, decisions, new]).dropDuplicates(["event_id"])


def refresh_batch(participants: DataFrame, output: str, batch: DataFrame, tables: tuple[str, ...] = CONTROL_TABLE_NAMES) -> None:
    """Adds a batch of log rows and brings ``tables`` up to date for the keys it touches."""
    spark = batch.sparkSession
    parsed = Replay(batch, participants, checkpoint=False).typed
    parsed = parsed.withColumn("_key", _replay_key(parsed))
    new = materialize(parsed.withColumn("_bucket", _bucket(F.col("_key"))), "new-events")
    if new.isEmpty():
        return
    new.hint("rebalance", "_bucket").write.mode("append").partitionBy("_bucket").parquet(f"{output}/typed")

    events = materialize(_touched_events(spark, new, output), "touched-events")
    typed = events.drop("_key", "_bucket")
    keys = events.select("_key").distinct()
    buckets = _buckets_of(keys)
    # Later batches look up decided ids in ``code_ids``, whatever the tables.
    for name, rows in _tables(Replay(typed, participants, typed=typed), (*tables, "code_ids")):
        replace_keys(rows.withColumn("bucket", _bucket(F.col("_key"))), f"{output}/{name}", keys, buckets)

    full = [b for b in buckets if count_files(spark, f"{output}/typed/_bucket={b}") > MOST_FILES]
    if full:
        whole = materialize(spark.read.parquet(f"{output}/typed").where(F.col("_bucket").isin(full)).dropDuplicates(["event_id"]), "stored-log")
        whole.hint("rebalance", "_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "_bucket").parquet(f"{output}/typed")


def start_refresh(spark: SparkSession, source: str, participants: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  then: Callable[[], None] = lambda: None, tables: tuple[str, ...] = CONTROL_TABLE_NAMES) -> StreamingQuery:
    """Refresh the control tables under ``output`` (``tables`` names those that
    are kept) as new log files arrive; ``then`` is called after each batch."""
    def refresh(batch: DataFrame, _: int) -> None:
        refresh_batch(participants, output, batch, tables)
        then()

    new_events = distinct_event_stream(log_stream(spark, source, max_files_per_trigger))
    writer = new_events.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_control_table(spark: SparkSession, output: str, name: str, with_event_id: bool = False) -> DataFrame:
    """A control table as the last batch left it; ``with_event_id`` tells jobs that share an id apart."""
    if not has_data(spark, f"{output}/{name}"):
        raise FileNotFoundError(f"no {name} table under {output}")
    df = spark.read.parquet(f"{output}/{name}").where("_present").drop("_present", "_key", "bucket")
    hidden = {"jobs": [] if with_event_id else ["event_id"], "approval_status": ["name"]}
    return df.drop(*hidden.get(name, []))


def refresh_available(spark: SparkSession, source: str, participants: DataFrame, output: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_available(start_refresh(spark, source, participants, output, checkpoint,
                                max_files_per_trigger=max_files_per_trigger))
    return read_control_table(spark, output, "event_status")
