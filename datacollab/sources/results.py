"""Writing job results and log events to storage.

Results and events are Parquet folders.  Appends check the schema already
there first, because Parquet itself would accept a conflicting one.  They are
written to a hidden folder of their own, whose files then move to the others, so
a run knows exactly its own rows whoever else writes to the same path.
Replacing writes (overwrite, merge) write the new content completely beside
the old one and then swap the folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from datacollab import schemas
from datacollab.session import materialize


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark's readers report it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def count_files(spark: SparkSession, path: str) -> int:
    """Files directly in a folder, 0 if there is none."""
    fs, p = _fs(spark, path)
    return sum(1 for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith((".", "_"))) if fs.exists(p) else 0


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds a written table."""
    if not path_exists(spark, path):
        return False
    fs, p = _fs(spark, path)

    def visible(name: str) -> bool:
        # Spark's rule: hidden unless a "_" name is a partition folder.
        return not name.startswith(".") and (not name.startswith("_") or "=" in name)

    return any(visible(s.getPath().getName()) for s in fs.listStatus(p))


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == [
        (f.name, f.dataType.simpleString()) for f in b.fields
    ]


def append_result(df: DataFrame, output: str, format: str = "parquet") -> DataFrame:
    """Append ``df`` at ``output``, creating it on first use; refuse a schema
    that differs from what is there.  Returns exactly the rows this call added."""
    spark = df.sparkSession
    if has_data(spark, output):
        existing = spark.read.format(format).load(output).schema
        if not _same_columns(existing, df.schema):
            raise ValueError(
                f"schema {df.schema.simpleString()} differs from {existing.simpleString()} at {output}"
            )
    own = f"{output.rstrip('/')}/_adding-{uuid.uuid4().hex}"
    df.write.format(format).save(own)
    fs, folder = _fs(spark, own)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    added = []
    for file in [s.getPath() for s in fs.listStatus(folder) if not s.getPath().getName().startswith(("_", "."))]:
        # Spark names every file after its write, so names never meet.
        target = path(folder.getParent(), file.getName())
        if not fs.rename(file, target):
            raise OSError(f"{file} can't be moved to {target}")
        added.append(target.toString())
    fs.delete(folder, True)
    return spark.read.format(format).schema(df.schema).load(added) if added else spark.createDataFrame([], df.schema)


def _swap_in(spark: SparkSession, new: str, output: str) -> None:
    """Puts the folder ``new`` in the place of ``output``.

    What was there is renamed to ``<output>.previous-<id>`` and kept for its
    owner to remove; it is put back if the new folder can't take its place.
    """
    fs, target = _fs(spark, output)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    previous = path(f"{output.rstrip('/')}.previous-{uuid.uuid4().hex[:12]}")
    replaces = bool(fs.exists(target))
    if replaces and not fs.rename(target, previous):
        raise OSError(f"{output} can't be replaced")
    try:
        moved = fs.rename(path(new), target)
    except Exception:
        moved = False
        raise
    finally:
        if not moved and replaces:
            fs.rename(previous, target)
    if not moved:
        raise OSError(f"the new result can't be moved to {output}")


def overwrite_result(df: DataFrame, output: str, format: str = "parquet", partition_by=(),
                     cluster_by=()) -> DataFrame:
    """Replace what ``output`` held with ``df``.

    ``df`` is written once, to a new folder beside ``output``, which takes its
    place when complete; a failure leaves the previous result where it was.
    With ``partition_by``, rows are range-partitioned on ``cluster_by``
    (default: the partition columns) before the write.
    """
    spark = df.sparkSession
    if partition_by:
        # Contiguous ranges of the folder columns per task: few files per
        # folder, and a heavy folder (with a tie-breaking column in
        # ``cluster_by``) still spreads over several tasks.  Ranges are found
        # from the rows, so these are computed once first.
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = materialize(df, "staged-result").repartitionByRange(n, *(cluster_by or partition_by))
    new = f"{output.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    writer = df.write.format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(new)
    _swap_in(spark, new, output)
    return spark.read.format(format).load(output)


def merge_result(target: DataFrame, updates: DataFrame, key: str, output: str, format: str = "parquet") -> DataFrame:
    """Upsert: every target row whose ``key`` is NULL or matches no update
    row, plus every update row.  A key's earlier rows are replaced as a
    group; NULL keys never match.  Written to ``output`` like
    :func:`overwrite_result`, so running it twice gives the same rows."""
    updates = materialize(updates, "updates")  # used twice below
    keys = updates.where(F.col(key).isNotNull()).select(key).distinct()
    kept = target.join(keys, target[key].eqNullSafe(keys[key]) & keys[key].isNotNull(), "left_anti")
    merged = kept.unionByName(updates.select(*target.columns))
    return overwrite_result(merged, output, format)


def insert_result(spark: SparkSession, view: str, table: str, output: str, format: str = "parquet") -> DataFrame:
    """Create ``table`` at ``output`` with the view's schema if absent (empty),
    then insert the view's rows by column position.  Returns exactly these rows."""
    src = spark.table(view)
    if not has_data(spark, output):
        src.limit(0).write.format(format).mode("ignore").save(output)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) USING {format} LOCATION :loc",
        args={"t": table, "loc": output},
    )
    columns = spark.table(table).schema.fields
    if len(columns) != len(src.columns):
        raise ValueError(f"{view} has {len(src.columns)} columns, {table} has {len(columns)}")
    # Renamed first: the view may have two columns of one name.
    by_place = src.toDF(*[f"_{i}" for i in range(len(columns))])
    added = append_result(by_place.select(*[F.col(f"_{i}").cast(c.dataType).alias(c.name) for i, c in enumerate(columns)]), output, format)
    spark.catalog.refreshTable(table)
    return added


def conform_events(events: DataFrame) -> DataFrame:
    """Events in the log's fixed column order and types; missing context
    columns are filled (no notebook, an empty host name), unknown ones refused.
    Events that have their id already keep it."""
    allowed = set(schemas.CLIENT_LOG_SCHEMA.fieldNames()) | {"participant_name", "event_id"}
    extra = set(events.columns) - allowed
    if extra:
        raise ValueError(f"columns not in the log schema: {sorted(extra)}")
    cols = [F.col("event_id").cast("long")] if "event_id" in events.columns else []
    for f in [*schemas.CLIENT_LOG_SCHEMA.fields, schemas.LOG_SCHEMA["participant_name"]]:
        if f.name in events.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "hostname":
            cols.append(F.lit("").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return events.select(*cols)


def append_events(events: DataFrame, log_path: str) -> DataFrame:
    """Append events to the request log at ``log_path`` (one folder per
    participant's log), creating it if absent; one write per batch."""
    spark = events.sparkSession
    rows = conform_events(events)
    if has_data(spark, log_path):
        # Folder names have no type of their own: a participant may be called 007.
        inside = [c for c in rows.columns if c != "participant_name"]
        if not _same_columns(spark.read.parquet(log_path).select(*inside).schema, rows.select(*inside).schema):
            raise ValueError(f"event schema differs from the log at {log_path}")
    rows.write.mode("append").partitionBy("participant_name").parquet(log_path)
    return rows
