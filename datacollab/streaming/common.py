"""Shared helpers of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from datacollab import session
from datacollab.session import materialize
from datacollab.sources.results import has_data


def read_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Appended Parquet files under ``source`` as a stream with a fixed schema.

    Sub-folders named ``column=value`` (for instance one per participant's
    log) fill that column from the folder name.
    """
    session.configure(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query, however long it takes, and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replace_keys(fresh: DataFrame, output: str, keys: DataFrame, buckets: list[int]) -> None:
    """Replace the rows of ``keys`` (one column ``_key``) in the table at ``output`` by ``fresh``.

    The table is filed in folders by ``bucket``; ``buckets`` are those of the
    keys, and only they are read and rewritten (dynamic partition overwrite
    commits them together).  Each gets a row that isn't ``_present``, since a
    folder without rows would keep its earlier ones.
    """
    spark = fresh.sparkSession
    rows = fresh.withColumn("_present", F.lit(True))
    if has_data(spark, output):
        current = spark.read.schema(rows.schema).parquet(output).where(F.col("_present") & F.col("bucket").isin(buckets))
        # Written beside the table first, which can't be replaced while it is read.
        rows = materialize(current.join(keys, "_key", "left_anti").unionByName(rows), "replaced")
    marks = spark.createDataFrame([(b, False) for b in buckets], "bucket int, _present boolean")
    rows.unionByName(marks, allowMissingColumns=True).hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket").parquet(output)


def latest_version(spark: SparkSession, output: str, prefix: str = "batch_id=") -> str | None:
    """The newest complete ``batch_id=<n>`` folder under ``output``."""
    from datacollab.sources.results import _fs, path_exists

    if not path_exists(spark, output):
        return None
    fs, p = _fs(spark, output)
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            if not fs.exists(st.getPath().suffix("/_SUCCESS")):
                continue
            n = int(name[len(prefix):])
            if best is None or n > best[0]:
                best = (n, st.getPath().toString())
    return best[1] if best else None
