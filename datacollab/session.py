"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every operator needs.  Duplicate JSON keys are legal in requests
# (a repeated key keeps its last value), and Spark's variant parser refuses
# them unless told otherwise.
REQUIRED_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings recommended for large runs: adaptive execution re-plans joins and
# aggregations at run time, splits skewed join partitions and coalesces small
# shuffle partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming de-duplication keeps every event id seen as state; RocksDB
    # keeps that state on local disk instead of the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to ``spark``."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    app_name: str = "datacollab",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``checkpoint_dir`` is the shared folder used to cut lineage and to hold
    intermediate tables; on a cluster it must be a shared file system path.
    When neither the argument nor the session names one, a fresh local folder
    is made, which only suits a single-machine session.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_SETTINGS, **REQUIRED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    else:
        work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Only a local-mode session without one gets a new local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder on the cluster"
        )
    path = tempfile.mkdtemp(prefix="datacollab-work-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run's output."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Write ``df`` once as Parquet under the work folder and read it back.

    This cuts the plan's lineage (a lost executor re-reads the files instead
    of recomputing the inputs) and computes ``df`` exactly once; the folder
    is new for every call.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
