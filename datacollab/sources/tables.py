"""Read the clean room's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datacollab import session


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections reach the scan."""
    session.configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_dataset(spark: SparkSession, name: str) -> DataFrame:
    """Read a participant's or a control table registered in the catalog."""
    return spark.read.table(name)
