"""Consecutive numbers for the rows of a table in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datacollab.session import materialize


def number_rows(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """Adds ``out``: 1, 2, 3 ... over all rows by ``order``, NULL first.

    Rows are dealt into ranges of ``order``, numbered inside their range and
    shifted by the sizes of the ranges before it, so no task sees the whole table.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once: the range bounds are sampled, so a second run could deal differently.
    dealt = materialize(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    shifts = dealt.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn(out, inside).join(F.broadcast(shifts), "_range").withColumn(
        out, (F.col(out) + F.col("_shift")).cast("long")).drop("_range", "_shift")
