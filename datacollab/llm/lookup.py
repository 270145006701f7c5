"""Joins and row numbers that stay even when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key is hot when it holds more than this part of all rows, so there are at
# most this many hot keys whatever the table's size.
HOT_SHARE = 1000


def lookup(left: DataFrame, table: DataFrame, keys: list[str], rows: str) -> DataFrame:
    """Left join of ``left`` to ``table``, which has one row per ``keys``.

    ``rows`` is the column of ``table`` that says how many rows of ``left``
    carry the key.  The few hot keys (at most ``HOT_SHARE``) are broadcast;
    their rows are then spread over all partitions by a salt instead of
    meeting in one task.  ``table`` should be cheap to read: it is used three
    times.
    """
    total = table.agg(F.sum(rows)).first()[0] or 0
    values = [c for c in table.columns if c not in keys]
    hot = table.where(F.col(rows) * HOT_SHARE > F.lit(total)).select(
        *keys, F.struct(*values).alias("_hot"))
    salt = F.when(F.col("_hot").isNull(), F.lit(0)).otherwise(
        1 + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 20)))
    spread = left.join(F.broadcast(hot), keys, "left").withColumn("_salt", salt.cast("int"))
    cold = table.select(*keys, F.struct(*values).alias("_cold"), F.lit(0).alias("_salt"))
    joined = spread.join(cold, [*keys, "_salt"], "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*left.columns, *[found[c].alias(c) for c in values])


def numbered(df: DataFrame, group: list[str], by: str, out: str, rows: int, block: int = 50_000) -> DataFrame:
    """Adds ``out``: row numbers without gaps from 0 within each ``group``.

    Rows are dealt into blocks of about ``block`` by a hash of ``by`` (which
    must be unique), numbered inside their block and shifted by the size of
    the blocks before it, so no task holds a whole group.  ``df`` is read
    twice.  ``rows`` is its number of rows or more.
    """
    blocks = max(1, -(-rows // block))
    df = df.withColumn("_block", F.pmod(F.xxhash64(by), F.lit(blocks)))
    sizes = df.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = F.row_number().over(Window.partitionBy(*group, "_block").orderBy(by)) - 1
    return (df.withColumn("_inside", inside).join(shifts, [*group, "_block"])
            .withColumn(out, (F.col("_shift") + F.col("_inside")).cast("long"))
            .drop("_block", "_inside", "_shift"))
