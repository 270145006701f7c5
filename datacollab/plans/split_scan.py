"""Running computations per key that stay balanced when one key is huge.

A window partitioned by a key sends all of that key's rows through one task.
When a key can hold a large share of the rows (one participant's log, one
popular code item), the scan is split instead:

1. the rows are range-partitioned on ``(key, order)``; range boundaries are
   sampled from the data, so a heavy key is cut into many blocks;
2. each (block, key) slice is scanned locally by a window whose partitions
   are at most one block;
3. each slice is summarised in one row (its last value, maximum, sum ...);
   a window over those summaries, at most one row per block for a key, gives
   the carry each slice needs from the slices before it;
4. the carry is joined back to its slice and combined with the local result.

Every step's work is bounded by a block or by the number of blocks, never by
a key's size.  Supported scans:

* ``last``: latest non-NULL value of the earlier rows (``inclusive`` adds the row);
* ``max`` / ``sum``: running maximum or sum;
* ``prev``: the value of the previous row (like ``lag``).

``reverse=True`` scans from the end, which turns ``last`` into "next
non-NULL value" and ``prev`` into ``lead``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datacollab.session import materialize

BLOCK = "_blk"


@dataclass(frozen=True)
class Scan:
    out: str
    op: str            # last, max, sum, prev
    value: str         # input column
    inclusive: bool = False


def _frame(w, inclusive: bool):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)


def split_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], scans: Sequence[Scan],
               reverse: bool = False, blocks: int | None = None) -> DataFrame:
    """Adds one column per ``Scan``, computed per ``keys`` in ``order``."""
    spark = df.sparkSession
    n = blocks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sort = [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order]
    blocked = df.repartitionByRange(n, *[F.col(k) for k in keys], *sort).withColumn(BLOCK, F.spark_partition_id())
    # Written once, so the local scans and the summaries see the same blocks
    # (range bounds come from sampling, which two separate evaluations could
    # do differently), and a lost executor re-reads rather than re-samples.
    d = materialize(blocked, "scan-blocks")

    # 2. local scans over one block of one key
    wl = Window.partitionBy(BLOCK, *keys).orderBy(*sort)
    local = d.withColumn("_rn", F.row_number().over(wl))
    for s in scans:
        v = F.col(s.value)
        if s.op == "last":
            expr = F.last(v, ignorenulls=True).over(_frame(wl, s.inclusive))
        elif s.op == "max":
            expr = F.max(v).over(_frame(wl, s.inclusive))
        elif s.op == "sum":
            expr = F.sum(v).over(_frame(wl, s.inclusive))
        elif s.op == "prev":
            expr = F.lag(v).over(wl)
        else:
            raise ValueError(f"unknown scan {s.op!r}")
        local = local.withColumn("_l_" + s.out, expr)

    # 3. one summary row per (block, key), and the carry from earlier blocks
    position = F.struct(*[F.col(c) for c in order])
    tail = F.min_by if reverse else F.max_by
    aggs = []
    for s in scans:
        v = F.col(s.value)
        if s.op == "last":
            aggs.append(tail(v, F.when(v.isNotNull(), position)).alias("_b_" + s.out))
        elif s.op == "max":
            aggs.append(F.max(v).alias("_b_" + s.out))
        elif s.op == "sum":
            aggs.append(F.sum(v).alias("_b_" + s.out))
        else:
            aggs.append(tail(v, position).alias("_b_" + s.out))
    summary = d.groupBy(BLOCK, *keys).agg(*aggs)
    wc = Window.partitionBy(*keys).orderBy(BLOCK)
    carry_cols = []
    for s in scans:
        b = F.col("_b_" + s.out)
        if s.op == "last":
            c = F.last(b, ignorenulls=True).over(_frame(wc, False))
        elif s.op == "max":
            c = F.max(b).over(_frame(wc, False))
        elif s.op == "sum":
            c = F.sum(b).over(_frame(wc, False))
        else:
            c = F.lag(b).over(wc)
        carry_cols.append(c.alias("_c_" + s.out))
    renamed = [F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)]
    carry = summary.select(F.col(BLOCK).alias("_cblk"), *renamed, *carry_cols)

    # 4. combine
    cond = [local[BLOCK] == carry["_cblk"]] + [local[k].eqNullSafe(carry[f"_ck{i}"]) for i, k in enumerate(keys)]
    j = local.join(carry, cond, "left")
    for s in scans:
        lv, cv = F.col("_l_" + s.out), F.col("_c_" + s.out)
        if s.op == "last":
            res = F.coalesce(lv, cv)
        elif s.op == "max":
            res = F.greatest(lv, cv)
        elif s.op == "sum":
            res = F.when(lv.isNull() & cv.isNull(), F.lit(None)).otherwise(
                F.coalesce(lv, F.lit(0)) + F.coalesce(cv, F.lit(0)))
        else:
            res = F.when(F.col("_rn") == 1, cv).otherwise(lv)
        j = j.withColumn(s.out, res)
    drop = [BLOCK, "_rn", "_cblk", *[f"_ck{i}" for i in range(len(keys))]]
    drop += [p + s.out for s in scans for p in ("_l_", "_c_")]
    return j.drop(*drop)
