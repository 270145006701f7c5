"""Ordered computations per key.

The log is replayed in ``(timestamp, event_id)`` order per name, per code id
or per login.  :func:`scan` adds running values per key (latest non-NULL
value, maximum, sum, previous row): with one window per key when keys are of
ordinary size, and split into range blocks when one key is heavy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

EVENT_ORDER = ("timestamp", "event_id")


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def spec(keys: Sequence, order: Sequence = EVENT_ORDER):
    return Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))


def running(agg: Column, keys: Sequence, order: Sequence = EVENT_ORDER, inclusive: bool = True) -> Column:
    """A running aggregate (``F.max``, ``F.sum`` ...) over earlier rows of the
    key, as one window; for small tables such as one row per day."""
    end = Window.currentRow if inclusive else -1
    return agg.over(spec(keys, order).rowsBetween(Window.unboundedPreceding, end))


def order_struct(ts: str = "timestamp", event_id: str = "event_id") -> Column:
    """A comparable ``(timestamp, event_id)`` pair for max_by/min_by and
    comparisons between events."""
    return F.struct(F.col(ts).alias("ts"), F.col(event_id).alias("id"))


# A key with more rows than this is split into range blocks by
# :func:`scan`; set ``spark.datacollab.scan.hotKeyRows`` to change it (0
# splits every scan).
DEFAULT_HOT_KEY_ROWS = 2_000_000


def hot_key_rows(spark) -> int:
    return int(spark.conf.get("spark.datacollab.scan.hotKeyRows", str(DEFAULT_HOT_KEY_ROWS)))


def has_hot_key(df, keys: Sequence[str], limit: int) -> bool:
    """Whether any key has more than ``limit`` rows (one aggregation with
    map-side partial counts, so the probe itself is balanced)."""
    if limit <= 0:
        return True
    counts = df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias("_rows"))
    return not counts.where(F.col("_rows") > limit).limit(1).isEmpty()


def scan(df, keys: Sequence[str], order: Sequence[str], scans, reverse: bool = False, split: bool | None = None):
    """Adds one column per :class:`~datacollab.plans.split_scan.Scan`, per key in order.

    Keys of ordinary size are scanned with one window per key (one shuffle).
    When a key is heavier than the hot-key bound, the scan is split into range
    blocks so that no task holds a whole key (see ``split_scan``).
    """
    from datacollab.plans.split_scan import split_scan

    if split is None:
        split = has_hot_key(df, keys, hot_key_rows(df.sparkSession))
    if split:
        return split_scan(df, keys, order, scans, reverse=reverse)
    sort = [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*_cols(keys)).orderBy(*sort)
    for s in scans:
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if s.inclusive else -1)
        v = F.col(s.value)
        expr = {
            "last": lambda: F.last(v, ignorenulls=True).over(frame),
            "max": lambda: F.max(v).over(frame),
            "sum": lambda: F.sum(v).over(frame),
            "prev": lambda: F.lag(v).over(w),
        }[s.op]()
        df = df.withColumn(s.out, expr)
    return df
