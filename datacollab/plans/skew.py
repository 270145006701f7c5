"""Equi-joins that stay balanced when a few keys hold many rows.

A key that holds a large share of one side (a placeholder id, a default
value) would send all its rows, and all its output rows, to one task.  The
join below finds such keys with a counting aggregation (partial counts on the
map side, so the count itself is balanced), then:

* ordinary keys join as usual (the planner picks broadcast or sort-merge);
* for each heavy key, the side with more rows of that key is salted: each of
  its rows gets one of ``S`` salts, and the other side's rows of that key are
  copied once per salt, so the key's output spreads over ``S`` tasks.  ``S``
  grows with the key's rows.

The list of heavy keys is bounded: at most ``rows / hot_key_rows`` keys can
exceed the threshold, and its size is checked before it is broadcast.  The
threshold is ``spark.datacollab.join.hotKeyRows`` (default 100,000 rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datacollab.plans.broadcast import bounded_broadcast
from datacollab.session import materialize

DEFAULT_HOT_KEY_ROWS = 100_000
MOST_SALTS = 1024


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def salted_equi_join(left: DataFrame, right: DataFrame, key: str,
                     hot_key_rows: int | None = None, salts: int | None = None) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key`` (NULL never matches),
    salting keys with more than ``hot_key_rows`` rows on either side, by
    default with as many salts as their rows need."""
    threshold = hot_key_rows or int(
        left.sparkSession.conf.get("spark.datacollab.join.hotKeyRows", str(DEFAULT_HOT_KEY_ROWS)))
    # Only keys above the threshold on some side are joined: at most
    # rows / threshold of them per side.  A key heavy on one side only has at
    # most ``threshold`` rows on the other, so that side is the lighter one.
    heavy_l = key_counts(left.select(key), key, "_nl").where(F.col("_nl") > threshold)
    heavy_r = key_counts(right.select(key), key, "_nr").where(F.col("_nr") > threshold)
    nl, nr = F.coalesce("_nl", F.lit(0)), F.coalesce("_nr", F.lit(0))
    needed = F.lit(salts) if salts else F.least(F.lit(MOST_SALTS), F.ceil(F.greatest(nl, nr) / F.lit(threshold)) + 1)
    # Written, because the count below and both sides of the join use it.
    hot = materialize(heavy_l.join(heavy_r, key, "full").select(key, (nl >= nr).alias("_salt_left"), needed.cast("int").alias("_salts")), "hot-keys")
    if hot.isEmpty():
        return left.join(right, key, "inner")
    hot = bounded_broadcast(hot)

    l = left.join(hot, key, "left")
    r = right.join(hot, key, "left")
    cold = l.where(F.col("_salt_left").isNull()).drop("_salt_left", "_salts").join(
        r.where(F.col("_salt_left").isNull()).drop("_salt_left", "_salts"), key, "inner"
    )

    def salted(df: DataFrame, salt_this_side) -> DataFrame:
        # A salt from the row's values and its place in the input partition is
        # the same when a lost task is recomputed.
        one = F.array(F.pmod(F.xxhash64(F.monotonically_increasing_id(), *df.columns), F.col("_salts")).cast("int"))
        every = F.sequence(F.lit(0), F.col("_salts") - 1)
        return df.where(F.col("_salt_left").isNotNull()).withColumn(
            "_salt", F.explode(F.when(salt_this_side, one).otherwise(every))
        ).drop("_salt_left", "_salts")

    hl = salted(l, F.col("_salt_left"))
    hr = salted(r, ~F.col("_salt_left"))
    hot_rows = hl.join(hr, [key, "_salt"], "inner").drop("_salt")
    return cold.unionByName(hot_rows)
