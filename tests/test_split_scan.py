"""The split scan equals plain window scans, with heavy keys cut into blocks."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from datacollab.plans.split_scan import Scan, split_scan
from helpers import rows


def test_split_scan_equals_windows(spark):
    rnd = random.Random(7)
    data = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None, "c"])
        val = rnd.choice([None, rnd.randint(-50, 50)])
        data.append((key, rnd.randint(0, 400), i, val))
    df = spark.createDataFrame(data, "k string, t int, id int, v int")
    scans = [Scan("last_ex", "last", "v"), Scan("last_in", "last", "v", True), Scan("mx", "max", "v"),
             Scan("sm", "sum", "v", True), Scan("pv", "prev", "v")]
    got = split_scan(df, ["k"], ["t", "id"], scans, blocks=13)
    w = Window.partitionBy("k").orderBy("t", "id")
    ex, inc = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select(
        "*", F.last("v", True).over(ex).alias("last_ex"), F.last("v", True).over(inc).alias("last_in"),
        F.max("v").over(ex).alias("mx"), F.sum("v").over(inc).alias("sm"), F.lag("v").over(w).alias("pv"),
    )
    assert rows(got, exp.columns) == rows(exp)
    nxt = split_scan(df, ["k"], ["t", "id"], [Scan("nx", "last", "v"), Scan("ld", "prev", "v")], reverse=True, blocks=9)
    exp2 = df.select("*", F.first("v", True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("nx"),
                     F.lead("v").over(w).alias("ld"))
    assert rows(nxt, exp2.columns) == rows(exp2)
