"""Notebook scanning, the SQL match view, id lookup, defaults and onboarding."""

import datetime as dt
import os

from datacollab.operators import matching
from datacollab.sources import catalog, notebooks
from helpers import rows


def test_scan_code_sources(spark, tmp_folder):
    os.makedirs(f"{tmp_folder}/nb/sub")
    with open(f"{tmp_folder}/nb/a.py", "w") as f:
        f.write("print('x')\n# second line\n")
    with open(f"{tmp_folder}/nb/sub/q.sql", "w") as f:
        f.write("SELECT 1")
    got = {os.path.basename(r["path"]): (r["object_type"], r["language"], r["content"])
           for r in notebooks.scan_code_sources(spark, f"{tmp_folder}/nb").collect()}
    assert got == {"a.py": ("NOTEBOOK", "PYTHON", "print('x')\n# second line\n"),
                   "q.sql": ("NOTEBOOK", "SQL", "SELECT 1")}


def test_match_view_equals_match(spark):
    a = spark.createDataFrame([("u1", 1), ("u2", 2), (None, 3)], "user string, ranking int")
    b = spark.createDataFrame([("u2", 20), ("u2", 21), (None, 5)], "user string, second_ranking int")
    a.createOrReplaceTempView("view_party_a")
    b.createOrReplaceTempView("view_party_b")
    view = matching.match_view(spark, "matched_view", "view_party_a", "view_party_b")
    assert rows(view) == rows(matching.match_datasets(a, b)) == [("u2", 2, 20), ("u2", 2, 21)]
    assert rows(spark.table("matched_view")) == rows(view)


def test_onboarding_plan(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    parts = spark.createDataFrame([("p1", "keeper", "gs://b1/", t)],
                                  "participant_name string, role string, bucket string, joined_at timestamp")
    plan = {(r["object"], r["name"]): r["location"] for r in catalog.onboarding_plan(parts).collect()}
    assert plan[("database", "p1")] == "gs://b1/input"
    assert plan[("database", "control")] == "gs://b1/control"
    assert plan[("table", "control.events")] == "gs://b1/control/events"
    assert len(plan) == 9


def test_catalog_snapshot_feeds_dataset_checks(spark, tmp_folder):
    from pyspark.sql import functions as F

    from datacollab.operators import intake

    spark.sql("CREATE DATABASE IF NOT EXISTS snap_partner LOCATION :loc", args={"loc": f"{tmp_folder}/db"})
    df = spark.createDataFrame([("u", 1)], "user string, ranking int").select(
        "user", F.lit(1.5).cast("decimal(10,2)").alias("amount"),
        F.struct(F.lit(1).alias("a"), F.lit("x").alias("b")).alias("s"))
    df.write.mode("overwrite").parquet(f"{tmp_folder}/scores")
    catalog.attach_table(spark, "snap_partner.scores", f"{tmp_folder}/scores")
    snap = catalog.catalog_snapshot(spark, ["snap_partner"])
    row = snap.first()
    assert (row["table_name"], row["format"]) == ("snap_partner.scores", "parquet")
    assert row["location"].endswith("/scores")
    requests = spark.createDataFrame(
        [(1, "DATA", "snap_partner", "a@example.test", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
          "snap_partner.scores", "d", None, "INSERT", None, None, None, None, None)],
        "request_id bigint, kind string, participant_name string, user string, submitted_at timestamp, "
        "name string, description string, path_to_notebook string, action string, default_parameters string, "
        "code_name string, parameters string, compute string, reason string")
    import json

    out = intake.check_data_requests(requests, snap).first()
    assert out["error"] is None
    assert json.loads(out["payload"])["schema"] == "user:string, amount:decimal(10, 2), s:struct<a:int, b:string>"
