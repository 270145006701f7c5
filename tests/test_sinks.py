"""Writing results: append, overwrite, merge, insert by position, SQL jobs."""

import json

import pytest

from datacollab.operators import computations, matching
from datacollab.sources import catalog, results
from helpers import rows

A_DDL, B_DDL = "user string, ranking int", "user string, second_ranking int"
OUT_DDL = "user string, ranking int, second_ranking int"


def match_fn(party_a, party_b):
    return matching.match_datasets(party_a, party_b)


def parties(spark):
    a = spark.createDataFrame([("u1", 1), ("u2", 2), ("u2", 3), ("u3", 4), (None, 5)], A_DDL)
    b = spark.createDataFrame([("u2", 20), ("u2", 21), ("u3", None), ("u4", 40), (None, 50), ("U1", 60)], B_DDL)
    return a, b


def test_append_twice_then_overwrite_then_merge(spark, tmp_folder):
    a, b = parties(spark)
    out = f"{tmp_folder}/result"
    params = json.dumps({"output": out})
    fn = match_fn
    first = computations.run_transform(fn, {"party_a": a, "party_b": b}, params)
    assert first.count() == 5
    computations.run_transform(fn, {"party_a": a, "party_b": b}, params)
    assert spark.read.parquet(out).count() == 10
    over = computations.run_transform(fn, {"party_a": a, "party_b": b}, params, mode="overwrite")
    assert over.count() == 5 and spark.read.parquet(out).count() == 5
    updates = spark.createDataFrame([("u3", 9, 9), ("u5", 1, 1)], OUT_DDL)
    merged = rows(results.merge_result(spark.read.parquet(out), updates, "user", out))
    assert sorted(r[0] for r in merged) == ["u2", "u2", "u2", "u2", "u3", "u5"]
    again = results.merge_result(spark.read.parquet(out), updates, "user", out)
    assert rows(again) == merged


def test_merge_keeps_null_keys_and_replaces_groups(spark, tmp_folder):
    target = spark.createDataFrame([(None, 1, 1), ("a", 1, 1), ("a", 2, 2), ("b", 3, 3)], OUT_DDL)
    updates = spark.createDataFrame([("a", 9, 9), (None, 8, 8)], OUT_DDL)
    got = rows(results.merge_result(target, updates, "user", f"{tmp_folder}/m"))
    assert got == sorted([(None, 1, 1), ("b", 3, 3), ("a", 9, 9), (None, 8, 8)], key=repr)


def test_job_needs_output_and_refuses_other_schema(spark, tmp_folder):
    a, b = parties(spark)
    fn = match_fn
    for bad in ("{}", '{"output": 3}', "not json", '{"output": ""}'):
        with pytest.raises(ValueError):
            computations.run_transform(fn, {"party_a": a, "party_b": b}, bad)
    out = f"{tmp_folder}/r"
    computations.run_transform(fn, {"party_a": a, "party_b": b}, json.dumps({"output": out}))
    with pytest.raises(ValueError):
        results.append_result(a, out)


def test_sql_steps_equal_python_job(spark, tmp_folder):
    a, b = parties(spark)
    a.createOrReplaceTempView("left_party")
    b.createOrReplaceTempView("right_party")
    out = f"{tmp_folder}/sql"
    params = json.dumps({"output": out})
    args = {"left_table": "left_party", "right_table": "right_party"}
    got = computations.run_sql_steps(spark, computations.MATCH_STEPS, params, "sql_match_result", args=args)
    assert rows(got) == rows(matching.match_datasets(a, b))
    computations.run_sql_steps(spark, computations.MATCH_STEPS, params, "sql_match_result", args=args)
    assert spark.read.parquet(out).count() == 10


def test_each_job_returns_its_own_rows(spark, tmp_folder):
    """Another job writes to the same output while one is being computed."""
    out = f"{tmp_folder}/shared"
    frames = [spark.createDataFrame([(f"{who}{i}", i) for i in range(n)], A_DDL) for who, n in (("x", 30), ("y", 20), ("z", 10))]
    returned = [results.append_result(frames[0], out)]

    def slow_job(rows_):
        returned.append(results.append_result(frames[1], out))
        return rows_

    returned.append(computations.run_transform(slow_job, {"rows_": frames[2]}, json.dumps({"output": out})))
    assert [rows(r) for r in returned] == [rows(f) for f in frames]
    assert spark.read.parquet(out).count() == 60
    assert results.append_result(frames[0].limit(0), out).count() == 0


def test_schema_upgrade_is_repeatable(spark, tmp_folder):
    df = spark.createDataFrame([(1, "RUNNING")], "run_id bigint, state string")
    df.write.parquet(f"{tmp_folder}/runs")
    catalog.attach_table(spark, "upgrade_runs_test", f"{tmp_folder}/runs")
    t = catalog.evolve_schema(spark, "upgrade_runs_test", {"error": "string", "error_trace": "string"})
    assert t.columns == ["run_id", "state", "error", "error_trace"]
    t2 = catalog.evolve_schema(spark, "upgrade_runs_test", {"error": "string", "error_trace": "string"})
    assert t2.columns == t.columns and [tuple(r) for r in t2.collect()] == [(1, "RUNNING", None, None)]


def test_onboarding_refuses_other_buckets_and_repeats(spark, tmp_folder):
    with pytest.raises(ValueError):
        catalog.onboard(spark, "p", "s3://bucket", root=tmp_folder)
    for _ in range(2):
        catalog.onboard(spark, "onb_p", "gs://b/", root=f"{tmp_folder}/b", control_database="onb_p_control")
    assert spark.table("onb_p_control.events").columns[:3] == ["event_type", "uuid", "payload"]
    assert spark.table("onb_p_control.runs").count() == 0
