"""Checks of form requests and the events they produce."""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from datacollab.operators import intake

REQ_DDL = ("request_id bigint, kind string, participant_name string, user string, submitted_at timestamp, "
           "name string, description string, path_to_notebook string, action string, default_parameters string, "
           "code_name string, parameters string, compute string, reason string")
T = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def req(i, kind, **kw):
    # A made-up form request; names, logins and texts are invented for the test.
    base = dict(request_id=i, kind=kind, participant_name="partner_a", user="analyst@example.test", submitted_at=T,
                name=None, description="d", path_to_notebook=None, action="INSERT", default_parameters=None,
                code_name=None, parameters=None, compute="Small", reason=None)
    base.update(kw)
    return tuple(base[c] for c in (
        "request_id", "kind", "participant_name", "user", "submitted_at", "name", "description",
        "path_to_notebook", "action", "default_parameters", "code_name", "parameters", "compute", "reason"))


def test_dataset_requests(spark):
    names = ["partner_a.scores", "", None, "scores", ".scores", "a-b.c", "a.b", "a.b.c", "é.t", " a.b"]
    requests = spark.createDataFrame([req(i, "DATA", name=n) for i, n in enumerate(names)], REQ_DDL)
    catalog = spark.createDataFrame(
        [("partner_a.scores", "/loc", "parquet", [("user", "string"), ("ranking", "int"), ("amount", "decimal(10,2)"),
                                                 ("s", "struct<a:int,b:string>")])],
        "table_name string, location string, format string, columns array<struct<name:string,type:string>>")
    out = {r["request_id"]: r for r in intake.check_data_requests(requests, catalog).collect()}
    errors = [out[i]["error"] for i in range(len(names))]
    assert errors == [None, "BAD_NAME", "BAD_NAME", "BAD_NAME", "BAD_NAME", "BAD_NAME",
                      "TABLE_NOT_FOUND", "TABLE_NOT_FOUND", "TABLE_NOT_FOUND", "BAD_NAME"]
    ok = out[0]
    payload = json.loads(ok["payload"])
    assert payload == {"data_metastore_name": "partner_a.scores", "description": "d", "action": "INSERT",
                       "location": "/loc", "format": "parquet",
                       "schema": "user:string, ranking:int, amount:decimal(10, 2), s:struct<a:int, b:string>"}
    assert (ok["event_type"], ok["api_version"], ok["timestamp"] is not None) == ("DATA", "1", True)
    assert out[1]["event_type"] is None and out[1]["payload"] is None


def test_code_requests(spark):
    sources = spark.createDataFrame([
        ("/nb/abc", "NOTEBOOK", "PYTHON", "abc"), ("/nb/dir", "DIRECTORY", None, None),
        ("/nb/nolang", "NOTEBOOK", None, "x"),
    ], "path string, object_type string, language string, content string")
    requests = spark.createDataFrame([
        req(1, "CODE", name="c", path_to_notebook="/nb/abc", default_parameters='{"a":1,"a":2}'),
        req(2, "CODE", name="", path_to_notebook="/nb/abc", default_parameters="{}"),
        req(3, "CODE", name="c", path_to_notebook="/nb/dir", default_parameters="{}"),
        req(4, "CODE", name="c", path_to_notebook="/nb/missing", default_parameters="{}"),
        req(5, "CODE", name="c", path_to_notebook="/nb/abc", default_parameters="NaN"),
        req(6, "CODE", name="c", path_to_notebook="/nb/nolang", default_parameters="{}", action="DELETE"),
        req(7, "CODE", name=None, path_to_notebook="/nb/abc", default_parameters="{}"),
    ], REQ_DDL)
    out = {r["request_id"]: r for r in intake.check_code_requests(requests, sources).collect()}
    assert sorted(out) == [1, 3, 4, 5, 6]
    assert [out[i]["error"] for i in (1, 3, 4, 5, 6)] == [None, "NOT_A_NOTEBOOK", "NOT_A_NOTEBOOK", "BAD_JSON", None]
    p = json.loads(out[1]["payload"])
    assert p["notebook_contents_hash"] == hashlib.sha256(b"abc").hexdigest()
    assert p["notebook_contents_hash"] == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert p["default_parameters"] == '{"a":1,"a":2}' and p["notebook_language"] == "PYTHON"
    assert json.loads(out[6]["payload"])["notebook_language"] is None


def test_job_requests(spark):
    cases = [("daily match-1.0", "{}"), ("a;b", "[]"), (" ", "1"), ("", "{}"), (None, "{}"),
             ("bad/name", "{x"), ("ok", "NaN"), ("ok", ""), ("ok", None), ("ok", '{"a":1} x'), ("ok", '"x"')]
    cases += [(f"n{ch}x", "{}") for ch in "\"'!@#$%^&*()+?=,<>/"]
    requests = spark.createDataFrame([req(i, "JOB", name=n, parameters=p) for i, (n, p) in enumerate(cases)], REQ_DDL)
    out = {r["request_id"]: r for r in intake.check_job_requests(requests).collect()}
    errs = [out[i]["error"] for i in range(len(cases))]
    assert errs[:11] == [None, None, None, "EMPTY_NAME", "EMPTY_NAME", "FORBIDDEN_CHARACTER", "BAD_JSON",
                         "BAD_JSON", "BAD_JSON", "BAD_JSON", None]
    assert errs[11:] == ["FORBIDDEN_CHARACTER"] * 19
    assert json.loads(out[0]["payload"])["schedule"] == "ad-hoc"
    assert len({out[i]["uuid"] for i in (0, 1, 2)}) == 3


def test_decisions(spark):
    code = spark.createDataFrame([("id1", "a"), ("id0", "a"), ("id2", "b")], "id string, name string")
    requests = spark.createDataFrame([
        req(1, "DECISION", action="REVIEWING", code_name="a"),
        req(2, "DECISION", action="REJECT", code_name="a", reason=""),
        req(3, "DECISION", action="APPROVE", code_name="a,,b", reason=None),
        req(4, "DECISION", action="REJECT", code_name="a,a", reason="no"),
        req(5, "DECISION", action="APPROVE", code_name="a, b", reason="  "),
        req(6, "DECISION", action="APPROVE", code_name=None, reason="x"),
    ], REQ_DDL)
    out = sorted((r["request_id"], r["position"], r["code_name"], r["code_id"], r["error"], r["event_type"],
                  r["payload"]) for r in intake.check_decisions(requests, code).collect())
    assert out == [
        (2, 0, None, None, "REASON_REQUIRED", None, None),
        (3, 1, "a", "id0", None, "CODE_REQUEST_APPROVED", '""'),
        (3, 3, "b", "id2", None, "CODE_REQUEST_APPROVED", '""'),
        (4, 1, "a", "id0", None, "CODE_REQUEST_REJECTED", '"no"'),
        (4, 2, "a", "id0", None, "CODE_REQUEST_REJECTED", '"no"'),
        (5, 1, "a", "id0", None, "CODE_REQUEST_APPROVED", '"  "'),
        (5, 2, " b", None, "NOT_FOUND", None, None),
    ]


def test_build_events_round_trip(spark):
    from datacollab.operators import log as L
    from datacollab.sources.results import conform_events

    requests = spark.createDataFrame([req(1, "JOB", name="j", code_name="c", parameters='{"output":"/o"}'),
                                      req(2, "JOB", name="k", code_name=None, parameters="{}")], REQ_DDL)
    req_fields = requests.withColumnRenamed("name", "job_name").withColumn("schedule", F.lit("ad-hoc"))
    events = intake.build_events(req_fields, "JOB", ("job_name", "code_name", "parameters", "compute", "schedule"),
                                 uuid=F.concat(F.lit("r"), F.col("request_id").cast("string")),
                                 timestamp=F.col("submitted_at"))
    log = conform_events(events).withColumn("event_id", F.monotonically_increasing_id())
    parsed = sorted(tuple(r[c] for c in ("uuid", "job_name", "code_name", "parameters", "schedule"))
                    for r in L.parse_job_events(log).collect())
    assert parsed == [("r1", "j", "c", '{"output":"/o"}', "ad-hoc"), ("r2", "k", None, "{}", "ad-hoc")]
