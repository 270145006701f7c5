"""Reports over the request log against brute-force versions."""

import datetime as dt

import pytest

from datacollab.entrypoints import log_reports
from datacollab.operators import log as L
from helpers import data_dir, load, norm, rows

KNOWN = {"DATA", "CODE", "JOB", "CODE_REQUEST_APPROVED", "CODE_REQUEST_REJECTED"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_reports(spark, folder):
    root = data_dir(folder)
    pdf = load(root, "log_events").drop_duplicates("event_id")
    log = spark.read.parquet(f"{root}/log_events.parquet")
    ev = pdf.to_dict("records")

    daily = {}
    for e in ev:
        k = (e["timestamp"].date(), e["event_type"], e["participant_name"])
        daily[k] = daily.get(k, 0) + 1
    assert rows(L.daily_request_counts(log)) == sorted(((*k, v) for k, v in daily.items()), key=repr)

    back = []
    for p in {e["participant_name"] for e in ev}:
        mine = sorted((e for e in ev if e["participant_name"] == p), key=lambda e: e["event_id"])
        prior = None
        for e in mine:
            if prior is not None and (prior - e["timestamp"]) > dt.timedelta(hours=1):
                back.append((e["event_id"], p, e["event_type"], norm(e["timestamp"]), norm(prior),
                             int((prior - e["timestamp"]).total_seconds() // 1)))
            prior = e["timestamp"] if prior is None else max(prior, e["timestamp"])
    assert rows(L.backdated_events(log)) == sorted(back, key=repr)

    sessions = []
    for u in {e["user"] for e in ev if e["user"] is not None}:
        mine = sorted((e for e in ev if e["user"] == u), key=lambda e: (e["timestamp"], e["event_id"]))
        cur = None
        for e in mine:
            if cur is None or e["timestamp"] - cur[2] > dt.timedelta(minutes=30):
                if cur:
                    sessions.append(cur)
                cur = [u, e["timestamp"], e["timestamp"], 0]
            cur[2] = e["timestamp"]
            cur[3] += 1
        sessions.append(cur)
    assert rows(L.request_sessions(log)) == sorted(((s[0], norm(s[1]), norm(s[2]), s[3]) for s in sessions), key=repr)

    act = {}
    for e in ev:
        a = act.setdefault(e["participant_name"], [0, 0, 0, 0, 0, 0, set(), None, None])
        et = e["event_type"]
        a[0] += 1
        idx = {"DATA": 1, "CODE": 2, "JOB": 3, "CODE_REQUEST_APPROVED": 4, "CODE_REQUEST_REJECTED": 4}.get(et, 5)
        a[idx] += 1
        if e["user"] is not None:
            a[6].add(e["user"])
        a[7] = e["timestamp"] if a[7] is None else min(a[7], e["timestamp"])
        a[8] = e["timestamp"] if a[8] is None else max(a[8], e["timestamp"])
    exp = [(p, *a[:6], len(a[6]), norm(a[7]), norm(a[8])) for p, a in act.items()]
    assert rows(L.participant_activity(log)) == sorted(exp, key=repr)


def test_typed_history_and_audits(spark):
    root = data_dir("odd")
    got = {r["event_id"]: r for r in L.parse_code_events(spark.read.parquet(f"{root}/log_events.parquet")).collect()}
    import hashlib
    import json
    pdf = load(root, "log_events").drop_duplicates("event_id")
    exp_ids, bad_hash = set(), set()
    for e in pdf.to_dict("records"):
        if e["event_type"] != "CODE" or e["payload"] is None:
            continue
        try:
            p = json.loads(e["payload"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(p, dict):
            continue
        exp_ids.add(e["event_id"])
        assert got[e["event_id"]]["code_name"] == p.get("code_name")
        c = p.get("notebook_contents")
        actual = hashlib.sha256(c.encode("utf-8")).hexdigest() if isinstance(c, str) else None
        if actual is None or p.get("notebook_contents_hash") is None or actual != p.get("notebook_contents_hash"):
            bad_hash.add(e["event_id"])
    assert set(got) == exp_ids
    audit = log_reports.notebook_hash_audit(spark, root)
    assert {r["event_id"] for r in audit.collect()} == bad_hash


def test_compacted_log_keeps_every_distinct_row(spark):
    from datacollab.functions import time as T

    root = data_dir("odd")
    log = spark.read.parquet(f"{root}/log_events.parquet")
    got = log_reports.compact_event_log(spark, root)
    exp = L.distinct_events(log).withColumn("event_date", T.utc_date("timestamp"))
    assert rows(got) == rows(exp.select(*got.columns))
    assert {r["event_type"] for r in got.collect()} >= {"", None} & {r["event_type"] for r in log.collect()}
