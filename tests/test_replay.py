"""The Spark replay of the request log equals the one-event-at-a-time model."""

import datetime as dt
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from datacollab.operators.registry import Replay
from helpers import data_dir, load, norm, rows
import sequential_model as M

LOG_COLUMNS = ("event_id", "event_type", "uuid", "payload", "timestamp", "user", "notebook",
               "hostname", "api_version", "participant_name")
LOG_DDL = ("event_id bigint, event_type string, uuid string, payload string, timestamp timestamp, user string, "
           "notebook string, hostname string, api_version string, participant_name string")
PART_DDL = "participant_name string, role string, bucket string, joined_at timestamp"


def compare(replay: Replay, events, participants, until=None):
    model = M.replay(events, participants, until=until)
    if until is None:
        out = {r["event_id"]: (r["status"], r["error"]) for r in replay.event_outcomes().collect()}
        assert out == model["outcomes"]
        assert rows(replay.dataset_registry()) == sorted(
            (tuple(norm(d[c]) for c in replay.dataset_registry().columns) for d in model["datasets"]), key=repr)
        code = replay.code_registry()
        assert rows(code) == sorted((tuple(norm(d[c]) for c in code.columns) for d in model["code"]), key=repr)
        jobs = replay.admit_jobs()
        assert rows(jobs) == sorted((tuple(norm(d[c]) for c in jobs.columns) for d in model["jobs"]), key=repr)
        versions = replay.code_versions()
        assert sorted(r["event_id"] for r in versions.collect()) == sorted(v["event_id"] for v in model["versions"])
        assert rows(replay.name_history(), ["event_id", "name", "place", "error", "met_id", "met_owner"]) == sorted(
            model["history"], key=repr)
    states = replay.approval_states(at=until)
    assert rows(states) == sorted((tuple(norm(d[c]) for c in states.columns) for d in model["approvals"]), key=repr)


@pytest.mark.parametrize("folder,split", [("sf0.001", False), ("odd", False), ("odd", True)])
def test_replay_matches_model_on_tables(spark, folder, split, monkeypatch):
    # split=True sends every per-key scan through range blocks, as a key
    # holding a large share of the log would.
    spark.conf.set("spark.datacollab.scan.hotKeyRows", "0" if split else "2000000")
    root = data_dir(folder)
    log, parts = load(root, "log_events"), load(root, "participants")
    replay = Replay(spark.read.parquet(f"{root}/log_events.parquet"), spark.read.parquet(f"{root}/participants.parquet"))
    events, participants = log.to_dict("records"), parts.to_dict("records")
    compare(replay, events, participants)
    at = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    compare(replay, events, participants, until=at)
    spark.conf.unset("spark.datacollab.scan.hotKeyRows")


def test_backlog_counts_equal_daily_replays(spark):
    root = data_dir("sf0.001")
    log, parts = load(root, "log_events"), load(root, "participants")
    replay = Replay(spark.read.parquet(f"{root}/log_events.parquet"), spark.read.parquet(f"{root}/participants.parquet"))
    got = {r["day"]: (r["pending"], r["approved"], r["rejected"]) for r in replay.status_backlog().collect()}
    events, participants = log.to_dict("records"), parts.to_dict("records")
    days = sorted(got)
    assert days[0] == min(e["timestamp"] for e in events).date()
    assert len(days) == (days[-1] - days[0]).days + 1
    for day in days[:: max(1, len(days) // 25)] + [days[-1]]:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        cut = [e for e in events if e["timestamp"] < end]
        m = M.replay(cut, participants)
        counts = [sum(1 for a in m["approvals"] if a["approval_status"] == s)
                  for s in ("CODE_REQUEST_PENDING_APPROVAL", "CODE_REQUEST_APPROVED", "CODE_REQUEST_REJECTED")]
        assert got[day] == tuple(counts), day


PEOPLE = [("keeper", "keeper"), ("partner_a", "collaborator"), ("partner_b", "collaborator")]


def _participants(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(n, r, f"gs://b-{n}", t) for n, r in PEOPLE], PART_DDL), [
        {"participant_name": n, "role": r} for n, r in PEOPLE
    ]


def _event(eid, who, etype, payload, hour, uuid=None):
    return {
        "event_id": eid, "event_type": etype, "uuid": uuid or f"u{eid}", "payload": payload,
        "timestamp": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour),
        "user": f"{who}@example.test", "notebook": "/nb", "hostname": "", "api_version": "1",
        "participant_name": who,
    }


def _code(name, action, h):
    return json.dumps({"code_name": name, "description": "d", "path_to_notebook": "/p", "action": action,
                       "default_parameters": "{}", "notebook_contents": "x", "notebook_contents_hash": h,
                       "notebook_language": "PYTHON"})


def _job(name):
    return json.dumps({"job_name": "j", "code_name": name, "parameters": "{}", "compute": "Small",
                       "schedule": "ad-hoc"})


def test_hand_written_history(spark):
    """A code item's life: refused insert, ignored and in-flight decisions,
    visibility of jobs, update, rejection, deletion and re-insertion."""
    ev = [
        _event(1, "partner_a", "CODE", _code("c", "INSERT", "h1"), 1),
        _event(2, "partner_b", "CODE", _code("c", "INSERT", "h2"), 2),
        _event(3, "partner_a", "CODE_REQUEST_APPROVED", '"ok"', 3, uuid="u1"),
        _event(4, "partner_a", "JOB", _job("c"), 4),
        _event(5, "keeper", "CODE_REQUEST_APPROVED", '"ok"', 5, uuid="u1"),
        _event(6, "keeper", "JOB", _job("c"), 6),
        _event(7, "partner_b", "JOB", _job("c"), 7),
        _event(8, "partner_b", "CODE", _code("c", "DELETE", "h1"), 8),
        _event(9, "partner_a", "CODE", _code("c", "UPDATE", "h3"), 9),
        _event(10, "keeper", "CODE_REQUEST_REJECTED", '"no"', 10, uuid="u1"),
        _event(11, "partner_a", "CODE", _code("c", "DELETE", "h3"), 11),
        _event(12, "partner_a", "CODE", _code("c", "UPDATE", "h4"), 12),
        _event(13, "keeper", "CODE", _code("c", "INSERT", "h5"), 13),
    ]
    pdf, participants = _participants(spark)
    replay = Replay(spark.createDataFrame([tuple(e[c] for c in LOG_COLUMNS) for e in ev], LOG_DDL), pdf)
    out = {r["event_id"]: (r["status"], r["error"]) for r in replay.event_outcomes().collect()}
    assert out == {
        1: ("OK", None), 2: ("ERROR", "NAME_NOT_UNIQUE"), 3: ("IGNORED", None), 4: ("ERROR", "CODE_NOT_APPROVED"),
        5: ("OK", None), 6: ("OK", None), 7: ("ERROR", "CODE_NOT_APPROVED"), 8: ("ERROR", "NOT_OWNER"),
        9: ("OK", None), 10: ("OK", None), 11: ("OK", None), 12: ("ERROR", "NOT_FOUND"), 13: ("OK", None),
    }
    code = replay.code_registry().collect()
    assert [(r["id"], r["notebook_hash"], r["participant_name"]) for r in code] == [("u13", "h5", "keeper")]
    assert [(r["code_id"], r["approval_status"]) for r in replay.approval_states().collect()] == [
        ("u13", "CODE_REQUEST_APPROVED")]
    assert [(r["job_id"], r["notebook_hash"]) for r in replay.admit_jobs().collect()] == [("u6", "h1")]
    turn = {r["version_event_id"]: (r["decision"], r["hours"]) for r in replay.review_turnaround().collect()}
    assert turn == {1: ("APPROVED", 4.0), 9: ("REJECTED", 1.0)}
    compare(replay, ev, participants)


ACTIONS = ["INSERT", "INSERT", "UPDATE", "DELETE"]


@st.composite
def random_logs(draw):
    n = draw(st.integers(min_value=5, max_value=40))
    rnd = random.Random(draw(st.integers(0, 10**6)))
    events = []
    for i in range(n):
        who = rnd.choice([p for p, _ in PEOPLE] + ["stranger"])
        kind = rnd.choice(["CODE", "CODE", "CODE", "DATA", "DEC", "JOB", "JOB", "BAD"])
        hour = rnd.randint(0, 12)       # ties in time are common on purpose
        name = rnd.choice(["c1", "c2", "c3"])
        if kind == "CODE":
            # An item may be inserted again under its old id.
            events.append(_event(i, who, "CODE", _code(name, rnd.choice(ACTIONS), f"h{i}"), hour,
                                 uuid=rnd.choice([None, f"id-{name}", f"id-{name}"])))
        elif kind == "DATA":
            ds = rnd.choice([f"{p}.t" for p, _ in PEOPLE])
            payload = json.dumps({"data_metastore_name": ds, "description": "d", "action": rnd.choice(ACTIONS),
                                  "location": "/l", "format": "parquet", "schema": f"s{i}"})
            events.append(_event(i, who, "DATA", payload, hour))
        elif kind == "DEC":
            target = rnd.choice([f"u{rnd.randrange(max(i, 1))}", f"id-{name}"])
            etype = rnd.choice(["CODE_REQUEST_APPROVED", "CODE_REQUEST_REJECTED"])
            events.append(_event(i, rnd.choice(["keeper", "keeper", "partner_a"]), etype, '"r"', hour, uuid=target))
        elif kind == "JOB":
            events.append(_event(i, who, "JOB", _job(name), hour))
        else:
            events.append(_event(i, who, "CODE", '{"code_name": "c1", "action": "RENAME"}', hour))
    # copies of some rows, as a re-delivered log gives them
    events += [dict(e) for e in events if rnd.random() < 0.1]
    rnd.shuffle(events)
    return events


@settings(max_examples=6, deadline=None)
@given(random_logs())
def test_replay_matches_model_on_random_logs(spark, events):
    pdf, participants = _participants(spark)
    log = spark.createDataFrame([tuple(e[c] for c in LOG_COLUMNS) for e in events], LOG_DDL)
    compare(Replay(log, pdf, checkpoint=False), events, participants)


def test_replay_limited_to_needed_types_gives_same_tables(spark):
    root = data_dir("odd")
    log = spark.read.parquet(f"{root}/log_events.parquet")
    parts = spark.read.parquet(f"{root}/participants.parquet")
    full = Replay(log, parts)
    approvals = ("CODE", "CODE_REQUEST_APPROVED", "CODE_REQUEST_REJECTED")
    assert rows(Replay(log, parts, event_types=("DATA",)).dataset_registry()) == rows(full.dataset_registry())
    assert rows(Replay(log, parts, event_types=("CODE",)).code_registry()) == rows(full.code_registry())
    limited = Replay(log, parts, event_types=approvals)
    assert rows(limited.approval_states()) == rows(full.approval_states())
    assert rows(limited.status_backlog()) == rows(full.status_backlog())
    jobs = Replay(log, parts, event_types=(*approvals, "JOB"))
    assert rows(jobs.admit_jobs()) == rows(full.admit_jobs())
    with pytest.raises(ValueError):
        limited.event_outcomes()


def test_outcome_summary_and_jobs_without_output(spark):
    import collections

    from datacollab.entrypoints import control

    root = data_dir("odd")
    log, parts = load(root, "log_events"), load(root, "participants")
    model = M.replay(log.to_dict("records"), parts.to_dict("records"))
    by_id = {e["event_id"]: e for e in model["events"]}
    counts = collections.Counter(
        (by_id[i]["participant_name"], by_id[i]["event_type"], st, err) for i, (st, err) in model["outcomes"].items())
    got = {(r["participant_name"], r["event_type"], r["status"], r["error"]): r["events"]
           for r in control.event_outcome_summary(spark, root).collect()}
    assert got == dict(counts)

    def has_output(text):
        ok, v = M.parse_json(text)
        return ok and isinstance(v, dict) and isinstance(v.get("output"), str) and v["output"] != ""

    exp = sorted(j["job_id"] or "" for j in model["jobs"] if not has_output(j["parameters"]))
    got_jobs = sorted(r["job_id"] or "" for r in control.admitted_jobs_without_output(spark, root).collect())
    assert got_jobs == exp
