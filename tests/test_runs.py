"""Run reports against brute-force versions over the observation rows."""

import datetime as dt

import pytest

from datacollab.operators import runs
from helpers import data_dir, load, norm, rows

TERMINAL = {"SUCCESS", "FAILED", "CANCELED", "TIMEDOUT", "INTERNAL_ERROR"}


def per_run(obs):
    out = {}
    for r in obs.drop_duplicates("observation_id").to_dict("records"):
        out.setdefault(r["run_id"], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: (r["observed_at"], r["observation_id"]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_reports(spark, folder):
    root = data_dir(folder)
    pdf = load(root, "run_observations")
    obs = spark.read.parquet(f"{root}/run_observations.parquet")
    groups = per_run(pdf)
    as_of = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

    exp_poll, exp_active = [], []
    for run_id, seen in groups.items():
        seen = [r for r in seen if r["observed_at"] <= as_of]
        if not seen:
            continue
        last = seen[-1]
        if last["state"] not in TERMINAL or last["observed_at"] >= as_of - dt.timedelta(days=30):
            exp_poll.append(tuple(norm(last[c]) for c in runs.RUN_COLUMNS))
        if last["state"] not in TERMINAL:
            exp_active.append((run_id, last["job_id"], last["state"], norm(seen[0]["observed_at"]),
                               norm(last["observed_at"])))
    assert rows(runs.poll_run_status(obs, "2024-07-01")) == sorted(exp_poll, key=repr)
    assert rows(runs.active_runs(obs, "2024-07-01")) == sorted(exp_active, key=repr)

    exp_dur, transitions = [], {}
    for run_id, seen in groups.items():
        last = seen[-1]
        started = min((r["observed_at"] for r in seen if r["state"] == "RUNNING"), default=None)
        ended = last["observed_at"] if last["state"] in TERMINAL else None
        dur = (ended - started).total_seconds() if started is not None and ended is not None else None
        exp_dur.append((run_id, last["job_id"], last["state"], norm(started), norm(ended), norm(dur)))
        states = [r["state"] for r in seen]
        merged = [s for i, s in enumerate(states) if i == 0 or s != states[i - 1]]
        for f, t in zip(merged, merged[1:]):
            n, rs = transitions.get((f, t), (0, set()))
            transitions[(f, t)] = (n + 1, rs | {run_id})
    got = runs.job_run_durations(obs).drop("first_seen")
    assert rows(got) == sorted(exp_dur, key=repr)
    assert rows(runs.run_state_transitions(obs)) == sorted(
        ((f, t, n, len(rs)) for (f, t), (n, rs) in transitions.items()), key=repr)

    classes = {}
    for run_id, seen in groups.items():
        errs = [r for r in seen if r["error"] is not None]
        if errs:
            cls = errs[-1]["error"].split(":", 1)[0].strip()
            classes.setdefault(cls, set()).add(run_id)
    top = sorted(((c, len(r)) for c, r in classes.items()), key=lambda x: (-x[1], x[0]))[:10]
    got_top = runs.top_run_errors(obs).orderBy("rank").collect()
    assert [(r["error_class"], r["runs"]) for r in got_top] == top


def test_duration_quantiles_within_five_percent(spark):
    import math

    from datacollab.operators import log as L

    root = data_dir("sf0.01")
    obs = spark.read.parquet(f"{root}/run_observations.parquet")
    jobs = L.parse_job_events(spark.read.parquet(f"{root}/log_events.parquet"))
    durations = runs.job_run_durations(obs)
    got = {r["compute"]: r for r in runs.run_duration_quantiles(durations, jobs).collect()}
    first = {r["job_id"]: r["compute"] for r in runs.first_job_request(jobs, ["compute"]).collect()}
    groups = {}
    for r in durations.collect():
        if r["final_state"] == "SUCCESS" and r["duration_seconds"] is not None and r["job_id"] in first:
            groups.setdefault(first[r["job_id"]], []).append(r["duration_seconds"])
    assert set(got) == set(groups)
    for compute, values in groups.items():
        values.sort()
        n = len(values)
        assert got[compute]["runs"] == n
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            exact = values[max(math.ceil(q * n) - 1, 0)]
            assert abs(got[compute][col] - exact) <= 0.05 * abs(exact), (compute, q)
