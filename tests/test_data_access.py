"""Which tables the jobs' notebooks name, against a search by hand."""

import json
import re

import pytest

from datacollab.entrypoints import control
from datacollab.operators import data_access
from helpers import data_dir, load, norm, rows
import sequential_model as M


def names_in(text, owners):
    return {(m[1], o) for o in owners for m in re.finditer(rf"(?<![\w.])(?=({re.escape(o)}\.\w+))", text or "")}


def test_named_tables(spark):
    owners = ["ann", "bob", "a-b", "b", "é.x", "x"]
    # Texts made up for the test.
    texts = ["read ann.sales, bob.sales2; ann.sales", "# a-b.t_1", "joann.t .ann.t ann. t ann", "é.x.y x.ä٣-", "ann.a.b", "ANN.t", "", None,
             "ann\n.t", "(ann.t)" * 2000 + "bob.last"]
    people = spark.createDataFrame([(o,) for o in [*owners, owners[0]]], "participant_name string")
    rows_in = spark.createDataFrame(list(enumerate(texts)), "version_event_id long, text string")
    got = data_access.named_tables(rows_in, people)
    assert rows(got) == sorted(((i, *n) for i, t in enumerate(texts) for n in names_in(t, owners)), key=repr)
    assert data_access.named_tables(rows_in, people.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_one_job_at_a_time(spark, folder):
    root = data_dir(folder)
    log, people = load(root, "linked_log"), load(root, "participants")
    model = M.replay(log.to_dict("records"), people.to_dict("records"))
    by_id = {e["event_id"]: e for e in model["events"]}
    place = {i: (e["timestamp"], i) for i, e in by_id.items()}
    admitted = sorted((i for i, e in by_id.items() if e["event_type"] == "JOB" and model["outcomes"][i][0] == "OK"), key=place.get)
    runs = {}
    for r in load(root, "run_observations").to_dict("records"):
        runs.setdefault(r["job_id"], set()).add(r["run_id"])
    expected = {}
    for i, job in zip(admitted, model["jobs"], strict=True):
        version = max((v["event_id"] for v in model["versions"] if v["code_id"] == job["code_id"]
                       and place[v["event_id"]] < place[i]), key=place.get)
        text = json.loads(by_id[version]["payload"]).get("notebook_contents")
        for name, owner in names_in(text, set(people["participant_name"])):
            jobs, seen, times = expected.setdefault((name, job["participant_name"], owner), (set(), set(), []))
            jobs.add(job["job_id"])
            seen.update(runs.get(job["job_id"], ()))
            times.append(by_id[i]["timestamp"])
    assert rows(control.data_access_audit(spark, root)) == sorted(
        ((*k, len(jobs), len(seen), norm(max(times))) for k, (jobs, seen, times) in expected.items()), key=repr)
    assert expected or folder == "odd"
