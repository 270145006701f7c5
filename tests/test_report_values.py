"""Reports over the request log, its replay and the runs, recomputed row by row."""

import collections

import pytest

from datacollab.entrypoints import control, intake, log_reports, service
from helpers import data_dir, load, norm, rows
import sequential_model as M

REASONS = {"APPROVED": "CODE_REQUEST_APPROVED", "REJECTED": "CODE_REQUEST_REJECTED"}


class Tables:
    """A folder's tables as lists of rows, and the replays of both logs."""

    def __init__(self, name):
        self.root = data_dir(name)
        self.participants = self.read("participants")
        self.log, self.linked = (M.replay(self.read(n), self.participants) for n in ("log_events", "linked_log"))

    def read(self, name):
        return load(self.root, name).to_dict("records")

    def requests(self, event_type):
        """Requests of a type with a JSON object, in log order: the event and its fields."""
        found = [(e, M.parse_json(e["payload"])) for e in self.log["events"] if e["event_type"] == event_type]
        return [(e, {k: M._s(x) for k, x in v.items()}) for e, (ok, v) in found if ok and isinstance(v, dict)]

    def output(self, fields):
        ok, v = M.parse_json(fields.get("parameters"))
        return v["output"] if ok and isinstance(v, dict) and isinstance(v.get("output"), str) else None

    def runs(self):
        """Per run: its observations in time order, without copies."""
        by_run = collections.defaultdict(dict)
        for o in self.read("run_observations"):
            by_run[o["run_id"]][o["observation_id"]] = o
        return {r: sorted(o.values(), key=lambda x: (x["observed_at"], x["observation_id"])) for r, o in by_run.items()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(request):
    return Tables(request.param)


def same(df, expected):
    assert rows(df) == sorted((tuple(map(norm, r)) for r in expected), key=repr)


def envelope(e):
    return e["event_id"], e["uuid"], e["timestamp"], e["participant_name"], e["user"]


def test_typed_requests(spark, t):
    fields = ("data_metastore_name", "description", "action", "location", "format", "schema")
    same(log_reports.parse_data_events(spark, t.root), [(*envelope(e), *[p.get(f) for f in fields]) for e, p in t.requests("DATA")])
    decisions = [(e, M.parse_json(e["payload"])[1]) for e in t.log["events"] if e["event_type"] in M.DECISIONS]
    kinds = {v: k for k, v in REASONS.items()}
    same(log_reports.parse_decision_events(spark, t.root),
         [(*envelope(e), kinds[e["event_type"]], v if isinstance(v, str) else None) for e, v in decisions])


def test_bad_events(spark, t):
    members = {p["participant_name"] for p in t.participants}
    found = [(e, M.defect(e, members)) for e in t.log["events"]]
    same(log_reports.quarantine_bad_events(spark, t.root),
         [(e["event_id"], e["event_type"], e["participant_name"], d, e["payload"]) for e, d in found if d])


def test_job_requests(spark, t):
    jobs = t.requests("JOB")
    outputs = [(e, t.output(p)) for e, p in jobs]
    same(log_reports.job_parameters(spark, t.root), [(e["event_id"], e["uuid"], o, bool(o)) for e, o in outputs])
    shared, by_code = collections.defaultdict(list), collections.defaultdict(list)
    for e, o in outputs:
        if o:
            shared[o].append(e["participant_name"])
    same(log_reports.shared_output_paths(spark, t.root),
         [(o, tuple(sorted(set(who))), len(who)) for o, who in shared.items() if len(set(who)) > 1])
    for e, p in jobs:
        by_code[p.get("code_name")].append(e)
    same(log_reports.jobs_per_code(spark, t.root),
         [(c, len(es), len({e["participant_name"] for e in es} - {None}), es[0]["timestamp"], es[-1]["timestamp"]) for c, es in by_code.items()])


def test_dataset_reports(spark, t):
    before, changes = {}, []
    for e, p in t.requests("DATA"):
        if p.get("action") in ("INSERT", "UPDATE"):
            name, schema = p.get("data_metastore_name"), p.get("schema")
            if before.get(name, schema) != schema:
                changes.append((name, e["event_id"], e["timestamp"], e["participant_name"], before[name], schema))
            before[name] = schema
    same(log_reports.dataset_schema_changes(spark, t.root), changes)
    catalog = {c["table_name"]: c for c in t.read("catalog_tables")}
    live = t.log["datasets"]
    same(control.dangling_datasets(spark, t.root),
         [(d["name"], d["participant_name"], d["location"], d["format"]) for d in live if d["name"] not in catalog])
    outdated = []
    for d in live:
        if d["name"] in catalog:
            table = catalog[d["name"]]
            schema = ", ".join(f"{c['name'] or ''}:{', '.join(x.strip() for x in (c['type'] or '').split(','))}" for c in table["columns"])
            for field, now in (("location", table["location"]), ("format", table["format"]), ("schema", schema)):
                was = d[field]
                differs = was is None or (was.lstrip("struc<") != now.lstrip("struc<") if field == "schema" else was != now)
                outdated += [(d["name"], field, d["participant_name"], was, now)] if differs else []
    same(control.outdated_dataset_registrations(spark, t.root), outdated)


def test_approval_reports(spark, t):
    states = t.linked["approvals"]
    same(control.approval_states(spark, t.root), [tuple(s[c] for c in (
        "code_id", "approval_status", "approval_timestamp", "participant_name", "reason")) for s in states])
    counts = collections.defaultdict(collections.Counter)
    for s in t.log["approvals"]:
        counts[s["participant_name"]][s["approval_status"]] += 1
    order = [(REASONS["APPROVED"], REASONS["REJECTED"], "CODE_REQUEST_PENDING_APPROVAL")]
    expected = []
    for who, n in counts.items():
        approved, rejected, pending = (n[s] for s in order[0])
        expected.append((who, approved + rejected + pending, approved, rejected, pending,
                         approved / (approved + rejected) if approved + rejected else None))
    same(control.approval_rate_by_participant(spark, t.root), expected)

    snapshot, replayed = t.read("code_items"), {c["id"]: c for c in t.linked["code"]}
    status = {s["code_id"]: s["approval_status"] for s in states}
    stored = {(s["code_id"], s["approval_status"]) for s in t.read("approval_status")}
    drift = {(c["id"], "ONLY_IN_SNAPSHOT") for c in snapshot if c["id"] not in replayed}
    drift |= {(i, "ONLY_IN_LOG") for i in replayed.keys() - {c["id"] for c in snapshot}}
    both = [c for c in snapshot if c["id"] in replayed]
    drift |= {(c["id"], "HASH_DIFFERS") for c in both if c["notebook_hash"] != replayed[c["id"]]["notebook_hash"]}
    drift |= {(c["id"], "STATUS_DIFFERS") for c in both if (c["id"], status[c["id"]]) not in stored}
    same(control.control_table_drift(spark, t.root), drift)


def reviews(t, model):
    """Each collaborator version with the keeper's first decision before the item's next change."""
    members = {p["participant_name"] for p in t.participants}
    versions = {v["event_id"]: v for v in model["versions"]}
    pending, found = {}, {}
    for e in model["events"]:
        if e["event_type"] in M.DECISIONS:
            if e["participant_name"] == model["keeper"] and not M.defect(e, members):
                v = pending.pop(e["uuid"], None)
                if v:
                    found[v["event_id"]] = e
        elif e["event_type"] == "CODE" and model["outcomes"][e["event_id"]][0] == "OK":
            if e["event_id"] in versions:
                pending[versions[e["event_id"]]["code_id"]] = versions[e["event_id"]]
            else:
                name = M._s(M.parse_json(e["payload"])[1]["code_name"])
                for code_id in [i for i, v in pending.items() if v["code_name"] == name]:
                    del pending[code_id]
    return [(v, found.get(i)) for i, v in versions.items() if v["participant_name"] != model["keeper"]]


def test_review_times(spark, t):
    kinds = {v: k for k, v in REASONS.items()}

    def hours(v, e):
        return (e["timestamp"] - v["submitted_at"]).total_seconds() / 3600

    same(control.review_turnaround(spark, t.root), [
        (v["event_id"], v["code_id"], v["code_name"], v["submitted_at"], *((e["timestamp"], kinds[e["event_type"]], hours(v, e)) if e else (None,) * 3))
        for v, e in reviews(t, t.linked)])
    by_owner = collections.defaultdict(list)
    for v, e in reviews(t, t.log):
        if e:
            by_owner[v["participant_name"]].append(hours(v, e))
    same(control.review_turnaround_quantiles(spark, t.root), [
        (who, len(h), *[sorted(h)[-(-len(h) * q // 10) - 1] for q in (5, 9)]) for who, h in by_owner.items()])


def test_runs(spark, t):
    runs = t.runs()
    final = {r: next((o["state"] for o in reversed(obs)), None) for r, obs in runs.items()}
    latest = {r: (obs[-1]["observed_at"], obs[-1]["observation_id"]) for r, obs in runs.items()}
    of_job = collections.defaultdict(set)
    for r, obs in runs.items():
        for o in obs:
            of_job[o["job_id"]].add(r)
    same(control.job_outcomes(spark, t.root), [
        (j["job_id"], j["code_id"], j["participant_name"], len(of_job[j["job_id"]]),
         final[max(of_job[j["job_id"]], key=latest.get)] if of_job[j["job_id"]] else None) for j in t.log["jobs"]])
    submitter = {}
    for e, _ in sorted(t.requests("JOB"), key=lambda x: x[0]["event_id"]):
        submitter.setdefault(e["uuid"], e["participant_name"])
    days = collections.defaultdict(list)
    for r, obs in runs.items():
        days[obs[0]["observed_at"].date(), submitter.get(obs[0]["job_id"])].append(final[r])
    failed = ("FAILED", "TIMEDOUT", "INTERNAL_ERROR")
    same(service.runs_per_participant_daily(spark, t.root), [
        (*key, len(s), s.count("SUCCESS"), sum(map(s.count, failed)), s.count("CANCELED"),
         len(s) - s.count("SUCCESS") - s.count("CANCELED") - sum(map(s.count, failed))) for key, s in days.items()])


def test_usage_across_parties(spark, t):
    owners = {v["code_id"]: v["participant_name"] for v in t.log["versions"]}
    pairs = collections.defaultdict(list)
    for j in t.log["jobs"]:
        pairs[owners[j["code_id"]], j["participant_name"]].append(j["code_id"])
    same(control.cross_party_usage(spark, t.root), [(*k, len(c), len(set(c))) for k, c in pairs.items()])


def test_refused_requests(spark, t):
    sources = {s["path"]: s for s in t.read("code_sources") if s["object_type"] == "NOTEBOOK"}
    tables, names = {c["table_name"] for c in t.read("catalog_tables")}, {c["name"] for c in t.read("code_items")}
    counts = collections.Counter()
    for r in t.read("form_requests"):
        kind, name = r["kind"], r["name"]
        if kind == "DATA":
            parts = (name or "").split(".")
            good = len(parts) > 1 and parts[0] and all(c.isalnum() or c == "_" for c in parts[0]) and parts[1][:1] and (
                parts[1][0].isalnum() or parts[1][0] == "_")
            counts[kind, "BAD_NAME" if not good else None if name in tables else "TABLE_NOT_FOUND"] += 1
        elif kind == "CODE" and name:
            valid = M.parse_json(r["default_parameters"])[0]
            counts[kind, "NOT_A_NOTEBOOK" if r["path_to_notebook"] not in sources else None if valid else "BAD_JSON"] += 1
        elif kind == "JOB":
            bad = set(name or "") & set("\"'!@#$%^&*()+?=,<>/")
            counts[kind, "EMPTY_NAME" if not name else "FORBIDDEN_CHARACTER" if bad else None if M.parse_json(r["parameters"])[0] else "BAD_JSON"] += 1
        elif kind == "DECISION" and r["action"] != "REVIEWING":
            if r["action"] == "REJECT" and not r["reason"]:
                counts[kind, "REASON_REQUIRED"] += 1
            else:
                counts.update((kind, None if n in names else "NOT_FOUND") for n in (r["code_name"] or "").split(",") if n)
    same(intake.request_error_summary(spark, t.root), [(*k, n) for k, n in counts.items()])


def test_notebook_changes(spark, t):
    model = t.linked
    members = {p["participant_name"] for p in t.participants}
    text = {e["event_id"]: M._s(M.parse_json(e["payload"])[1].get("notebook_contents"))
            for e in model["events"] if e["event_type"] == "CODE" and not M.defect(e, members)}
    versions = {v["event_id"]: v for v in model["versions"]}
    in_force, base, expected, ids = {}, {}, [], {}
    for e in model["events"]:
        i = e["event_id"]
        if i in versions:
            v = versions[i]
            ids[v["code_name"]] = v["code_id"]
            if v["participant_name"] != model["keeper"]:
                old = base.get(v["code_id"])
                lines = [collections.Counter([] if text.get(x) is None else text[x].split("\n")) for x in (i, old)]
                for line in lines[0] | lines[1]:
                    more = lines[0][line] - lines[1][line]
                    if more:
                        expected.append((i, old, v["code_id"], v["code_name"], line, "ADDED" if more > 0 else "REMOVED", abs(more)))
            in_force[v["code_id"]] = i
        elif e["event_type"] == "CODE" and model["outcomes"][i][0] == "OK":
            in_force.pop(ids[M._s(M.parse_json(e["payload"])[1]["code_name"])], None)
        elif e["event_type"] in M.DECISIONS and e["participant_name"] == model["keeper"] and not M.defect(e, members):
            base[e["uuid"]] = in_force.get(e["uuid"])
    got = control.code_changes_for_review(spark, t.root)
    same(got.select("version_event_id", "base_event_id", "code_id", "code_name", "line", "change", "copies"), expected)
