"""A plain-Python, one-event-at-a-time model of the request log replay.

It applies the clean room's rules to events in (timestamp, event_id) order,
exactly as the service would, and is used as the brute-force oracle for the
Spark operators on small logs.
"""

from __future__ import annotations

import json
import math

EVENT_TYPES = {"DATA", "CODE", "JOB", "CODE_REQUEST_APPROVED", "CODE_REQUEST_REJECTED"}
DECISIONS = {"CODE_REQUEST_APPROVED", "CODE_REQUEST_REJECTED"}
ACTIONS = {"INSERT", "UPDATE", "DELETE"}


def _no_constants(value):
    raise ValueError(value)


def parse_json(text):
    """(ok, value): strict JSON, duplicate keys allowed (last wins), no NaN."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None


def defect(e, members):
    if e["participant_name"] not in members:
        return "UNKNOWN_PARTICIPANT"
    if e["event_type"] not in EVENT_TYPES:
        return "UNKNOWN_TYPE"
    if e["api_version"] != "1":
        return "BAD_VERSION"
    ok, v = parse_json(e["payload"])
    if e["event_type"] in DECISIONS:
        if not (ok and isinstance(v, str)):
            return "BAD_PAYLOAD"
    elif not (ok and isinstance(v, dict)):
        return "BAD_PAYLOAD"
    if e["event_type"] in ("DATA", "CODE"):
        act = v.get("action")
        if not isinstance(act, str) or act not in ACTIONS:
            return "BAD_ACTION"
    return None


def _s(v):
    """A payload field as the typed history gives it: text, JSON text, or None."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def replay(events, participants, until=None):
    """Replay distinct ``events`` (dicts of the log's columns).

    Returns a dict with per-event outcomes and the final tables.  ``until``
    keeps only events with timestamp <= until.
    """
    members = {p["participant_name"]: p["role"] for p in participants}
    keeper = next(n for n, r in members.items() if r == "keeper")
    seen = {}
    for e in events:
        seen.setdefault(e["event_id"], e)
    evs = sorted(seen.values(), key=lambda e: (e["timestamp"], e["event_id"]))
    if until is not None:
        evs = [e for e in evs if e["timestamp"] <= until]

    outcomes = {}
    datasets = {}   # name -> dict
    code = {}       # name -> item dict
    by_id = {}      # id -> item dict (live only)
    status = {}     # id -> (status, ts, reason)
    jobs = []
    versions = []   # accepted INSERT/UPDATE of code
    history = []    # every request for a code name, with the item it met
    places = {}     # name -> requests so far
    for e in evs:
        eid, et, who = e["event_id"], e["event_type"], e["participant_name"]
        d = defect(e, members)
        if d:
            outcomes[eid] = ("ERROR", "BAD_EVENT")
            continue
        p = json.loads(e["payload"])
        if et == "DATA":
            name, act = _s(p.get("data_metastore_name")), p["action"]
            prefix = name.split(".", 1)[0] if name is not None else None
            live = name in datasets
            if prefix != who:
                err = "NOT_FOUND" if act in ("UPDATE", "DELETE") and not live else "NOT_OWNER"
            elif act == "INSERT":
                err = "NAME_NOT_UNIQUE" if live else None
            else:
                err = None if live else "NOT_FOUND"
            outcomes[eid] = ("OK", None) if err is None else ("ERROR", err)
            if err is None:
                fields = {k: _s(p.get(k)) for k in ("description", "location", "format", "schema")}
                if act == "INSERT":
                    datasets[name] = dict(fields, name=name, participant_name=who,
                                          registered_at=e["timestamp"], updated_at=e["timestamp"])
                elif act == "UPDATE":
                    datasets[name].update(fields, updated_at=e["timestamp"])
                else:
                    del datasets[name]
        elif et == "CODE":
            name, act = _s(p.get("code_name")), p["action"]
            item = code.get(name)
            if act == "INSERT":
                err = "NAME_NOT_UNIQUE" if item else None
            elif item is None:
                err = "NOT_FOUND"
            elif item["participant_name"] != who:
                err = "NOT_OWNER"
            else:
                err = None
            outcomes[eid] = ("OK", None) if err is None else ("ERROR", err)
            if err is None:
                fields = dict(
                    notebook_hash=_s(p.get("notebook_contents_hash")), description=_s(p.get("description")),
                    notebook_language=_s(p.get("notebook_language")),
                    default_parameters=_s(p.get("default_parameters")), submitted_timestamp=e["timestamp"],
                )
                if act == "INSERT":
                    item = dict(fields, id=e["uuid"], name=name, participant_name=who, default_compute="Small")
                    code[name] = item
                    by_id[item["id"]] = item
                elif act == "UPDATE":
                    item.update(fields)
                else:
                    del code[name]
                    del by_id[item["id"]]
                    status.pop(item["id"], None)
                if act in ("INSERT", "UPDATE"):
                    st = "CODE_REQUEST_APPROVED" if item["participant_name"] == keeper else "CODE_REQUEST_PENDING_APPROVAL"
                    status[item["id"]] = (st, e["timestamp"], None)
                    versions.append(dict(event_id=eid, code_id=item["id"], code_name=name, action=act,
                                         notebook_hash=item["notebook_hash"],
                                         participant_name=item["participant_name"], submitted_at=e["timestamp"]))
            if name is not None:
                places[name] = places.get(name, 0) + 1
                history.append((eid, name, places[name], err, item and item["id"], item and item["participant_name"]))
        elif et in DECISIONS:
            if who != keeper:
                outcomes[eid] = ("IGNORED", None)
            elif e["uuid"] is not None and e["uuid"] in by_id:
                outcomes[eid] = ("OK", None)
                status[e["uuid"]] = (et, e["timestamp"], json.loads(e["payload"]))
            else:
                outcomes[eid] = ("ERROR", "NOT_FOUND")
        else:  # JOB
            name = _s(p.get("code_name"))
            item = code.get(name) if name is not None else None
            ok = (
                item is not None
                and status[item["id"]][0] == "CODE_REQUEST_APPROVED"
                and (who == keeper or item["participant_name"] == keeper or who == item["participant_name"])
            )
            outcomes[eid] = ("OK", None) if ok else ("ERROR", "CODE_NOT_APPROVED")
            if ok:
                jobs.append(dict(
                    job_id=e["uuid"], job_name=_s(p.get("job_name")), participant_name=who, code_id=item["id"],
                    notebook_hash=item["notebook_hash"], parameters=_s(p.get("parameters")),
                    compute=_s(p.get("compute")), schedule=_s(p.get("schedule")),
                    submitted_timestamp=e["timestamp"],
                ))
    approvals = [
        dict(code_id=i, approval_status=s[0], approval_timestamp=s[1],
             participant_name=by_id[i]["participant_name"], reason=s[2])
        for i, s in status.items()
    ]
    return dict(outcomes=outcomes, datasets=list(datasets.values()), code=list(code.values()),
                approvals=approvals, jobs=jobs, versions=versions, history=history, keeper=keeper, events=evs)


def is_finite_json(text):
    ok, v = parse_json(text)
    if not ok:
        return False
    return not (isinstance(v, float) and (math.isnan(v) or math.isinf(v)))
