"""Form requests from the form to their outcome, against the one-at-a-time replay."""

import pytest

from datacollab.entrypoints import intake as jobs
from datacollab.operators import requests
from datacollab.plans.numbering import number_rows
from helpers import data_dir, load, norm
import sequential_model as M


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_equal_a_replay_of_one_event_after_another(spark, folder, tmp_folder):
    root = data_dir(folder)
    got = jobs.process_form_requests(spark, root, log_path=f"{tmp_folder}/log").collect()

    def read(name):
        return spark.read.parquet(f"{root}/{name}.parquet")

    checked = requests.check_requests(*map(read, ("form_requests", "catalog_tables", "code_sources", "code_items"))).collect()
    log = load(root, "linked_log").to_dict("records")
    last = max(e["event_id"] for e in log)
    new = sorted((r for r in checked if r.error is None), key=lambda r: (r.request_id, r.position or 0))
    events = {last + 1 + i: r for i, r in enumerate(new)}
    added = [{**r.asDict(), "event_id": i, "timestamp": r.timestamp.astimezone(log[0]["timestamp"].tzinfo)} for i, r in events.items()]
    outcomes = M.replay(log + added, load(root, "participants").to_dict("records"))["outcomes"]
    expected = [(r.request_id, r.position, r.kind, *outcomes[i]) for i, r in events.items()]
    expected += [(r.request_id, r.position, r.kind, "REFUSED", r.error) for r in checked if r.error is not None]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in got)
    assert {"OK", "ERROR", "REFUSED"} <= {r.status for r in got}

    written = spark.read.parquet(f"{tmp_folder}/log").collect()
    assert sorted(r.event_id for r in written) == sorted(events)
    fresh = [r.uuid for r in written if r.event_type in ("DATA", "CODE", "JOB")]
    assert len(set(fresh)) == len(fresh) and not set(fresh) & {e["uuid"] for e in log}


def test_rows_are_numbered_in_order(spark):
    rows = [(i * 7 % 101, i % 3 or None) for i in range(300)]
    got = number_rows(spark.createDataFrame(rows, "a int, b int").repartition(7), ["a", "b"], "n").orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 301))
    assert [(r.a, r.b or 0) for r in got] == sorted((a, norm(b) or 0) for a, b in rows)
