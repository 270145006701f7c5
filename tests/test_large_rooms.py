"""Member lists of any length, and replacing writes that fail."""

import os

import pytest
from datacollab.operators.registry import Replay
from datacollab.sources import results

MEMBERS = 10_050


@pytest.fixture(scope="module")
def members(spark):
    """A made-up room whose keeper comes near the end of a long list."""
    rows = [(f"p{i:05d}", "keeper" if i == MEMBERS - 9 else "collaborator") for i in range(MEMBERS)]
    return spark.createDataFrame(rows, "participant_name string, role string")


def test_replay_finds_a_late_keeper(spark, members):
    log = spark.createDataFrame([], "event_id long, event_type string, uuid string, payload string, timestamp timestamp, "
                                    "user string, api_version string, participant_name string")
    assert Replay(log, members).keeper == f"p{MEMBERS - 9:05d}"


def test_failed_overwrite_keeps_the_old_rows(spark, tmp_folder, monkeypatch):
    out = os.path.join(tmp_folder, "result")
    results.overwrite_result(spark.range(3), out)
    with pytest.raises(Exception):
        results.overwrite_result(spark.range(5).selectExpr("raise_error('made to fail') AS id"), out)
    assert spark.read.parquet(out).count() == 3
    rename = results._fs
    calls = []

    class Refusing:
        """Refuses to move the new folder in, the second rename."""

        def __init__(self, fs):
            self.fs = fs

        def exists(self, path):
            return self.fs.exists(path)

        def rename(self, a, b):
            calls.append(1)
            return len(calls) != 2 and self.fs.rename(a, b)

    monkeypatch.setattr(results, "_fs", lambda s, p: (Refusing(rename(s, p)[0]), rename(s, p)[1]))
    with pytest.raises(OSError):
        results.overwrite_result(spark.range(5), out)
    assert spark.read.parquet(out).count() == 3


def test_numeric_participants_can_append_twice(spark, tmp_folder):
    events = spark.createDataFrame([("JOB", "u", "007")], "event_type string, uuid string, participant_name string")
    for n in (1, 2):
        results.append_events(events, f"{tmp_folder}/log")
        assert spark.read.parquet(f"{tmp_folder}/log").count() == n
