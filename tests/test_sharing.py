"""Who sees which rows and who receives which code files."""

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from datacollab.entrypoints import service
from datacollab.sources.files import file_name, write_files
from helpers import data_dir, load

PART_DDL = "participant_name string, role string, bucket string, joined_at timestamp"
T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def members(spark, extra=()):
    names = [("keeper", "keeper"), ("partner_a", "collaborator"), ("partner_b", "collaborator"), *extra]
    return spark.createDataFrame([(n, r, f"gs://{n}", T) for n, r in names], PART_DDL)


def test_code_files_reach_their_recipients(spark, tmp_path):
    root = data_dir("sf0.001")
    manifest = service.distribute_code(spark, root, str(tmp_path)).collect()
    texts = {hashlib.sha256(t.encode()).hexdigest() for t in load(root, "code_sources")["content"] if t is not None}
    assert manifest
    for r in manifest:
        owner, name, notebook_hash = r["path"].removeprefix("/code/").split("/")
        path = os.path.join(tmp_path, r["recipient"], "code", owner, name, notebook_hash)
        assert os.path.exists(path) == (notebook_hash in texts)
        if notebook_hash in texts:
            with open(path, "rb") as f:
                assert hashlib.sha256(f.read()).hexdigest() == notebook_hash


def test_code_files_come_from_requests_too_and_lost_ones_are_reported(spark, tmp_path):
    # Made-up notebooks: one is in the workspace, one only in its request, one nowhere.
    root, out = tmp_path / "in", tmp_path / "out"
    texts = {"kept": "select 1", "sent": "select 2", "lost": "select 3"}
    hashes = {n: hashlib.sha256(t.encode()).hexdigest() for n, t in texts.items()}
    payload = json.dumps({"name": "sent", "notebook_contents": texts["sent"], "notebook_contents_hash": hashes["sent"]})
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "log_events.parquet")).where("event_type = 'CODE'").limit(1)
    tables = {
        "participants": members(spark),
        "code_items": spark.createDataFrame([(n, n, h, "keeper") for n, h in hashes.items()],
                                            "id string, name string, notebook_hash string, participant_name string"),
        "code_sources": spark.createDataFrame([(texts["kept"],)], "content string"),
        "code_deliveries": spark.createDataFrame([], "recipient string, path string"),
        "log_events": log.withColumn("payload", F.lit(payload)),
    }
    for name, table in tables.items():
        table.write.parquet(str(root / f"{name}.parquet"))
    for copy in (service.distribute_code, service.backfill_code_for_new_collaborator):
        with pytest.warns(UserWarning, match="2 code files have no text"):
            assert copy(spark, str(root), str(out / copy.__name__)).count() == 6
        for who in ("partner_a", "partner_b"):
            folder = out / copy.__name__ / who / "code" / "keeper"
            assert {n: (folder / n / hashes[n]).read_text() for n in os.listdir(folder)} == {n: texts[n] for n in ("kept", "sent")}


def test_files_are_written_once_and_stay_in_their_folder(spark, tmp_path):
    files = spark.createDataFrame([(["a", "..", "x/y"], "é\r\n"), (["a", "", "z "], "")], "names array<string>, content string")
    assert [r["added"] for r in write_files(files, f"file:{tmp_path}").collect()] == [True, True]
    assert [r["added"] for r in write_files(files, f"file://{tmp_path}").collect()] == [False, False]
    assert (tmp_path / "a" / "%2E%2E" / "x%2Fy").read_bytes() == "é\r\n".encode()
    assert (tmp_path / "a" / "%" / "z ").read_bytes() == b""
    assert len({file_name(n) for n in ("", ".", "..", "%", "/", "%2F")}) == 6
