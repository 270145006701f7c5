"""Which participants' jobs name which parties' tables.

A notebook names a table as ``<participant>.<table>``.  The texts are searched
for that form, not run or parsed, so comments count and the table need not exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{Nd}_]"


def table_names(text: Column, owner_length: int) -> Column:
    """All names in ``text`` whose owner part has ``owner_length`` characters, as ``struct(table_name, data_owner)``.

    The match itself is empty and the name is captured by a lookahead, so
    names that overlap are all found.
    """
    pattern = rf"(?s)(?<!{WORD})(?<!\.)(?=(.{{{owner_length}}}\.{WORD}+))"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    return F.transform(found, lambda t: F.struct(t.alias("table_name"), F.substring(t, 1, owner_length).alias("data_owner")))


def named_tables(texts: DataFrame, participants: DataFrame) -> DataFrame:
    """The participants' tables that each text names: ``version_event_id, table_name, data_owner``.

    The driver only sees the distinct lengths of the participants' names; the
    names themselves are joined.  NULL texts name nothing.
    """
    owners = participants.select(F.col("participant_name").alias("data_owner")).distinct()
    lengths = sorted(r["n"] for r in owners.where("data_owner IS NOT NULL").select(F.length("data_owner").alias("n")).distinct().collect())
    if not lengths:
        return texts.select("version_event_id", F.lit("").alias("table_name"), F.lit("").alias("data_owner")).limit(0)
    found = F.array_distinct(F.concat(*[table_names(F.col("text"), n) for n in lengths]))
    named = texts.select("version_event_id", F.explode(found).alias("found")).select("version_event_id", "found.*")
    return named.join(owners, "data_owner").select("version_event_id", "table_name", "data_owner").distinct()


def tables_named_by_versions(log: DataFrame, versions: DataFrame, participants: DataFrame) -> DataFrame:
    """:func:`named_tables` of the notebook texts that the log's CODE events ``versions`` brought."""
    code = log.where(F.col("event_type") == "CODE").select(F.col("event_id").alias("version_event_id"), "payload")
    used = code.join(versions.distinct(), "version_event_id", "left_semi")
    text = F.from_json("payload", "notebook_contents string")["notebook_contents"]
    return named_tables(used.select("version_event_id", text.alias("text")), participants)


def table_access(jobs: DataFrame, named: DataFrame, observations: DataFrame) -> DataFrame:
    """Per table and submitter: distinct jobs, their distinct runs, and the latest submission.

    ``jobs`` are the rows of ``Replay.admitted_versions``.
    """
    runs = observations.select("job_id", "run_id").distinct()
    hits = jobs.join(named, "version_event_id").groupBy("table_name", "submitter", "data_owner", "job_id").agg(
        F.max("submitted_timestamp").alias("submitted"))
    return hits.join(runs, "job_id", "left").groupBy("table_name", "submitter", "data_owner").agg(
        F.countDistinct("job_id").alias("jobs"), F.countDistinct("run_id").alias("runs"), F.max("submitted").alias("last_submitted"))
