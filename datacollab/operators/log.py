"""The request log: de-duplication, well-formedness, typed request history
and activity reports.

Every participant appends requests to their own log.  A row that arrives
twice carries the same ``event_id``; each operator here sees one row per
``event_id``.  De-duplication is an aggregation on ``event_id`` with a
map-side partial step, so a row repeated many times collapses before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datacollab import schemas
from datacollab.functions import json as J
from datacollab.functions import time as T
from datacollab.plans import ordered
from datacollab.plans.split_scan import Scan

ENVELOPE = ("event_id", "uuid", "timestamp", "participant_name", "user")


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per ``event_id`` (rows sharing an id are copies)."""
    return log.dropDuplicates(["event_id"])


def keeper_of(participants: DataFrame) -> str:
    """The name of the one keeper; raises unless there is exactly one."""
    found = participants.where(F.col("role") == "keeper").select("participant_name").distinct().limit(2).collect()
    if len(found) != 1:
        raise ValueError(f"expected exactly one keeper, found {len(found) or 'none'}")
    return found[0][0]


# A member list longer than this is joined rather than inlined.
MAX_INLINE_MEMBERS = 10_000


def member_names(participants: DataFrame) -> list[str] | None:
    """The member names, when the list is short enough to inline in a
    filter (a clean room has a handful of members); ``None`` otherwise."""
    rows = participants.select("participant_name").distinct().limit(MAX_INLINE_MEMBERS + 1).collect()
    if len(rows) > MAX_INLINE_MEMBERS:
        return None
    return [r[0] for r in rows if r[0] is not None]


def first_defect(log: DataFrame, participants: DataFrame, keep_json_columns: bool = False,
                 members: list[str] | None = None) -> DataFrame:
    """Adds ``defect``: the first check an event fails, NULL if well-formed.

    Checks in order: the writer is a participant (UNKNOWN_PARTICIPANT); the
    type is one of the five (UNKNOWN_TYPE); ``api_version`` is '1'
    (BAD_VERSION); the payload is a JSON object for DATA, CODE and JOB and a
    JSON string for decisions (BAD_PAYLOAD); DATA and CODE actions are INSERT,
    UPDATE or DELETE (BAD_ACTION).  Case matters everywhere.

    The payload's validity and kind are computed once, as ``_json_valid`` and
    ``_json_kind`` ('{' object, '"' string), kept when ``keep_json_columns``.
    """
    names = members if members is not None else member_names(participants)
    if names is not None:
        with_member = log.withColumn("_member", F.col("participant_name").isin(names))
    else:
        known = participants.select(F.col("participant_name").alias("_name"), F.lit(True).alias("_member"))
        with_member = log.join(known.distinct(), log["participant_name"] == F.col("_name"), "left").drop("_name")
    checked = with_member.withColumn("_json_valid", J.is_valid_json("payload")).withColumn(
        "_json_kind", F.when(F.col("_json_valid"), F.regexp_extract("payload", "^[ \\t\\r\\n]*(.)", 1))
    )
    et = F.col("event_type")
    is_request = et.isin("DATA", "CODE", "JOB")
    is_object = F.coalesce(F.col("_json_kind") == "{", F.lit(False))
    is_string = F.coalesce(F.col("_json_kind") == '"', F.lit(False))
    action = F.from_json("payload", "action string").getField("action")
    payload_ok = F.when(is_request, is_object).otherwise(is_string)
    defect = (
        F.when(~F.coalesce(F.col("_member"), F.lit(False)), "UNKNOWN_PARTICIPANT")
        .when(~F.coalesce(et.isin(*schemas.EVENT_TYPES), F.lit(False)), "UNKNOWN_TYPE")
        .when(~F.coalesce(F.col("api_version") == schemas.API_VERSION, F.lit(False)), "BAD_VERSION")
        .when(~payload_ok, "BAD_PAYLOAD")
        .when(
            et.isin("DATA", "CODE") & ~F.coalesce(action.isin(*schemas.REGISTRATION_ACTIONS), F.lit(False)),
            "BAD_ACTION",
        )
    )
    out = checked.withColumn("defect", defect).drop("_member")
    return out if keep_json_columns else out.drop("_json_valid", "_json_kind")


def quarantine_bad_events(log: DataFrame, participants: DataFrame) -> DataFrame:
    """Distinct events that cannot be processed, with the first reason."""
    return (
        first_defect(distinct_events(log), participants)
        .where(F.col("defect").isNotNull())
        .select("event_id", "event_type", "participant_name", F.col("defect").alias("reason"), "payload")
    )


def _parse(log: DataFrame, event_type: str, payload_schema) -> DataFrame:
    events = distinct_events(log.where(F.col("event_type") == event_type))
    fields = J.object_fields("payload", payload_schema)
    return (
        events.where(J.is_json_object("payload"))
        .select(*ENVELOPE, fields.alias("_p"))
        .select(*ENVELOPE, *[F.col("_p").getField(f).alias(f) for f in payload_schema.fieldNames()])
    )


def parse_data_events(log: DataFrame) -> DataFrame:
    """Typed dataset registration requests: one row per DATA event with a
    JSON object payload."""
    return _parse(log, "DATA", schemas.DATA_PAYLOAD)


def parse_code_events(log: DataFrame) -> DataFrame:
    """Typed code registration requests, notebook texts included."""
    return _parse(log, "CODE", schemas.CODE_PAYLOAD)


def parse_job_events(log: DataFrame) -> DataFrame:
    """Typed job submissions; ``uuid`` is the job's id."""
    return _parse(log, "JOB", schemas.JOB_PAYLOAD)


def parse_decision_events(log: DataFrame) -> DataFrame:
    """Typed approve and reject decisions; ``uuid`` names the code id and
    ``reason`` is the payload decoded as a JSON string (NULL if it is not one)."""
    events = distinct_events(log.where(F.col("event_type").isin(*schemas.DECISION_TYPES)))
    return events.select(
        *ENVELOPE,
        F.when(F.col("event_type") == schemas.APPROVED, "APPROVED").otherwise("REJECTED").alias("decision"),
        J.decode_json_string("payload").alias("reason"),
    )


def latest_decisions(log: DataFrame) -> DataFrame:
    """Per code id, the time of the latest approve or reject event, from
    anyone and whatever the payload: ``(id, max_ts)``.

    Copies of a row cannot change a maximum, so no de-duplication is needed;
    the aggregation runs partially on the map side.
    """
    return (
        log.where(F.col("event_type").isin(*schemas.DECISION_TYPES))
        .groupBy(F.col("uuid").alias("id"))
        .agg(F.max("timestamp").alias("max_ts"))
    )


def compact_event_log(log: DataFrame) -> DataFrame:
    """The log without re-delivered rows, with ``event_date`` (UTC) added for
    a layout partitioned by event type and date."""
    return distinct_events(log).withColumn("event_date", T.utc_date("timestamp"))


def daily_request_counts(log: DataFrame) -> DataFrame:
    """Distinct events per UTC day, event type (as written) and participant."""
    return (
        log.select(T.utc_date("timestamp").alias("day"), "event_type", "participant_name", "event_id")
        .groupBy("day", "event_type", "participant_name")
        .agg(F.countDistinct("event_id").alias("events"))
    )


def participant_activity(log: DataFrame) -> DataFrame:
    """Per log owner: events by kind, distinct logins and the active period."""
    events = distinct_events(log)
    et = F.col("event_type")

    def count_of(cond: Column) -> Column:
        return F.count(F.when(cond, True))

    known = et.isin("DATA", "CODE", "JOB", *schemas.DECISION_TYPES)
    return events.groupBy("participant_name").agg(
        F.count(F.lit(1)).alias("events"),
        count_of(et == "DATA").alias("data_events"),
        count_of(et == "CODE").alias("code_events"),
        count_of(et == "JOB").alias("job_events"),
        count_of(et.isin(*schemas.DECISION_TYPES)).alias("decision_events"),
        count_of(~F.coalesce(known, F.lit(False))).alias("other_events"),
        F.countDistinct("user").alias("logins"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def backdated_events(log: DataFrame, min_lag_seconds: int = 3600) -> DataFrame:
    """Events whose client time lies more than ``min_lag_seconds`` before the
    latest time of events that reached the same log earlier (by event_id)."""
    events = distinct_events(log).select("event_id", "participant_name", "event_type", "timestamp")
    with_prior = ordered.scan(events, ["participant_name"], ["event_id"], [Scan("prior_max", "max", "timestamp")])
    lag_micros = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return with_prior.where(lag_micros > F.lit(min_lag_seconds * T.MICROS_PER_SECOND)).select(
        "event_id", "participant_name", "event_type", "timestamp", "prior_max",
        T.whole_seconds_between("timestamp", "prior_max").alias("lag_seconds"),
    )


def request_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Working sessions per login: a new session starts when a request comes
    more than ``gap_minutes`` after the login's previous one."""
    events = distinct_events(log.where(F.col("user").isNotNull())).select("user", "timestamp", "event_id")
    order = ["timestamp", "event_id"]
    split = ordered.has_hot_key(events, ["user"], ordered.hot_key_rows(log.sparkSession))
    events = ordered.scan(events, ["user"], order, [Scan("_prev_ts", "prev", "timestamp")], split=split)
    prev_ts = F.col("_prev_ts")
    gap = F.unix_micros("timestamp") - F.unix_micros(prev_ts)
    starts = F.when(prev_ts.isNull() | (gap > F.lit(gap_minutes * 60 * T.MICROS_PER_SECOND)), 1).otherwise(0)
    numbered = ordered.scan(events.withColumn("_start", starts), ["user"], order,
                            [Scan("_session", "sum", "_start", True)], split=split)
    return numbered.groupBy("user", "_session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("_session")


# Per code id, the time of the latest decision event, as SQL.
LATEST_DECISIONS_SQL = """
SELECT uuid AS id, max(timestamp) AS max_ts
  FROM log_events WHERE event_type IN ('CODE_REQUEST_APPROVED', 'CODE_REQUEST_REJECTED')
 GROUP BY uuid
"""

# Per log owner, requests by kind, logins and active period, as SQL.
PARTICIPANT_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM log_events)
SELECT participant_name, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'DATA') AS data_events,
       count(*) FILTER (WHERE event_type = 'CODE') AS code_events,
       count(*) FILTER (WHERE event_type = 'JOB') AS job_events,
       count(*) FILTER (WHERE event_type IN ('CODE_REQUEST_APPROVED', 'CODE_REQUEST_REJECTED')) AS decision_events,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN
             ('DATA', 'CODE', 'JOB', 'CODE_REQUEST_APPROVED', 'CODE_REQUEST_REJECTED')) AS other_events,
       count(DISTINCT user) AS logins, min(timestamp) AS first_at, max(timestamp) AS last_at
  FROM e GROUP BY participant_name
"""

# Distinct events per UTC day, event type and participant, as SQL.
DAILY_REQUEST_COUNTS_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, event_type, participant_name,
       count(DISTINCT event_id) AS events
  FROM log_events GROUP BY ALL
"""
