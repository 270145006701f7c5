"""Checking form requests and turning valid ones into log events.

Participants fill in forms to register datasets and code, submit jobs and
(the keeper) decide on code.  Each kind is checked here as a whole DataFrame:
every request keeps its row, with ``error`` naming the first failed check,
and valid rows carry the event that will be appended to the request log.
Lookups (tables in the catalog, notebooks in the workspace, code ids by
name) are joins, not one query per request.  Events get random ids, so write
checked requests once and read them back before using them twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datacollab import schemas
from datacollab.functions import json as J

# The characters a job name may not contain.
FORBIDDEN_JOB_NAME_CHARACTERS = "\"'!@#$%^&*()+?=,<>/"
SCHEDULE_AD_HOC = "ad-hoc"

SENDER_COLUMNS = ("user", "participant_name", "api_version")
EVENT_COLUMNS = ("event_type", "uuid", "payload", "timestamp", *SENDER_COLUMNS)


def _forbidden_class() -> str:
    return "[" + "".join("\\" + ch for ch in FORBIDDEN_JOB_NAME_CHARACTERS) + "]"


def payload_json(*fields: tuple[str, Column]) -> Column:
    """A JSON object of the given fields in order; NULL fields become JSON null."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields]), {"ignoreNullFields": "false"})


def _event(valid: Column, event_type: Column, uuid: Column, payload: Column) -> list[Column]:
    return [
        F.when(valid, event_type).alias("event_type"),
        F.when(valid, uuid).alias("uuid"),
        F.when(valid, payload).alias("payload"),
        F.when(valid, F.col("submitted_at")).alias("timestamp"),
        F.when(valid, F.col("user")).alias("user"),
        F.when(valid, F.col("participant_name")).alias("participant_name"),
        F.when(valid, F.lit(schemas.API_VERSION)).alias("api_version"),
    ]


def schema_text(columns: Column) -> Column:
    """Catalog columns as ``name:type, name:type``; each comma inside a type
    is followed by one space (``decimal(10, 2)``).  A NULL name or type is empty."""
    def column(c: Column) -> Column:
        return F.concat(F.coalesce(c["name"], F.lit("")), F.lit(":"),
                        F.coalesce(F.regexp_replace(c["type"], ",\\s*", ", "), F.lit("")))

    return F.array_join(F.transform(columns, column), ", ")


def check_data_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dataset registration requests with ``error`` and their DATA event.

    The name must start with ``word.word`` (Unicode word characters; only the
    start is anchored) and name a table in the catalog.  DELETE is checked
    like INSERT.  The event carries the table's location, format and schema.
    """
    r = requests.where(F.col("kind") == "DATA")
    cat = catalog.select(F.col("table_name").alias("_t"), "location", "format", "columns")
    j = r.join(cat, r["name"] == cat["_t"], "left")
    name = F.col("name")
    good_name = F.coalesce((name != "") & name.rlike("(?U)^\\w+\\.\\w+"), F.lit(False))
    error = F.when(~good_name, "BAD_NAME").when(F.col("_t").isNull(), "TABLE_NOT_FOUND")
    valid = error.isNull()
    payload = payload_json(
        ("data_metastore_name", name), ("description", F.col("description")), ("action", F.col("action")),
        ("location", F.col("location")), ("format", F.col("format")), ("schema", schema_text(F.col("columns"))),
    )
    return j.select(
        "request_id", error.alias("error"),
        *_event(valid, F.lit("DATA"), F.expr("uuid()"), payload),
    )


def check_code_requests(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Code registration requests with ``error`` and their CODE event.

    Requests without a name are skipped.  The path must be a notebook of the
    workspace, then the default parameters valid JSON.  The event carries the
    notebook text, its lower-case hex SHA-256 (of the UTF-8 bytes, with no
    normalising) and its language.
    """
    r = requests.where((F.col("kind") == "CODE") & F.col("name").isNotNull() & (F.col("name") != ""))
    nb = sources.where(F.col("object_type") == "NOTEBOOK").select(
        F.col("path").alias("_path"), F.col("content").alias("_content"), F.col("language").alias("_language")
    )
    j = r.join(nb, r["path_to_notebook"] == nb["_path"], "left")
    error = F.when(F.col("_path").isNull(), "NOT_A_NOTEBOOK").when(
        ~J.is_valid_json("default_parameters"), "BAD_JSON"
    )
    valid = error.isNull()
    payload = payload_json(
        ("code_name", F.col("name")), ("description", F.col("description")),
        ("path_to_notebook", F.col("path_to_notebook")), ("action", F.col("action")),
        ("default_parameters", F.col("default_parameters")), ("notebook_contents", F.col("_content")),
        ("notebook_contents_hash", F.sha2(F.col("_content"), 256)), ("notebook_language", F.col("_language")),
    )
    return j.select(
        "request_id", error.alias("error"),
        *_event(valid, F.lit("CODE"), F.expr("uuid()"), payload),
    )


def check_job_requests(requests: DataFrame) -> DataFrame:
    """Job submissions with ``error`` and their JOB event (schedule ad-hoc).

    The name must be non-empty and free of the forbidden characters, then the
    parameters valid JSON.  The code name, the compute size and the output
    parameter are not checked here.
    """
    r = requests.where(F.col("kind") == "JOB")
    name = F.col("name")
    error = (
        F.when(name.isNull() | (name == ""), "EMPTY_NAME")
        .when(name.rlike(_forbidden_class()), "FORBIDDEN_CHARACTER")
        .when(~J.is_valid_json("parameters"), "BAD_JSON")
    )
    valid = error.isNull()
    payload = payload_json(
        ("job_name", name), ("code_name", F.col("code_name")), ("parameters", F.col("parameters")),
        ("compute", F.col("compute")), ("schedule", F.lit(SCHEDULE_AD_HOC)),
    )
    return r.select(
        "request_id", error.alias("error"),
        *_event(valid, F.lit("JOB"), F.expr("uuid()"), payload),
    )


def check_decisions(requests: DataFrame, code: DataFrame) -> DataFrame:
    """The keeper's decisions, one row per named code item.

    REVIEWING gives nothing.  A REJECT without a reason gives one row
    (position 0) with REASON_REQUIRED, whatever it names.  Otherwise the
    comma-separated list is split without trimming; each non-empty piece gives
    a row with its 1-based position, looked up by exact name (the smallest id
    when a name repeats); unknown names give NOT_FOUND and no event.
    The sender's columns are NULL without an event, too.
    """
    r = requests.where(
        (F.col("kind") == "DECISION") & ~F.coalesce(F.col("action") == "REVIEWING", F.lit(False))
    ).withColumn("_reason", F.coalesce(F.col("reason"), F.lit("")))
    missing_reason = (F.col("action") == "REJECT") & (F.col("_reason") == "")
    refused = r.where(missing_reason).select(
        "request_id", F.lit(0).alias("position"), F.lit(None).cast("string").alias("code_name"),
        F.lit(None).cast("string").alias("code_id"), F.lit("REASON_REQUIRED").alias("error"),
        *[F.lit(None).cast("string").alias(c) for c in ("event_type", "uuid", "payload")],
        F.lit(None).cast("timestamp").alias("timestamp"), *[F.lit(None).cast("string").alias(c) for c in SENDER_COLUMNS],
    )
    pieces = r.where(~F.coalesce(missing_reason, F.lit(False))).select(
        "request_id", "action", "_reason", "submitted_at", "user", "participant_name",
        F.posexplode(F.split(F.col("code_name"), ",", -1)).alias("_pos", "_piece"),
    ).where(F.col("_piece") != "")
    ids = code.groupBy(F.col("name").alias("_n")).agg(F.min("id").alias("code_id"))
    j = pieces.join(ids, pieces["_piece"] == ids["_n"], "left")
    found = F.col("code_id").isNotNull()
    event_type = F.when(F.col("action") == "APPROVE", schemas.APPROVED).otherwise(schemas.REJECTED)
    named = j.select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("position"), F.col("_piece").alias("code_name"),
        "code_id", F.when(~found, "NOT_FOUND").alias("error"),
        F.when(found, event_type).alias("event_type"), F.when(found, F.col("code_id")).alias("uuid"),
        F.when(found, J.encode_json_string(F.col("_reason"))).alias("payload"),
        F.when(found, F.col("submitted_at")).alias("timestamp"), F.when(found, F.col("user")).alias("user"),
        F.when(found, F.col("participant_name")).alias("participant_name"),
        F.when(found, F.lit(schemas.API_VERSION)).alias("api_version"),
    )
    return named.unionByName(refused)


def request_error_summary(requests: DataFrame, catalog: DataFrame, sources: DataFrame, code: DataFrame) -> DataFrame:
    """Rows the intake checks give, by kind and error (NULL for passing)."""
    parts = [
        check_data_requests(requests, catalog).select(F.lit("DATA").alias("kind"), "error"),
        check_code_requests(requests, sources).select(F.lit("CODE").alias("kind"), "error"),
        check_job_requests(requests).select(F.lit("JOB").alias("kind"), "error"),
        check_decisions(requests, code).select(F.lit("DECISION").alias("kind"), "error"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("kind", "error").agg(F.count(F.lit(1)).alias("rows"))


def build_events(requests: DataFrame, event_type: str, fields, uuid: Column | None = None,
                 timestamp: Column | None = None) -> DataFrame:
    """Log rows for requests: ``fields`` (names, in order) become the JSON
    payload, inside the log's envelope.

    ``uuid`` and ``timestamp`` default to a new random id and the current time
    (both fixed once per query).  When a batch holds requests that depend on
    each other, pass their own time and id columns, since the replay orders
    events by time; write the events once and read them back before deriving
    anything from them, so random ids are not drawn twice.
    """
    payload = payload_json(*[(f, F.col(f)) for f in fields])
    return requests.select(
        F.lit(event_type).alias("event_type"),
        (uuid if uuid is not None else F.expr("uuid()")).alias("uuid"),
        payload.alias("payload"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        "user", "participant_name", F.lit(schemas.API_VERSION).alias("api_version"),
    )
