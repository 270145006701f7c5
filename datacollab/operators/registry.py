"""Replay the request log into the control tables.

The service that keeps a clean room's control tables applies every request
in ``(timestamp, event_id)`` order, and whether a request succeeds depends on
the ones before it.  This module computes the same outcomes with joins,
windows and aggregations over the whole log:

* Datasets.  A dataset name belongs to the participant whose name is the
  text before its first '.', so only the owner's requests can change it.  A
  name is live exactly when the owner's latest INSERT or DELETE before a point
  was an INSERT (a refused INSERT leaves it live, a refused DELETE leaves it
  absent), which is a "latest non-NULL value" scan per name.
* Code.  The owner of a code name is whoever inserted it while it was absent,
  so the outcome depends on history.  The accepted INSERTs form a chain: the
  first INSERT of a name is accepted; the item then lives until its owner's
  next DELETE, and the next accepted INSERT is the first one after that.
  Each INSERT's successor in that chain is found with two window scans and a
  join; the chain itself is collected by pointer doubling, which needs only
  ``log2(chain length)`` rounds of joins and never gathers a name's events
  in one place.  Every other event is then classified against the segment
  it falls into.
* Approval status is the latest status-setting event of an item (its
  accepted INSERT/UPDATE or a keeper decision while it is live), and a job is
  admitted by the state of its code name at its place in the log.

Limits stated for users: a decision names a code id, not a version, so an
approval can land on a version uploaded after the keeper read the code; and
timestamps come from the clients' clocks, so a backdated request is replayed
at the time it claims.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from datacollab import schemas
from datacollab.functions import time as T
from datacollab.operators import log as L
from datacollab.plans import ordered
from datacollab.plans.split_scan import Scan
from datacollab.session import materialize

POS = "_pos"
ORDER = ("timestamp", "event_id")

# Payload fields the replay reads, from all three request types (notebook
# texts excluded).
TYPED_PAYLOAD = StructType([
    StructField(f, StringType(), True)
    for f in dict.fromkeys((*schemas.DATA_FIELDS, *schemas.CODE_FIELDS, *schemas.JOB_FIELDS))
    if f != "notebook_contents"
])


def _pos() -> Column:
    return ordered.order_struct()


def _status_for_owner(owner: Column, keeper: str) -> Column:
    return F.when(owner == F.lit(keeper), schemas.APPROVED).otherwise(schemas.PENDING)


class Replay:
    """Outcomes of every request of a log, and the control tables they give.

    ``log`` is the raw log (copies allowed); ``participants`` the member list
    with exactly one keeper.  Intermediate results that several tables share
    are written once as Parquet under the session's work folder
    (``spark.checkpoint.dir``), which cuts lineage and lets a lost executor's
    work be re-read instead of recomputed.
    """

    def __init__(self, log: DataFrame, participants: DataFrame, checkpoint: bool = True,
                 event_types: tuple[str, ...] | None = None, typed: DataFrame | None = None):
        self.spark = log.sparkSession
        self.log = log
        # An already parsed log (the ``typed`` table of an earlier replay, or
        # part of it) skips parsing; the incremental refresh passes one.
        self._given_typed = typed
        # The tables a caller wants may need only some request types (the
        # dataset registry only DATA events); the filter reaches the scan, so
        # other payloads are never read or parsed.  Outcomes need them all.
        self.event_types = event_types
        self.participants = participants
        self.checkpoint = checkpoint
        self.keeper = L.keeper_of(participants)
        self.members = L.member_names(participants)

    # ------------------------------------------------------------------ inputs

    def _persist(self, df: DataFrame, name: str = "replay") -> DataFrame:
        if not self.checkpoint:
            return df
        return materialize(df, name)

    @cached_property
    def typed(self) -> DataFrame:
        """Every distinct event once, with ``defect`` (NULL when well-formed)
        and the payload fields the replay needs, parsed once.  Notebook texts
        are left out, so this table stays narrow; it is checkpointed because
        every control table starts from it."""
        # Payloads (whole notebooks for CODE) are parsed where they are read,
        # and only the narrow parsed columns are shuffled to drop copies.
        if self._given_typed is not None:
            return self._given_typed
        log = self.log if self.event_types is None else self.log.where(F.col("event_type").isin(*self.event_types))
        checked = L.first_defect(log, self.participants, keep_json_columns=True, members=self.members)
        et = F.col("event_type")
        kind = F.col("_json_kind")
        fields = F.when(et.isin("DATA", "CODE", "JOB") & (kind == "{"), F.from_json("payload", TYPED_PAYLOAD))
        wrapped = F.from_json(F.concat(F.lit('{"v":'), F.col("payload"), F.lit("}")), "v string").getField("v")
        reason = F.when(et.isin(*schemas.DECISION_TYPES) & (kind == '"'), wrapped)
        typed = checked.select(
            "event_id", "event_type", "uuid", "timestamp", "participant_name", "defect",
            fields.alias("p"), reason.alias("reason"),
        ).select(
            "event_id", "event_type", "uuid", "timestamp", "participant_name", "defect",
            *[F.col("p." + f).alias(f) for f in TYPED_PAYLOAD.fieldNames()], "reason",
        )
        return self._persist(L.distinct_events(typed))

    @cached_property
    def checked(self) -> DataFrame:
        """Distinct events with ``defect`` (NULL when well-formed)."""
        return self.typed

    @cached_property
    def well_formed(self) -> DataFrame:
        return self.typed.where(F.col("defect").isNull()).drop("defect")

    @cached_property
    def split(self) -> bool:
        """Whether the per-key scans must be split into range blocks.

        Every scan of the replay is keyed by a dataset or code name, a code
        id or a (name, participant) pair; each of those keys has at most as
        many events as its name (decisions count under the id they name).
        One probe of the events per name therefore decides for all scans
        (within a factor of two, since a name's scan also sees the decisions
        on its ids).
        """
        et = F.col("event_type")
        key = F.when(et.isin("CODE", "JOB"), F.col("code_name")).when(
            et == "DATA", F.col("data_metastore_name")).otherwise(F.col("uuid"))
        probe = self.well_formed.select(key.alias("_key"))
        return ordered.has_hot_key(probe, ["_key"], ordered.hot_key_rows(self.spark))

    def _scan(self, df, keys, order, scans, reverse: bool = False) -> DataFrame:
        return ordered.scan(df, keys, order, scans, reverse=reverse, split=self.split)

    # ---------------------------------------------------------------- datasets

    @cached_property
    def data_events(self) -> DataFrame:
        """Well-formed DATA events with their outcome in ``error``."""
        d = self.well_formed.where(F.col("event_type") == "DATA").select(
            "event_id", "timestamp", "participant_name",
            F.col("data_metastore_name").alias("name"),
            "description", "action", "location", "format", "schema",
        )
        action = F.col("action")
        owner_ok = F.coalesce(F.substring_index("name", ".", 1) == F.col("participant_name"), F.lit(False))
        d = d.withColumn("_owner_ok", owner_ok).withColumn(
            "_owner_change", F.when(F.col("_owner_ok") & action.isin("INSERT", "DELETE"), action)
        )
        d = self._scan(d, ["name"], ORDER, [Scan("_prev", "last", "_owner_change")])
        live_before = F.coalesce(F.col("_prev") == "INSERT", F.lit(False))
        error = (
            F.when(
                F.col("_owner_ok"),
                F.when(action == "INSERT", F.when(live_before, "NAME_NOT_UNIQUE")).otherwise(
                    F.when(~live_before, "NOT_FOUND")
                ),
            )
            .when(action.isin("UPDATE", "DELETE") & ~live_before, "NOT_FOUND")
            .otherwise("NOT_OWNER")
        )
        return d.withColumn("error", error).drop("_owner_ok", "_owner_change", "_prev")

    def dataset_registry(self) -> DataFrame:
        """One row per live dataset: owner, description, location, format,
        schema, when the live registration began and when it last changed."""
        ok = self.data_events.where(F.col("error").isNull()).withColumn(POS, _pos())
        action = F.col("action")
        fields = F.struct("description", "location", "format", "schema", "timestamp")
        g = ok.groupBy("name").agg(
            F.max_by("action", F.when(action.isin("INSERT", "DELETE"), F.col(POS))).alias("_last"),
            F.max_by(fields, F.when(action.isin("INSERT", "UPDATE"), F.col(POS))).alias("_f"),
            F.max_by("timestamp", F.when(action == "INSERT", F.col(POS))).alias("registered_at"),
            F.first("participant_name").alias("participant_name"),
        )
        return g.where(F.col("_last") == "INSERT").select(
            "name", "participant_name",
            *[F.col("_f." + f).alias(f) for f in ("description", "location", "format", "schema")],
            "registered_at", F.col("_f.timestamp").alias("updated_at"),
        )

    # -------------------------------------------------------------------- code

    @cached_property
    def code_events(self) -> DataFrame:
        """Well-formed CODE events, payload fields parsed (notebook text left out)."""
        return self.well_formed.where(F.col("event_type") == "CODE").select(
            "event_id", "uuid", "timestamp", "participant_name",
            F.col("code_name").alias("name"), "action",
            F.col("notebook_contents_hash").alias("notebook_hash"),
            "description", "notebook_language", "default_parameters",
        ).withColumn(POS, _pos())

    @cached_property
    def _code_links(self) -> DataFrame:
        """Code events with ``_end`` (for each event, the submitter's next
        DELETE of the name) and ``_next_insert`` (the next INSERT of the name)."""
        c = self.code_events
        action = F.col("action")
        c = c.withColumn("_del", F.when(action == "DELETE", F.col(POS))).withColumn(
            "_ins", F.when(action == "INSERT", F.col("event_id"))
        )
        c = self._scan(c, ["name", "participant_name"], ORDER, [Scan("_end", "last", "_del")], reverse=True)
        c = self._scan(c, ["name"], ORDER, [Scan("_next_insert", "last", "_ins")], reverse=True)
        return self._persist(c.drop("_del", "_ins"))

    @cached_property
    def accepted_inserts(self) -> DataFrame:
        """The event ids of accepted INSERTs: ``(event_id)``."""
        c = self._code_links
        inserts = c.where(F.col("action") == "INSERT")
        deletes = c.where(F.col("action") == "DELETE").select(
            F.col(POS).alias("_d_pos"), F.col("_next_insert").alias("jump")
        )
        # jump(i): the first INSERT after the owner's next DELETE after i.
        # (name, participant) and the DELETE's position identify the DELETE.
        jumps = inserts.join(deletes, inserts["_end"] == deletes["_d_pos"], "left").select(
            F.col("event_id").alias("node"), "jump"
        )
        first = inserts.groupBy("name").agg(F.min_by("event_id", F.col(POS)).alias("node"))
        reach = first.select("node")
        links = self._persist(jumps.where(F.col("jump").isNotNull()))
        # Round k adds the nodes 2^k .. 2^(k+1)-1 steps down each chain and
        # squares the links; once no link is left every chain is complete.
        while not links.isEmpty():
            step = reach.join(links, "node").select(F.col("jump").alias("node"))
            # Both are used twice a round, so they are written: the plan would
            # double each time otherwise.
            reach = self._persist(reach.unionByName(step).distinct())
            a, b = links.alias("a"), links.alias("b")
            links = self._persist(
                a.join(b, F.col("a.jump") == F.col("b.node")).select(F.col("a.node"), F.col("b.jump"))
            )
        return reach.select(F.col("node").alias("event_id"))

    @cached_property
    def code_outcomes(self) -> DataFrame:
        """Every well-formed CODE event with ``error`` and, when accepted,
        the ``code_id`` and ``owner`` of the item it applies to."""
        c = self._code_links
        starts = self.accepted_inserts.withColumn("_start", F.lit(True))
        c = c.join(starts, "event_id", "left").withColumn("_start", F.coalesce("_start", F.lit(False)))
        seg_value = F.when(
            F.col("_start"),
            F.struct(
                F.col(POS).alias("pos"), F.col("_end").alias("end"),
                F.col("uuid").alias("code_id"), F.col("participant_name").alias("owner"),
            ),
        )
        c = self._scan(c.withColumn("_seg_start", seg_value), ["name"], ORDER,
                         [Scan("_seg", "last", "_seg_start", inclusive=True)])
        seg = F.col("_seg")
        in_seg = seg.isNotNull() & (seg.getField("end").isNull() | (F.col(POS) <= seg.getField("end")))
        action = F.col("action")
        error = (
            F.when(F.col("_start"), F.lit(None).cast("string"))
            .when(action == "INSERT", "NAME_NOT_UNIQUE")
            .when(~in_seg, "NOT_FOUND")
            .when(F.col("participant_name") != seg.getField("owner"), "NOT_OWNER")
        )
        c = c.withColumn("error", error)
        accepted = F.col("error").isNull()
        out = c.select(
            "event_id", "uuid", "timestamp", "participant_name", "name", "action", "notebook_hash",
            "description", "notebook_language", "default_parameters", POS, "error",
            F.when(accepted, seg.getField("code_id")).alias("code_id"),
            F.when(accepted, seg.getField("owner")).alias("owner"),
            F.when(accepted, seg.getField("pos").getField("id")).alias("started_by"),
            F.col("_start").alias("is_start"),
            F.when(F.col("_start"), F.col("_end")).alias("end_pos"),
            # The item live under the name when the request came, or begun by it.
            F.when(in_seg, seg.getField("code_id")).alias("met_id"),
            F.when(in_seg, seg.getField("owner")).alias("met_owner"),
        )
        return self._persist(out)

    @cached_property
    def segments(self) -> DataFrame:
        """One row per life of a code item: ``started_by`` (the INSERT that
        began it), ``code_id, name, owner, start_pos, end_pos`` (end NULL while
        live) and the start's timestamp.  An item that is deleted and inserted
        again may get its old id back, so lives are told apart by their start."""
        return self.code_outcomes.where(F.col("is_start")).select(
            "started_by", "code_id", "name", "owner", F.col(POS).alias("start_pos"), "end_pos",
            F.col("timestamp").alias("started_at"),
        )

    def code_versions(self) -> DataFrame:
        """Accepted INSERTs and UPDATEs, numbered per item in log order; an
        item inserted again after a DELETE starts anew."""
        v = self.code_outcomes.where(F.col("error").isNull() & F.col("action").isin("INSERT", "UPDATE"))
        v = self._scan(v.withColumn("_one", F.lit(1)), ["started_by"], ORDER, [Scan("version", "sum", "_one", True)])
        return v.withColumn("version", F.col("version").cast("int")).drop("_one")

    def name_history(self) -> DataFrame:
        """Every request for each code name, accepted or not, with its
        ``place`` among them and the item it met (``met_id``, ``met_owner``)."""
        h = self.code_outcomes.where(F.col("name").isNotNull()).withColumn("_one", F.lit(1))
        return self._scan(h, ["name"], ORDER, [Scan("place", "sum", "_one", True)]).drop("_one")

    def code_registry(self) -> DataFrame:
        """The current code table: one row per live item."""
        ok = self.code_outcomes.where(F.col("error").isNull() & F.col("action").isin("INSERT", "UPDATE"))
        fields = F.struct("notebook_hash", "description", "notebook_language", "default_parameters", "timestamp")
        latest = ok.groupBy("started_by").agg(F.max_by(fields, F.col(POS)).alias("_f"))
        live = self.segments.where(F.col("end_pos").isNull())
        return live.join(latest, "started_by").select(
            F.col("code_id").alias("id"), "name", F.col("_f.notebook_hash").alias("notebook_hash"),
            F.col("owner").alias("participant_name"), F.col("_f.description").alias("description"),
            F.lit(schemas.DEFAULT_COMPUTE).alias("default_compute"),
            F.col("_f.timestamp").alias("submitted_timestamp"),
            F.col("_f.notebook_language").alias("notebook_language"),
            F.col("_f.default_parameters").alias("default_parameters"),
        )

    # --------------------------------------------------------------- decisions

    @cached_property
    def decision_outcomes(self) -> DataFrame:
        """Well-formed decisions: IGNORED for non-keepers, else OK while the
        named id is live and NOT_FOUND otherwise.  ``started_by`` and ``name``
        are those of the item that has the id at that point in the log."""
        d = self.well_formed.where(F.col("event_type").isin(*schemas.DECISION_TYPES)).select(
            "event_id", "event_type", "uuid", "timestamp", "participant_name", "reason",
        ).withColumn(POS, _pos())
        seg = self.segments.select("started_by", F.col("code_id").alias("_sid"), "name", "start_pos", "end_pos")
        live = (d["uuid"] == seg["_sid"]) & (F.col(POS) > F.col("start_pos")) & (
            F.col("end_pos").isNull() | (F.col(POS) < F.col("end_pos"))
        )
        d = d.join(seg, live, "left")
        by_keeper = F.col("participant_name") == F.lit(self.keeper)
        found = F.col("started_by").isNotNull()
        return d.select(
            "event_id", "event_type", "uuid", "timestamp", "participant_name", "reason", POS, "started_by", "name",
            F.when(~by_keeper, "IGNORED").when(found, "OK").otherwise("ERROR").alias("status"),
            F.when(by_keeper & ~found, "NOT_FOUND").alias("error"),
        )

    @cached_property
    def status_events(self) -> DataFrame:
        """Every event that sets an item's approval status:
        ``started_by, name, status, timestamp, reason, _pos``."""
        code = self.code_outcomes.where(F.col("error").isNull() & F.col("action").isin("INSERT", "UPDATE")).select(
            "started_by", "name", _status_for_owner(F.col("owner"), self.keeper).alias("status"),
            "timestamp", F.lit(None).cast("string").alias("reason"), POS,
        )
        dec = self.decision_outcomes.where(F.col("status") == "OK").select(
            "started_by", "name",
            F.when(F.col("event_type") == schemas.APPROVED, schemas.APPROVED).otherwise(schemas.REJECTED).alias("status"),
            "timestamp", "reason", POS,
        )
        return code.unionByName(dec)

    def approval_states(self, at=None, with_name: bool = False) -> DataFrame:
        """Approval status of every live item, optionally as of time ``at``
        (only events with timestamp <= at count) and with its code name."""
        seg = self.segments
        events = self.status_events
        if at is not None:
            cut = T.timestamp_literal(at)
            seg = seg.where(F.col("start_pos.ts") <= cut).where(
                F.col("end_pos").isNull() | (F.col("end_pos.ts") > cut)
            )
            events = events.where(F.col("timestamp") <= cut)
        else:
            seg = seg.where(F.col("end_pos").isNull())
        latest = events.groupBy("started_by").agg(
            F.max_by(F.struct("status", "timestamp", "reason"), F.col(POS)).alias("_s")
        )
        return seg.join(latest, "started_by").select(
            "code_id", F.col("_s.status").alias("approval_status"),
            F.col("_s.timestamp").alias("approval_timestamp"),
            F.col("owner").alias("participant_name"), F.col("_s.reason").alias("reason"), *(["name"] if with_name else []),
        )

    def status_backlog(self) -> DataFrame:
        """Per UTC day of the log's span, items pending, approved and rejected
        at the end of that day.

        Each status-setting event holds from its day until the day of the next
        status event of the item (or the item's deletion); +1/-1 changes per
        day and status are summed and accumulated over the days, so the work
        grows with the events, not with items times days.
        """
        ev = self.status_events.select("started_by", "status", "timestamp", F.col(POS + ".id").alias("event_id"))
        ev = self._scan(ev, ["started_by"], ORDER, [Scan("_next", "prev", "timestamp")], reverse=True)
        seg = self.segments.select("started_by", F.col("end_pos.ts").alias("_deleted_at"))
        spans = ev.join(seg, "started_by").select(
            "status", F.col("timestamp").alias("_from"),
            F.least(F.col("_next"), F.col("_deleted_at")).alias("_to"),
        )
        plus = spans.select(T.utc_date("_from").alias("day"), "status", F.lit(1).alias("delta"))
        minus = spans.where(F.col("_to").isNotNull()).select(
            T.utc_date("_to").alias("day"), "status", F.lit(-1).alias("delta")
        )
        changes = plus.unionByName(minus).groupBy("day").agg(
            *[F.sum(F.when(F.col("status") == s, F.col("delta")).otherwise(0)).alias(n)
              for s, n in ((schemas.PENDING, "_p"), (schemas.APPROVED, "_a"), (schemas.REJECTED, "_r"))]
        )
        bounds = self.log.agg(
            T.utc_date(F.min("timestamp")).alias("lo"), T.utc_date(F.max("timestamp")).alias("hi")
        )
        days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
        daily = days.join(changes, "day", "left").fillna(0, ["_p", "_a", "_r"])
        return daily.select(
            "day",
            *[ordered.running(F.sum(c), [], ["day"]).cast("long").alias(n)
              for c, n in (("_p", "pending"), ("_a", "approved"), ("_r", "rejected"))],
        )

    # -------------------------------------------------------------------- jobs

    @cached_property
    def job_outcomes(self) -> DataFrame:
        """Well-formed JOB events with the state of their code name at their
        place in the log, ``admitted`` and ``error``."""
        jobs = self.well_formed.where(F.col("event_type") == "JOB").select(
            "event_id", "uuid", "timestamp", "participant_name", *schemas.JOB_FIELDS,
        ).withColumn(POS, _pos())

        code = self.code_outcomes.where(F.col("error").isNull()).select(
            F.col("name").alias("_name"), POS,
            F.struct(
                (F.col("action") != "DELETE").alias("live"), "code_id", "owner", "notebook_hash",
                F.col("event_id").alias("version_event_id"),
            ).alias("_item"),
            F.when(F.col("action") != "DELETE", _status_for_owner(F.col("owner"), self.keeper)).alias("_status"),
        )
        dec = self.decision_outcomes.where(F.col("status") == "OK").select(
            F.col("name").alias("_name"), POS,
            F.lit(None).cast(code.schema["_item"].dataType).alias("_item"),
            F.when(F.col("event_type") == schemas.APPROVED, schemas.APPROVED).otherwise(schemas.REJECTED).alias("_status"),
        )
        # A job without a code name meets no item.
        job_rows = jobs.where(F.col("code_name").isNotNull()).select(
            F.col("code_name").alias("_name"), POS,
            F.lit(None).cast(code.schema["_item"].dataType).alias("_item"),
            F.lit(None).cast("string").alias("_status"),
            F.col("event_id").alias("_job"),
        )
        stream = code.withColumn("_job", F.lit(None).cast("long")).unionByName(
            dec.withColumn("_job", F.lit(None).cast("long"))
        ).unionByName(job_rows)
        stream = stream.withColumn("timestamp", F.col(POS + ".ts")).withColumn("event_id", F.col(POS + ".id"))
        state = self._scan(stream, ["_name"], ORDER, [
            Scan("_item_then", "last", "_item"), Scan("_status_then", "last", "_status"),
        ]).where(F.col("_job").isNotNull()).select(
            "_job", F.col("_item_then").alias("_item"), F.col("_status_then").alias("_status"),
        )
        j = jobs.join(state, jobs["event_id"] == state["_job"], "left")
        item = F.col("_item")
        submitter = F.col("participant_name")
        keeper = F.lit(self.keeper)
        may_use = (submitter == keeper) | (item.getField("owner") == keeper) | (submitter == item.getField("owner"))
        admitted = F.coalesce(
            F.col("code_name").isNotNull() & item.getField("live")
            & (F.col("_status") == schemas.APPROVED) & may_use,
            F.lit(False),
        )
        return j.select(
            "event_id", "uuid", "timestamp", "participant_name", *schemas.JOB_FIELDS,
            admitted.alias("admitted"),
            F.when(admitted, item.getField("code_id")).alias("code_id"),
            F.when(admitted, item.getField("notebook_hash")).alias("notebook_hash"),
            F.when(admitted, item.getField("version_event_id")).alias("version_event_id"),
            F.when(~admitted, "CODE_NOT_APPROVED").alias("error"),
        )

    def admit_jobs(self) -> DataFrame:
        """The jobs table: one row per admitted job."""
        return self.job_outcomes.where(F.col("admitted")).select(
            F.col("uuid").alias("job_id"), "job_name", "participant_name", "code_id", "notebook_hash",
            "parameters", "compute", "schedule", F.col("timestamp").alias("submitted_timestamp"),
        )

    def admitted_versions(self) -> DataFrame:
        """Which version of its code each admitted job ran: the event that
        brought the notebook text in force when the job was submitted."""
        return self.job_outcomes.where(F.col("admitted")).select(
            F.col("uuid").alias("job_id"), F.col("participant_name").alias("submitter"),
            F.col("timestamp").alias("submitted_timestamp"), "version_event_id",
        )

    # ---------------------------------------------------------------- outcomes

    def event_outcomes(self) -> DataFrame:
        """One outcome per distinct event: OK, IGNORED or ERROR with the error."""
        if self.event_types is not None:
            raise ValueError("event outcomes need a replay of every event type")
        def shape(df: DataFrame, event_type, status=None) -> DataFrame:
            st = F.when(F.col("error").isNull(), "OK").otherwise("ERROR") if status is None else status
            return df.select("event_id", event_type.alias("event_type"), "participant_name", st.alias("status"), "error")

        bad = self.checked.where(F.col("defect").isNotNull()).withColumn("error", F.lit("BAD_EVENT"))
        # Two live items may claim one id; a decision on it is still one event.
        decisions = self.decision_outcomes.dropDuplicates(["event_id"])
        parts = [
            shape(bad, F.col("event_type")), shape(self.data_events, F.lit("DATA")), shape(self.code_outcomes, F.lit("CODE")),
            shape(decisions, F.col("event_type"), F.col("status")), shape(self.job_outcomes, F.lit("JOB")),
        ]
        return reduce(DataFrame.unionByName, parts)

    # ----------------------------------------------------------- review times

    def review_turnaround(self, with_owner: bool = False) -> DataFrame:
        """Per accepted version of a collaborator's code item: the first keeper
        decision after it and before the item's next accepted UPDATE or DELETE.

        Versions, deletions and keeper decisions of an id form one stream in
        log order; a version's next element is either its decision or the
        change that ends it, so one ``lead`` per row answers the question.
        """
        keeper = F.lit(self.keeper)
        versions = self.code_outcomes.where(F.col("error").isNull()).select(
            "code_id", POS, "timestamp", "action", "event_id", "name", "owner",
            F.lit(None).cast("string").alias("_decision"),
        )
        decisions = self.well_formed.where(
            F.col("event_type").isin(*schemas.DECISION_TYPES) & (F.col("participant_name") == keeper)
        ).select(
            F.col("uuid").alias("code_id"), _pos().alias(POS), "timestamp",
            F.lit(None).cast("string").alias("action"), F.lit(None).cast("long").alias("event_id"),
            F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("owner"),
            F.when(F.col("event_type") == schemas.APPROVED, "APPROVED").otherwise("REJECTED").alias("_decision"),
        )
        stream = versions.unionByName(decisions).withColumn("_eid", F.col(POS + ".id"))
        stream = stream.withColumn("_here", F.struct("timestamp", "_decision"))
        stream = self._scan(stream, ["code_id"], ["timestamp", "_eid"], [Scan("_next", "prev", "_here")], reverse=True)
        v = stream.where(
            F.col("action").isin("INSERT", "UPDATE") & (F.col("owner") != keeper)
        )
        decided = F.col("_next._decision").isNotNull()
        decided_at = F.when(decided, F.col("_next.timestamp"))
        cols = [
            F.col("event_id").alias("version_event_id"), "code_id", F.col("name").alias("code_name"),
            F.col("timestamp").alias("version_at"), decided_at.alias("decided_at"),
            F.when(decided, F.col("_next._decision")).alias("decision"),
            (T.seconds_between(F.col("timestamp"), decided_at) / F.lit(3600.0)).alias("hours"),
        ]
        if with_owner:
            cols.append(F.col("owner").alias("participant_name"))
        return v.select(*cols)

    def versions_to_review(self) -> DataFrame:
        """Accepted versions of collaborators' code with the version that the
        keeper last decided on: ``version_event_id, base_event_id, code_id, code_name``.

        The base is what was in force under the code id at the keeper's latest
        decision on it before the version; NULL without a decision or if the item
        was deleted then.
        """
        changes = self.code_outcomes.where(F.col("error").isNull()).select(
            "code_id", "timestamp", "event_id", "name", "owner", "action",
            F.struct(F.when(F.col("action") != "DELETE", F.col("event_id")).alias("id")).alias("_version"),
            F.lit(False).alias("_decides"),
        )
        decisions = self.well_formed.where(
            F.col("event_type").isin(*schemas.DECISION_TYPES) & (F.col("participant_name") == self.keeper)
            & F.col("uuid").isNotNull()
        ).select(F.col("uuid").alias("code_id"), "timestamp", "event_id", F.lit(True).alias("_decides"))
        stream = changes.unionByName(decisions, allowMissingColumns=True)
        stream = self._scan(stream, ["code_id"], ORDER, [Scan("_in_force", "last", "_version")])
        stream = stream.withColumn("_decided", F.when(F.col("_decides"), F.struct(F.col("_in_force.id").alias("id"))))
        stream = self._scan(stream, ["code_id"], ORDER, [Scan("_base", "last", "_decided")])
        return stream.where(F.col("action").isin("INSERT", "UPDATE") & (F.col("owner") != self.keeper)).select(
            F.col("event_id").alias("version_event_id"), F.col("_base.id").alias("base_event_id"), "code_id",
            F.col("name").alias("code_name"))
