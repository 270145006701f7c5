"""Job runs: the runs table and reports from the service's status polls.

A run's latest observation is the one with the greatest ``(observed_at,
observation_id)``; rows sharing an ``observation_id`` are copies.  Per-run
results are aggregations (``max_by``/``min``) with partial aggregation on the
map side, so a run observed many times does not weigh on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datacollab import schemas
from datacollab.functions import time as T
from datacollab.plans import ordered
from datacollab.plans.split_scan import Scan

OBS_ORDER = ("observed_at", "observation_id")
RUN_COLUMNS = ("run_id", "job_id", "state", "observed_at", "run_page_url", "error", "error_trace")


def _order() -> Column:
    return F.struct(*[F.col(c) for c in OBS_ORDER])


def is_terminal(state: Column) -> Column:
    return F.coalesce(state.isin(*schemas.TERMINAL_STATES), F.lit(False))


def distinct_observations(obs: DataFrame) -> DataFrame:
    return obs.dropDuplicates(["observation_id"])


def latest_per_run(obs: DataFrame, columns=RUN_COLUMNS) -> DataFrame:
    """Each run's latest observation, plus its first and last ``observed_at``."""
    cols = [c for c in columns if c != "run_id"]
    g = obs.groupBy("run_id").agg(
        F.max_by(F.struct(*cols), _order()).alias("_l"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
    )
    return g.select("run_id", *[F.col("_l." + c).alias(c) for c in cols], "first_seen", "last_seen")


def poll_run_status(obs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """The runs table at ``as_of``: runs whose latest observation is active
    or was seen in the last ``days`` days (bound inclusive)."""
    cut = T.timestamp_literal(as_of)
    seen = obs.where(F.col("observed_at") <= cut)
    latest = latest_per_run(seen)
    since = F.timestamp_micros(F.unix_micros(cut) - F.lit(days * T.MICROS_PER_DAY))
    keep = ~is_terminal(F.col("state")) | (F.col("observed_at") >= since)
    return latest.where(keep).select(*RUN_COLUMNS)


def active_runs(obs: DataFrame, as_of) -> DataFrame:
    """Runs still pending or running at ``as_of``, first and last seen."""
    cut = T.timestamp_literal(as_of)
    latest = latest_per_run(obs.where(F.col("observed_at") <= cut), ("run_id", "job_id", "state"))
    return latest.where(~is_terminal(F.col("state"))).select("run_id", "job_id", "state", "first_seen", "last_seen")


def job_run_durations(obs: DataFrame) -> DataFrame:
    """Per run: final state, start (first RUNNING), end (latest observation
    when terminal) and duration in seconds."""
    g = obs.groupBy("run_id").agg(
        F.max_by(F.struct("job_id", "state", "observed_at"), _order()).alias("_l"),
        F.min(F.when(F.col("state") == "RUNNING", F.col("observed_at"))).alias("started_at"),
        F.min("observed_at").alias("first_seen"),
    )
    final = F.col("_l.state")
    ended = F.when(is_terminal(final), F.col("_l.observed_at"))
    return g.select(
        "run_id", F.col("_l.job_id").alias("job_id"), final.alias("final_state"), "started_at",
        ended.alias("ended_at"), T.seconds_between(F.col("started_at"), ended).alias("duration_seconds"),
        "first_seen",
    )


def run_state_transitions(obs: DataFrame) -> DataFrame:
    """Counts of each change of state between consecutive observations of a
    run (consecutive equal states merged)."""
    o = distinct_observations(obs).select("run_id", "state", *OBS_ORDER)
    steps = ordered.scan(o, ["run_id"], list(OBS_ORDER), [Scan("from_state", "prev", "state")]).where(
        F.col("from_state").isNotNull() & ~F.col("from_state").eqNullSafe(F.col("state"))
    )
    return steps.groupBy("from_state", F.col("state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("run_id").alias("runs")
    )


def error_class(error: Column) -> Column:
    """The text before the first ':' of an error, without surrounding white space."""
    head = F.substring_index(error, ":", 1)
    return F.regexp_replace(head, "(?U)^\\s+|\\s+$", "")


def top_run_errors(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common error classes by runs, from each run's latest
    observation that carries an error."""
    errs = obs.where(F.col("error").isNotNull()).groupBy("run_id").agg(
        F.max_by("error", _order()).alias("error")
    )
    counts = errs.groupBy(error_class(F.col("error")).alias("error_class")).agg(
        F.countDistinct("run_id").alias("runs")
    )
    top = counts.orderBy(F.col("runs").desc(), F.col("error_class").asc()).limit(k)
    # Ranks only the k rows left after the top-k.
    rank = F.row_number().over(Window.orderBy(F.col("runs").desc(), F.col("error_class").asc()))
    return top.select(rank.cast("int").alias("rank"), "error_class", "runs")


def first_job_request(jobs: DataFrame, columns) -> DataFrame:
    """Per job id (``uuid``), the named columns of its request with the
    smallest event_id."""
    g = jobs.groupBy(F.col("uuid").alias("job_id")).agg(
        F.min_by(F.struct(*columns), F.col("event_id")).alias("_j")
    )
    return g.select("job_id", *[F.col("_j." + c).alias(c) for c in columns])


def run_duration_quantiles(durations: DataFrame, jobs: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 95th percentile of successful run durations per
    compute size, with exact run counts."""
    ok = durations.where((F.col("final_state") == "SUCCESS") & F.col("duration_seconds").isNotNull())
    j = ok.join(first_job_request(jobs, ["compute"]), "job_id")
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    g = j.groupBy("compute").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
    return g.select("compute", "runs", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))


def runs_per_participant_daily(durations: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per UTC day of a run's first observation and submitting participant:
    runs by final outcome."""
    who = first_job_request(jobs, ["participant_name"])
    j = durations.join(who, "job_id", "left").withColumn("day", T.utc_date("first_seen"))
    s = F.col("final_state")
    return j.groupBy("day", "participant_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(s == "SUCCESS", True)).alias("succeeded"),
        F.count(F.when(s.isin(*schemas.FAILED_STATES), True)).alias("failed"),
        F.count(F.when(s == "CANCELED", True)).alias("canceled"),
        F.count(F.when(~is_terminal(s), True)).alias("active"),
    )


def job_outcomes(jobs: DataFrame, obs: DataFrame) -> DataFrame:
    """Per admitted job: distinct runs observed for it, and the final state of
    the run whose latest observation is the latest."""
    per_run = obs.groupBy("run_id").agg(
        F.max_by(F.col("state"), _order()).alias("_final"),
        F.max(_order()).alias("_last"),
    )
    pairs = obs.select("job_id", "run_id").distinct().join(per_run, "run_id")
    per_job = pairs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by(F.col("_final"), F.col("_last")).alias("last_state"),
    )
    j = jobs.select("job_id", "code_id", "participant_name").join(per_job, "job_id", "left")
    return j.select("job_id", "code_id", "participant_name",
                    F.coalesce("runs", F.lit(0)).cast("long").alias("runs"), "last_state")


def never_started(jobs: DataFrame, seen: DataFrame, wait_minutes: int = 60) -> DataFrame:
    """Admitted jobs without a run, submitted ``wait_minutes`` or more before the
    latest observation in ``seen`` (``job_id, observed_at``); none without observations."""
    latest = seen.agg(F.max(F.unix_micros("observed_at"))).first()[0]
    before = F.lit(None if latest is None else latest - wait_minutes * 60 * T.MICROS_PER_SECOND).cast("long")
    return jobs.where(F.unix_micros("submitted_timestamp") <= before).join(seen.select("job_id"), "job_id", "left_anti").select(
        "event_id", "job_id", "job_name", "participant_name", "code_id", "submitted_timestamp")


# Per run: final state, start, end and duration, as SQL over the observations.
JOB_RUN_DURATIONS_SQL = """
WITH obs AS (SELECT DISTINCT * FROM run_observations),
last AS (
  SELECT run_id, arg_max(job_id, (observed_at, observation_id)) AS job_id,
         arg_max(state, (observed_at, observation_id)) AS final_state,
         max(observed_at) AS last_seen,
         min(CASE WHEN state = 'RUNNING' THEN observed_at END) AS started_at
    FROM obs GROUP BY run_id
)
SELECT run_id, job_id, final_state, started_at,
       CASE WHEN final_state IN ('SUCCESS','FAILED','CANCELED','TIMEDOUT','INTERNAL_ERROR') THEN last_seen END AS ended_at,
       date_diff('microsecond', started_at,
                 CASE WHEN final_state IN ('SUCCESS','FAILED','CANCELED','TIMEDOUT','INTERNAL_ERROR') THEN last_seen END
       ) / 1e6 AS duration_seconds
  FROM last
"""

# Counts of state changes between consecutive observations of a run, as SQL.
RUN_STATE_TRANSITIONS_SQL = """
WITH obs AS (SELECT DISTINCT run_id, observation_id, state, observed_at FROM run_observations),
steps AS (
  SELECT run_id, lag(state) OVER (PARTITION BY run_id ORDER BY observed_at, observation_id) AS from_state,
         state AS to_state
    FROM obs
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT run_id) AS runs
  FROM steps WHERE from_state IS NOT NULL AND from_state <> to_state
 GROUP BY from_state, to_state
"""

# Runs whose latest observation up to 2024-07-01 is still pending or running.
ACTIVE_RUNS_SQL = """
WITH obs AS (SELECT DISTINCT * FROM run_observations WHERE observed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
last AS (
  SELECT run_id, arg_max(job_id, (observed_at, observation_id)) AS job_id,
         arg_max(state, (observed_at, observation_id)) AS state,
         min(observed_at) AS first_seen, max(observed_at) AS last_seen
    FROM obs GROUP BY run_id
)
SELECT * FROM last WHERE state NOT IN ('SUCCESS','FAILED','CANCELED','TIMEDOUT','INTERNAL_ERROR')
"""

# The runs table at 2024-07-01: runs whose latest observation is active or
# at most 30 days old, as SQL.
POLL_RUN_STATUS_SQL = """
WITH obs AS (SELECT DISTINCT * FROM run_observations WHERE observed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
last AS (
  SELECT run_id, job_id, state, observed_at, run_page_url, error, error_trace FROM obs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY observed_at DESC, observation_id DESC) = 1
)
SELECT * FROM last
 WHERE state NOT IN ('SUCCESS','FAILED','CANCELED','TIMEDOUT','INTERNAL_ERROR')
    OR observed_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 30 DAY
"""
