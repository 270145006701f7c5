"""Matching two parties' tables on the user key, and reports about the match.

The match is an inner equi-join: values compare exactly (case and white
space matter, '' matches ''), NULL never matches, and repeated users multiply.
A placeholder id can hold a large share of one side's rows, so:

* reports that only count (overlap sizes, hot keys, per-ranking summaries)
  aggregate each side to one row per user first and join those, which turns
  a product of rows into a product of counts and never materialises it;
* the row-level match splits the users that are heavy on either side off from
  the rest and salts them, so their output rows spread over many tasks
  (see :mod:`datacollab.plans.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datacollab.plans import skew

MATCH_COLUMNS = ("user", "ranking", "second_ranking")


def match_datasets(left: DataFrame, right: DataFrame, on: str = "user",
                   columns=MATCH_COLUMNS, hot_key_rows: int | None = None) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``on``, projected to ``columns``.

    Only the columns named are read; heavy keys are salted (``hot_key_rows``
    sets the per-key row count above which a key counts as heavy).
    """
    lcols = [c for c in columns if c in left.columns]
    rcols = [c for c in columns if c in right.columns and c != on]
    if on not in left.columns or on not in right.columns:
        # Selecting a missing "user" column would silently give current_user().
        raise ValueError(f"both sides need a {on!r} column")
    l = left.select(*dict.fromkeys([on, *lcols]))
    r = right.select(on, *rcols)
    joined = skew.salted_equi_join(l, r, on, hot_key_rows=hot_key_rows)
    return joined.select(*columns)


# The match as one statement over two named tables.
MATCH_SQL = """
SELECT l.user, l.ranking, r.second_ranking
FROM IDENTIFIER(:left_table) AS l
INNER JOIN IDENTIFIER(:right_table) AS r ON l.user = r.user
"""


def match_view(spark, view: str, left_table: str, right_table: str) -> DataFrame:
    """The match written as SQL over two tables, published as a temporary view."""
    spark.sql(MATCH_SQL, args={"left_table": left_table, "right_table": right_table}).createOrReplaceTempView(view)
    return spark.table(view)


def _per_user(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("user").isNotNull()).groupBy("user").agg(F.count(F.lit(1)).alias(name))


def match_overlap_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct users of each side, users on both, and rows the match yields."""
    ca, cb = _per_user(a, "_na"), _per_user(b, "_nb")
    both = ca.join(cb, "user", "full")
    return both.agg(
        F.count("_na").alias("a_users"),
        F.count("_nb").alias("b_users"),
        F.count(F.when(F.col("_na").isNotNull() & F.col("_nb").isNotNull(), True)).alias("matched_users"),
        F.coalesce(F.sum(F.col("_na") * F.col("_nb")), F.lit(0)).cast("long").alias("match_rows"),
    )


def approx_match_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Estimates of the two audiences and their overlap from 64-bit hashes of the users.

    Only distinct hashes are shuffled, once for both tables, each with the
    sides it was seen on.  Users are confused only where their hashes collide,
    so the error stays far below one in a thousand however small the overlap.
    """
    seen = a.select("user", F.lit(1).alias("side")).unionByName(b.select("user", F.lit(2).alias("side")))
    users = seen.where(F.col("user").isNotNull()).groupBy(F.xxhash64("user").alias("hash")).agg(F.bit_or("side").alias("sides"))
    return users.agg(*[F.count_if(F.col("sides").bitwiseAND(sides) == sides).cast("double").alias(name)
                       for name, sides in (("a_users", 1), ("b_users", 2), ("matched_users", 3))])


def hot_match_keys(a: DataFrame, b: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users producing the most match rows (ties by user)."""
    pairs = _per_user(a, "_na").join(_per_user(b, "_nb"), "user")
    counts = pairs.select("user", (F.col("_na") * F.col("_nb")).cast("long").alias("match_rows"))
    top = counts.orderBy(F.col("match_rows").desc(), F.col("user").asc()).limit(k)
    # The window ranks the k rows left after the top-k, never the full table.
    rank = F.row_number().over(Window.orderBy(F.col("match_rows").desc(), F.col("user").asc()))
    return top.select(rank.cast("int").alias("rank"), "user", "match_rows")


def party_key_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Quality of the user key of one party's table, as one row.

    ``padded`` means non-empty with leading or trailing Unicode white space;
    ``repeated_rows`` counts rows beyond the first of each distinct row, NULLs
    comparing equal.
    """
    u = F.col("user")
    padded = (u != "") & u.rlike("(?U)^\\s|\\s$")
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(u.isNull(), True)).alias("null_users"),
        F.count(F.when(u == "", True)).alias("empty_users"),
        F.count(F.when(padded, True)).alias("padded_users"),
        F.count(F.when(u.rlike("\\p{Lu}"), True)).alias("upper_users"),
        F.countDistinct(u).alias("distinct_users"),
        F.countDistinct(F.struct(*df.columns)).alias("_distinct_rows"),
    )
    return stats.select(
        F.lit(table_name).alias("table_name"), "rows", "null_users", "empty_users", "padded_users",
        "upper_users", "distinct_users", (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
    )


def match_ranking_summary(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per first-party ranking: matched users, match rows and the mean second
    ranking, from per-user aggregates of each side."""
    ca = a.where(F.col("user").isNotNull()).groupBy("user", "ranking").agg(F.count(F.lit(1)).alias("_na"))
    cb = b.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("_nb"),
        F.count("second_ranking").alias("_cb"),
        F.sum(F.col("second_ranking").cast("long")).alias("_sb"),
    )
    j = ca.join(cb, "user")
    g = j.groupBy("ranking").agg(
        F.countDistinct("user").alias("users"),
        F.sum(F.col("_na") * F.col("_nb")).cast("long").alias("rows"),
        F.sum(F.col("_na") * F.col("_cb")).alias("_n"),
        F.sum(F.col("_na") * F.col("_sb")).alias("_s"),
    )
    return g.select(
        "ranking", "users", "rows",
        F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).alias("avg_second_ranking"),
    )


def match_result_changes(kept: DataFrame) -> DataFrame:
    """Rows that each run of a job added to or removed from its output path.

    ``kept`` holds what the path held after each run.  Every distinct row
    counts for its own run and against the next one; what is left over is the
    change, so one aggregation compares all runs with the ones before them.
    """
    job, row = ["output", "job_id"], ["user", "ranking", "second_ranking"]
    copies = kept.groupBy(*job, "run_id", *row).agg(F.count(F.lit(1)).alias("n"))
    in_turn = Window.partitionBy(*job).orderBy("run_id")
    runs = kept.select(*job, "run_id").distinct().select(
        *job, "run_id", F.lag("run_id").over(in_turn).alias("before"), F.lead("run_id").over(in_turn).alias("after"))
    own = F.struct(F.col("run_id").alias("run"), F.col("before").alias("previous"), F.col("n").alias("change"))
    next_one = F.struct(F.col("after").alias("run"), F.col("run_id").alias("previous"), (-F.col("n")).alias("change"))
    counted = copies.join(runs, [*job, "run_id"]).select(*job, *row, F.explode(F.array(own, next_one)).alias("c")).where(
        "c.run IS NOT NULL AND c.previous IS NOT NULL")
    total = counted.groupBy(*job, F.col("c.run").alias("run_id"), F.col("c.previous").alias("previous_run_id"), *row).agg(
        F.sum("c.change").alias("change")).where("change != 0")
    return total.select(*job, "run_id", "previous_run_id", *row,
                        F.when(F.col("change") > 0, "ADDED").otherwise("REMOVED").alias("change"),
                        F.abs("change").alias("copies"))


def rows_of_present_users(results: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``results`` whose user is in both parties' tables; NULL users are in neither."""
    present = a.select("user").distinct().join(b.select("user").distinct(), "user", "left_semi")
    return results.join(present, "user", "left_semi").select(*results.columns)


# Rows of kept results whose users are still in both parties' tables, as SQL.
PRESENT_ROWS_SQL = """
SELECT * FROM kept_results
 WHERE "user" IN (SELECT "user" FROM party_a) AND "user" IN (SELECT "user" FROM party_b)
"""

# What readers of each output find after its last run, as SQL.
CURRENT_RESULTS_SQL = """
SELECT * FROM kept_results k
 WHERE run_id = (SELECT max(run_id) FROM kept_results o WHERE o.output = k.output)
"""

# Overlap of the two parties' audiences and the size of their match, as SQL.
MATCH_OVERLAP_COUNTS_SQL = """
WITH a AS (SELECT user, count(*) AS n FROM party_a WHERE user IS NOT NULL GROUP BY user),
     b AS (SELECT user, count(*) AS n FROM party_b WHERE user IS NOT NULL GROUP BY user)
SELECT (SELECT count(*) FROM a) AS a_users, (SELECT count(*) FROM b) AS b_users,
       (SELECT count(*) FROM a JOIN b USING (user)) AS matched_users,
       (SELECT coalesce(sum(a.n * b.n), 0) FROM a JOIN b USING (user)) AS match_rows
"""

# The ten users producing the most match rows, as SQL.
HOT_MATCH_KEYS_SQL = """
WITH a AS (SELECT user, count(*) AS n FROM party_a WHERE user IS NOT NULL GROUP BY user),
     b AS (SELECT user, count(*) AS n FROM party_b WHERE user IS NOT NULL GROUP BY user),
     m AS (SELECT user, a.n * b.n AS match_rows FROM a JOIN b USING (user))
SELECT CAST(row_number() OVER (ORDER BY match_rows DESC, user) AS INTEGER) AS rank, user, match_rows
  FROM m ORDER BY match_rows DESC, user LIMIT 10
"""

# The match summarised per first-party ranking, as SQL over the row-level match.
MATCH_RANKING_SUMMARY_SQL = """
WITH m AS (SELECT a.user, a.ranking, b.second_ranking FROM party_a a JOIN party_b b ON a.user = b.user)
SELECT ranking, count(DISTINCT user) AS users, count(*) AS rows, avg(second_ranking) AS avg_second_ranking
  FROM m GROUP BY ranking
"""

# What each run changed at its output path, as SQL over the rows of both runs.
MATCH_RESULT_CHANGES_SQL = """
WITH runs AS (SELECT output, job_id, run_id, lag(run_id) OVER (PARTITION BY output, job_id ORDER BY run_id) AS previous_run_id
                FROM (SELECT DISTINCT output, job_id, run_id FROM kept_results)),
     compared AS (SELECT r.*, k."user", k.ranking, k.second_ranking, CASE WHEN k.run_id = r.run_id THEN 1 ELSE -1 END AS n
                FROM runs r JOIN kept_results k
                  ON k.output = r.output AND k.job_id = r.job_id AND k.run_id IN (r.run_id, r.previous_run_id)
               WHERE r.previous_run_id IS NOT NULL)
SELECT output, job_id, run_id, previous_run_id, "user", ranking, second_ranking,
       CASE WHEN sum(n) > 0 THEN 'ADDED' ELSE 'REMOVED' END AS change, CAST(abs(sum(n)) AS BIGINT) AS copies
  FROM compared GROUP BY output, job_id, run_id, previous_run_id, "user", ranking, second_ranking HAVING sum(n) != 0
"""
