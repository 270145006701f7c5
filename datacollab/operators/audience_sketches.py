"""Overlap of two audiences from summaries that hold no users.

Each party summarises its own table in Theta sketches of hashed users, which can
be stored, exchanged and merged.  Sketches keep 32,768 hashes, so the estimates
of a few audiences stay within 5% of the larger one with near certainty (their
standard error is below 0.8%); smaller audiences are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_HASHES = 15


def _sketch() -> Column:
    # A hash stands for the user: sketches of texts would leave out the empty one.
    return F.theta_sketch_agg(F.xxhash64("user"), LOG_HASHES).alias("sketch")


def audience_by_ranking(party: DataFrame) -> DataFrame:
    """One party's summary: a sketch of the users of each ``ranking``; NULL users and rankings don't count."""
    return party.where(F.col("user").isNotNull() & F.col("ranking").isNotNull()).groupBy("ranking").agg(_sketch())


def whole_audience(party: DataFrame) -> DataFrame:
    """The other party's summary: one sketch of all its users."""
    return party.where(F.col("user").isNotNull()).agg(_sketch())


def merge_summaries(parts: DataFrame) -> DataFrame:
    """The summary of a whole table from those of its parts."""
    return parts.groupBy(*[c for c in parts.columns if c != "sketch"]).agg(F.theta_union_agg("sketch", LOG_HASHES).alias("sketch"))


def overlap_by_cutoff(by_ranking: DataFrame, other: DataFrame) -> DataFrame:
    """Per ranking, estimates of the users up to it, the other party's users and those in both.

    Reads the two stored summaries only.  The sketches of all rankings up to each
    one are merged in a window over one row per ranking.
    """
    audience = other.first()
    whole = F.lit(bytes(audience["sketch"]))
    upto = F.theta_union_agg("sketch", LOG_HASHES).over(Window.orderBy("ranking").rowsBetween(Window.unboundedPreceding, 0))
    return by_ranking.select("ranking", upto.alias("sketch")).select(
        "ranking", *[F.theta_sketch_estimate(s).cast("double").alias(name) for name, s in (
            ("a_users", F.col("sketch")), ("b_users", whole), ("matched_users", F.theta_intersection("sketch", whole)))])


# The exact counts, as SQL.
OVERLAP_BY_CUTOFF_SQL = """
WITH a AS (SELECT "user", min(ranking) AS ranking FROM party_a WHERE "user" IS NOT NULL AND ranking IS NOT NULL GROUP BY 1),
     b AS (SELECT DISTINCT "user" FROM party_b WHERE "user" IS NOT NULL),
     cut AS (SELECT DISTINCT ranking FROM party_a WHERE ranking IS NOT NULL)
SELECT cut.ranking, count(a."user") AS a_users, (SELECT count(*) FROM b) AS b_users, count(b."user") AS matched_users
  FROM cut LEFT JOIN a ON a.ranking <= cut.ranking LEFT JOIN b ON a."user" = b."user" GROUP BY cut.ranking
"""
