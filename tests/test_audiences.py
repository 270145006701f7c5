"""Purchases credited to contacts, and overlaps estimated from summaries."""

import duckdb
import pytest
from pyspark.sql import functions as F

from datacollab.entrypoints import matching
from datacollab.operators import attribution
from datacollab.operators import audience_sketches as S
from helpers import data_dir, rows


def stated(sql, root, *names):
    con = duckdb.connect()
    for name in names:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contacts_equal_their_sql(spark, folder):
    root = data_dir(folder)
    expected = stated(attribution.ATTRIBUTE_PURCHASES_SQL, root, "events")
    assert len({r[4] for r in expected}) == 3
    for limit in ("2000000", "0"):  # the second splits every user's sequence
        spark.conf.set("spark.datacollab.scan.hotKeyRows", limit)
        got = rows(matching.attribute_purchases(spark, root))
        spark.conf.unset("spark.datacollab.scan.hotKeyRows")
        assert got == sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in expected), key=repr)


def test_ends_of_the_window_and_ties(spark):
    day = 86_400
    events = [(1, 1, "view", 0), (2, 1, "purchase", 7 * day), (3, 1, "purchase", 7 * day + 1), (4, 2, "click", 50), (5, 2, "view", 50),
              (5, 2, "click", 50), (1, 2, "purchase", 50), (6, 2, "Click", 50), (7, None, "purchase", 50), (8, 2, "purchase", None), (9, None, "view", 50)]
    df = spark.createDataFrame(events, "event_id long, user_id long, event_type string, s long").select(
        "*", F.timestamp_seconds("s").alias("ts"), F.lit(1.0).alias("value"))
    got = {r.event_id: (r.contact_id, r.contact_type, r.seconds) for r in attribution.attribute_purchases(df).collect()}
    assert got == {2: (1, "view", 7 * day), 3: (None,) * 3, 1: (5, "view", 0), 7: (None,) * 3, 8: (None,) * 3}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_estimates_lie_within_their_bound(spark, folder):
    root = data_dir(folder)
    exact = {r[0]: r[1:] for r in stated(S.OVERLAP_BY_CUTOFF_SQL, root, "party_a", "party_b")}
    got = matching.overlap_by_ranking_cutoff(spark, root).collect()
    assert {r.ranking for r in got} == exact.keys()
    for r in got:
        a, b, both = exact[r.ranking]
        assert max(abs(r.a_users - a), abs(r.b_users - b), abs(r.matched_users - both)) <= 0.05 * max(a, b)


def test_parts_merge_into_the_whole(spark):
    party = spark.range(200_000).select(F.concat(F.lit("u"), F.col("id") % 120_000).alias("user"), (F.col("id") % 3).cast("int").alias("ranking"))
    parts = [party.where(f"crc32(user) % 4 = {i}") for i in range(4)]
    summaries = [S.audience_by_ranking(p) for p in parts]
    merged = S.merge_summaries(summaries[0].unionByName(summaries[1]).unionByName(summaries[2]).unionByName(summaries[3]))
    exact = {r.ranking: r.n for r in party.groupBy("ranking").agg(F.countDistinct("user").alias("n")).collect()}
    for r in merged.select("ranking", F.theta_sketch_estimate("sketch").alias("n")).collect():
        assert abs(r.n - exact[r.ranking]) <= 0.05 * exact[r.ranking]
    assert S.overlap_by_cutoff(S.audience_by_ranking(party.limit(0)), S.whole_audience(party)).count() == 0
    whole = S.overlap_by_cutoff(S.audience_by_ranking(party.limit(5)), S.whole_audience(party.limit(0))).collect()
    assert all(r.b_users == r.matched_users == 0 for r in whole) and whole
