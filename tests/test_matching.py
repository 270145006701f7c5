"""The match of two parties' tables and the reports over it."""

import pandas as pd
import pytest

from datacollab.operators import matching
from datacollab.plans import skew
from helpers import data_dir, load, records, rows

A_DDL, B_DDL = "user string, ranking int", "user string, second_ranking int"


def fixture_parties(spark):
    a = spark.createDataFrame([("u1", 1), ("u2", 2), ("u2", 3), ("u3", 4), (None, 5), ("", 6)], A_DDL)
    b = spark.createDataFrame([("u2", 20), ("u2", 21), ("u3", None), ("u4", 40), (None, 50), ("U1", 60), ("", 7),
                               (" u1", 8)], B_DDL)
    return a, b


def brute_match(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    a, b = a[a["user"].notna()], b[b["user"].notna()]
    return a.merge(b, on="user")[["user", "ranking", "second_ranking"]]


def test_match_exact_semantics(spark):
    a, b = fixture_parties(spark)
    got = rows(matching.match_datasets(a, b))
    assert got == sorted([("u2", 2, 20), ("u2", 2, 21), ("u2", 3, 20), ("u2", 3, 21), ("u3", 4, None), ("", 6, 7)],
                         key=repr)


def test_salted_join_equals_plain_join(spark):
    # A heavy key on the right (many rows) and one heavy on both sides.
    a = spark.createDataFrame([("hot", i) for i in range(3)] + [("both", i) for i in range(40)]
                              + [(f"u{i}", i) for i in range(50)] + [(None, 1)], A_DDL)
    b = spark.createDataFrame([("hot", i) for i in range(200)] + [("both", i) for i in range(30)]
                              + [(f"u{i % 70}", i) for i in range(100)] + [(None, 2)], B_DDL)
    salted = skew.salted_equi_join(a, b, "user", hot_key_rows=25, salts=7)
    assert rows(salted) == rows(a.join(b, "user"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_equal_brute_force(spark, folder):
    root = data_dir(folder)
    pa, pb = load(root, "party_a"), load(root, "party_b")
    a, b = spark.read.parquet(f"{root}/party_a.parquet"), spark.read.parquet(f"{root}/party_b.parquet")
    m = brute_match(pa, pb)
    assert rows(matching.match_datasets(a, b, hot_key_rows=50)) == records(m, ["user", "ranking", "second_ranking"])

    ua, ub = set(pa["user"].dropna()), set(pb["user"].dropna())
    c = matching.match_overlap_counts(a, b).first()
    assert (c["a_users"], c["b_users"], c["matched_users"], c["match_rows"]) == (len(ua), len(ub), len(ua & ub), len(m))

    approx = matching.approx_match_overlap(a, b).first()
    for k, exact in (("a_users", len(ua)), ("b_users", len(ub)), ("matched_users", len(ua & ub))):
        assert abs(approx[k] - exact) <= 0.05 * exact

    per_user = m.groupby("user").size().reset_index(name="match_rows")
    per_user = per_user.sort_values(["match_rows", "user"], ascending=[False, True]).head(10)
    hot = matching.hot_match_keys(a, b).orderBy("rank").collect()
    assert [(r["user"], r["match_rows"]) for r in hot] == list(per_user.itertuples(index=False, name=None))
    assert [r["rank"] for r in hot] == list(range(1, len(hot) + 1))

    summ = rows(matching.match_ranking_summary(a, b))
    exp = []
    for rank, g in m.groupby("ranking", dropna=False):
        sr = g["second_ranking"].dropna()
        exp.append((None if pd.isna(rank) else int(rank), g["user"].nunique(), len(g),
                    round(float(sr.astype(float).mean()), 6) if len(sr) else None))
    assert summ == sorted(exp, key=repr)


def test_overlap_estimate_of_a_small_overlap(spark):
    a = spark.range(2_000_000).selectExpr("concat('a', id) AS user", "1 AS ranking").unionByName(
        spark.range(1000).selectExpr("concat('both', id) AS user", "1 AS ranking"))
    b = spark.range(2_000_000).selectExpr("concat('b', id) AS user", "1 AS second_ranking").unionByName(
        spark.range(1000).selectExpr("concat('both', id) AS user", "1 AS second_ranking"))
    assert abs(matching.approx_match_overlap(a, b).first()["matched_users"] - 1000) <= 50
    few = spark.createDataFrame([("",), ("x",), (None,)], "user string")
    assert tuple(matching.approx_match_overlap(few, few).first()) == (2.0, 2.0, 2.0)


def test_changes_between_runs(spark):
    """Made-up runs: a row changes, a copy is added, NULL equals NULL, run 3 repeats run 2."""
    first, second = [("u", 1, 1), ("v", 1, None), (None, 1, 1)], [("u", 2, 1), ("v", 1, None), ("v", 1, None), (None, 1, 1)]
    kept = spark.createDataFrame([("/o", "j", run, *r) for run, held in ((1, first), (5, second), (6, second)) for r in held],
                                 "output string, job_id string, run_id long, user string, ranking int, second_ranking int")
    assert rows(matching.match_result_changes(kept), ["run_id", "previous_run_id", "user", "ranking", "change", "copies"]) == [
        (5, 1, "u", 1, "REMOVED", 1), (5, 1, "u", 2, "ADDED", 1), (5, 1, "v", 1, "ADDED", 1)]


def test_key_quality(spark):
    a = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), (None, 1), ("", 2), (" b", 3), ("c　", 4),
                               ("Ab", 5), ("É", 6)], A_DDL)
    r = matching.party_key_quality(a, "party_a").first().asDict()
    assert r == {"table_name": "party_a", "rows": 9, "null_users": 2, "empty_users": 1, "padded_users": 2,
                 "upper_users": 2, "distinct_users": 6, "repeated_rows": 2}
