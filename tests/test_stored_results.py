"""Published results: complete at any moment, kept by run, and never silently undone."""

import os

import duckdb
import pytest

from datacollab.entrypoints import stored_results
from datacollab.operators import matching
from helpers import data_dir, rows


def stated(sql, root):
    con = duckdb.connect()
    for name in ("kept_results", "party_a", "party_b"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return sorted(con.execute(sql).fetchall(), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_equal_their_sql(spark, folder):
    root = data_dir(folder)
    assert rows(stored_results.publish_result_versions(spark, root)) == stated(matching.CURRENT_RESULTS_SQL, root)
    assert rows(stored_results.purge_departed_users(spark, root)) == stated(matching.PRESENT_ROWS_SQL, root)
