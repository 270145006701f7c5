"""Match jobs over two parties' tables and reports about the match."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from datacollab.entrypoints.common import output_folder, table, write_table
from datacollab.operators import attribution, audience_sketches, computations, matching
from datacollab.sources.results import overwrite_result


def _parties(spark, root):
    return table(spark, root, "party_a"), table(spark, root, "party_b")


def match_job(party_a: DataFrame, party_b: DataFrame) -> DataFrame:
    """The approved match code: users present in both parties' tables."""
    return matching.match_datasets(party_a, party_b)


def run_match_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run the match as a job appending to its output path; returns the rows
    this run appended."""
    a, b = _parties(spark, root)
    params = json.dumps({"output": output or output_folder(spark, "match-output")})
    return computations.run_transform(match_job, {"party_a": a, "party_b": b}, params)


def run_sql_match_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The match as SQL steps, inserted into a table at the output path."""
    a, b = _parties(spark, root)
    a.createOrReplaceTempView("party_a")
    b.createOrReplaceTempView("party_b")
    out = output or output_folder(spark, "sql-match-output")
    params = json.dumps({"output": out})
    table_name = "match_result_" + out.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    return computations.run_sql_steps(
        spark, computations.MATCH_STEPS, params, table_name,
        args={"left_table": "party_a", "right_table": "party_b"},
    )


def overwrite_match_result(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    a, b = _parties(spark, root)
    params = json.dumps({"output": output or output_folder(spark, "match-overwrite")})
    return computations.run_transform(match_job, {"party_a": a, "party_b": b}, params, mode="overwrite")


def merge_match_result(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Upsert the fresh match into the earlier result found at the output
    path (the ``prior_output`` table is placed there first)."""
    a, b = _parties(spark, root)
    out = output or output_folder(spark, "match-merge")
    overwrite_result(table(spark, root, "prior_output"), out)
    params = json.dumps({"output": out})
    return computations.run_transform(
        match_job, {"party_a": a, "party_b": b}, params, mode="merge", merge_key="user"
    )


def match_overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_overlap_counts(*_parties(spark, root))


def approx_match_overlap(spark: SparkSession, root: str) -> DataFrame:
    return matching.approx_match_overlap(*_parties(spark, root))


def match_result_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each rerun of a job changed at its output path."""
    return matching.match_result_changes(table(spark, root, "kept_results"))


def hot_match_keys(spark: SparkSession, root: str) -> DataFrame:
    return matching.hot_match_keys(*_parties(spark, root))


def party_key_quality(spark: SparkSession, root: str) -> DataFrame:
    a, b = _parties(spark, root)
    return matching.party_key_quality(a, "party_a").unionByName(matching.party_key_quality(b, "party_b"))


def match_ranking_summary(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_ranking_summary(*_parties(spark, root))


def overlap_by_ranking_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """How the overlap grows with a ranking cut-off, from the summary that each party stores of its table."""
    a, b = _parties(spark, root)
    summaries = output_folder(spark, "audience-summaries")
    return audience_sketches.overlap_by_cutoff(
        write_table(audience_sketches.audience_by_ranking(a), f"{summaries}/party_a"),
        write_table(audience_sketches.whole_audience(b), f"{summaries}/party_b"))


def attribute_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the ad contact that came before it."""
    return attribution.attribute_purchases(table(spark, root, "events"))
