"""Jobs on results that stay in storage after their run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datacollab.entrypoints.common import output_folder, table
from datacollab.operators import matching
from datacollab.sources.versions import ResultVersions, publish_results


def publish_result_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publishes every kept result at its output and returns what readers find there."""
    return publish_results(table(spark, root, "kept_results"), store or output_folder(spark, "published"))


def purge_departed_users(spark: SparkSession, root: str) -> DataFrame:
    """Stores all kept results, then removes the rows of users who left either party.

    The purged results are complete before they replace the stored ones, whose
    files are deleted last, so a purge that stops midway loses nothing and can
    be repeated.
    """
    stored = ResultVersions(spark, output_folder(spark, "kept-results"))
    stored.publish(table(spark, root, "kept_results"), run_id=1)
    present = matching.rows_of_present_users(stored.read(), table(spark, root, "party_a"), table(spark, root, "party_b"))
    stored.publish(present, run_id=2)
    stored.remove_replaced()
    return stored.read()
