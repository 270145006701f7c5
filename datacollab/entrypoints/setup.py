"""Set-up jobs: onboarding participants and upgrading control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datacollab.entrypoints.common import output_folder, table
from datacollab.sources import catalog


def onboard_participant(spark: SparkSession, root: str, bucket_root: str | None = None) -> DataFrame:
    """Create every participant's folders, databases and control tables.

    Folders are made under ``bucket_root`` (default: a new work folder), one
    sub-folder per participant standing in for their bucket; each
    participant's control database is named ``<participant>_control`` so
    that all of them fit in one catalog.  Returns the objects each
    participant has, named and located as in their own workspace.
    """
    participants = table(spark, root, "participants")
    base = (bucket_root or output_folder(spark, "buckets")).rstrip("/")
    for r in participants.select("participant_name", "bucket").toLocalIterator():
        catalog.onboard(
            spark, r["participant_name"], r["bucket"], root=f"{base}/{r['participant_name']}",
            control_database=f"{r['participant_name']}_control",
        )
    return catalog.onboarding_plan(participants)


def upgrade_control_tables(spark: SparkSession, root: str) -> DataFrame:
    """Bring older runs and code tables up to the current columns in place.

    The older tables are built from ``run_observations`` without its error
    columns and ``code_items`` without ``default_parameters``, stored, and
    altered with one check per missing column.  Returns the upgraded runs table.
    """
    obs = table(spark, root, "run_observations")
    code = table(spark, root, "code_items")
    base = output_folder(spark, "upgrade")
    suffix = base.rsplit("-", 1)[-1]
    tables = {
        f"runs_{suffix}": (obs.drop("error", "error_trace"), catalog.RUNS_UPGRADE),
        f"code_{suffix}": (code.drop("default_parameters"), catalog.CODE_UPGRADE),
    }
    for name, (df, columns) in tables.items():
        path = f"{base}/{name}"
        df.write.mode("errorifexists").parquet(path)
        catalog.attach_table(spark, name, path)
        catalog.evolve_schema(spark, name, columns)
    return spark.table(f"runs_{suffix}")
