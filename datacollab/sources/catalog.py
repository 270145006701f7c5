"""Catalog set-up: databases, attached tables, participant onboarding and
additive schema upgrades of the control tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from datacollab import schemas
from datacollab.sources.results import _fs, has_data

BUCKET_PATTERN = r"^gs://.+"


def attach_table(spark: SparkSession, name: str, path: str, format: str = "parquet",
                 schema: StructType | None = None) -> DataFrame:
    """Make the files at ``path`` queryable as ``name``; safe to repeat.

    An empty folder gets an empty table of ``schema`` first, since Spark cannot
    infer a schema from nothing.
    """
    if schema is not None and not has_data(spark, path):
        spark.createDataFrame([], schema).write.format(format).mode("ignore").save(path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) USING {format} LOCATION :loc",
        args={"t": name, "loc": path},
    )
    return spark.table(name)


def onboarding_plan(participants: DataFrame) -> DataFrame:
    """The objects each participant needs: their own database at
    ``<bucket>/input``, the ``control`` database at ``<bucket>/control`` and
    the control tables at ``<bucket>/control/<table>``."""
    bucket = F.regexp_replace("bucket", "/+$", "")
    base = participants.select("participant_name", bucket.alias("_b"))
    objects = [
        F.struct(F.lit("database").alias("object"), F.col("participant_name").alias("name"),
                 F.concat(F.col("_b"), F.lit("/input")).alias("location")),
        F.struct(F.lit("database").alias("object"), F.lit("control").alias("name"),
                 F.concat(F.col("_b"), F.lit("/control")).alias("location")),
        *[
            F.struct(F.lit("table").alias("object"), F.lit(f"control.{t}").alias("name"),
                     F.concat(F.col("_b"), F.lit(f"/control/{t}")).alias("location"))
            for t in schemas.CONTROL_TABLES
        ],
    ]
    return base.select("participant_name", F.explode(F.array(*objects)).alias("o")).select(
        "participant_name", "o.object", "o.name", "o.location"
    )


def ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def onboard(spark: SparkSession, participant: str, bucket: str, root: str | None = None,
            own_database: str | None = None, control_database: str = "control") -> None:
    """Create one participant's folders, databases and control tables if absent.

    ``bucket`` must be a ``gs://`` URL.  ``root``, when given, is where the
    bucket's folders are made instead (a mount point or a test folder).  The
    participant's own database is named after them unless ``own_database``
    says otherwise.  Every step is "if absent", so repeating changes nothing.
    """
    if not re.match(BUCKET_PATTERN, bucket or ""):
        raise ValueError(f"bucket must be a gs:// URL, got {bucket!r}")
    base = (root or bucket).rstrip("/")
    for folder in schemas.BUCKET_FOLDERS:
        fs, p = _fs(spark, f"{base}/{folder}")
        fs.mkdirs(p)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:d) LOCATION :loc",
              args={"d": own_database or participant, "loc": f"{base}/input"})
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:d) LOCATION :loc",
              args={"d": control_database, "loc": f"{base}/control"})
    for name, schema in schemas.CONTROL_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) ({ddl(schema)}) USING parquet LOCATION :loc",
            args={"t": f"{control_database}.{name}", "loc": f"{base}/control/{name}"},
        )


def evolve_schema(spark: SparkSession, table: str, columns: dict[str, str]) -> DataFrame:
    """Add each missing nullable column to ``table``, one check per column;
    existing rows read NULL in them.  Safe to repeat."""
    for name, type_ in columns.items():
        if name not in spark.table(table).columns:
            spark.sql(f"ALTER TABLE IDENTIFIER(:t) ADD COLUMNS (`{name}` {type_})", args={"t": table})
    spark.catalog.refreshTable(table)
    return spark.table(table)


RUNS_UPGRADE = {"error": "string", "error_trace": "string"}
CODE_UPGRADE = {"default_parameters": "string"}


def catalog_snapshot(spark: SparkSession, databases: list[str] | None = None) -> DataFrame:
    """The metastore's tables as ``(table_name, location, format, columns)``,
    the input dataset registration checks join against.

    Built from catalog metadata only (one listing per database and one
    description per table, no data is read); temporary views are skipped.
    """
    rows = []
    names = databases if databases is not None else [d.name for d in spark.catalog.listDatabases()]
    for db in names:
        for t in spark.catalog.listTables(db):
            if t.isTemporary or t.tableType == "VIEW":
                continue
            full = f"{db}.{t.name}"
            cols = [(c.name, c.dataType) for c in spark.catalog.listColumns(full)]
            info = {r["col_name"]: r["data_type"] for r in spark.sql(
                "DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": full}).collect()}
            rows.append((full, info.get("Location"), (info.get("Provider") or "").lower() or None, cols))
    return spark.createDataFrame(rows, schemas.CATALOG_SCHEMA)
