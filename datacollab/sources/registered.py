"""Datasets opened by what was registered about them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from datacollab import schemas, session
from datacollab.sources.tables import scan_dataset

# Avro files are read by this class where the avro package isn't registered by name.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def parse_schema_text(text: str) -> StructType:
    """The columns of a registered schema text such as ``user:string, price:decimal(10, 2)``.

    A comma inside brackets belongs to a type.  Names may hold any character but
    a colon and are kept as they are.
    """
    columns, depth, start = [], 0, 0
    for i, c in enumerate(text + ","):
        depth += (c in "<(") - (c in ">)")
        if c == "," and not depth and text[start:i].strip():
            name, _, data_type = text[start:i].removeprefix(" ").partition(":")
            if not data_type:
                raise ValueError(f"no type for column {name!r} in schema {text!r}")
            columns.append(f"`{name.replace('`', '``')}` {data_type}")
            start = i + 1
    return StructType.fromDDL(", ".join(columns))


def _source(spark: SparkSession, format: str) -> str:
    """The name by which this session reads ``format``."""
    if format not in schemas.DATASET_FORMATS:
        raise ValueError(f"datasets are stored as {', '.join(schemas.DATASET_FORMATS)}, not {format!r}")
    if format == "avro":
        try:
            spark.read.format("avro").schema("a int").load([])
        except AnalysisException:
            return AVRO_CLASS
    return format


def open_registered(spark: SparkSession, registry: DataFrame, name: str) -> DataFrame:
    """Attaches the dataset ``name`` of ``registry`` as a table of that name and returns it.

    ``registry`` has one row per dataset with its ``name, location, format`` and
    ``schema`` text, as the dataset table has.  Columns have the registered names
    and types whatever the files hold, so a copy without rows reads the same way.
    Afterwards SQL can use the name, too.
    """
    session.configure(spark)
    found = registry.where(F.col("name") == name).select("location", "format", "schema").limit(2).collect()
    if len(found) != 1:
        raise LookupError(f"{name!r} is registered {'more than once' if found else 'nowhere'}")
    location, format, schema = found[0]
    source = _source(spark, format)
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in parse_schema_text(schema))
    database = name.split(".")[0]
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:d)", args={"d": f"`{database}`"})
    quoted = ".".join(f"`{part}`" for part in name.split(".", 1))
    if not spark.catalog.tableExists(quoted):
        spark.sql(f"CREATE TABLE IDENTIFIER(:t) ({columns}) USING {source} LOCATION :loc", args={"t": quoted, "loc": location})
    return scan_dataset(spark, quoted)
