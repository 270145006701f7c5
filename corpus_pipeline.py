"""Prepares a corpus for training: filters, de-duplicates and packs documents.

Every stage takes the documents that the one before kept and drops what it
decides against; the last one returns packed sequences instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datacollab.llm import exact_dedup, language, ngram_join, packing, quality
from datacollab.llm.lookup import lookup
from datacollab.session import materialize
from datacollab.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on ``labels``, rejects."""
    forest = quality.learn_quality(docs, read_table(spark, root, "labels"))
    return docs.where(quality.quality_score(forest, F.col("text")) >= quality.ACCEPT)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents in none of the languages that ``lang`` names, and those without letters."""
    prototypes = language.learn_languages(docs)
    limits = language.rejection_limits(docs, prototypes)
    return docs.where(language.in_known_language(prototypes, limits, F.col("text")))


def with_rows(docs: DataFrame) -> DataFrame:
    """Adds ``_row``, which tells rows apart whatever their ids: the number of their file and their place in it."""
    place = ["*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")]
    try:
        placed = docs.select(*place)
    except AnalysisException:  # not read from files
        placed = materialize(docs, "rows").select(*place)
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))
    return placed.join(F.broadcast(files), "_file").withColumn("_row", F.shiftleft("_number", 40) + F.col("_place")).select(
        *docs.columns, "_row")


def keep_first(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of each group (``_row, group``): that with the smallest ``doc_id``, NULL last, then the first row."""
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    members = materialize(rows.select("_row", order.alias("place")).join(groups, "_row"), "group-members")
    first = materialize(members.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "groups")
    dropped = lookup(members, first, ["group"], "n").where("place > first").select("_row")
    # Written, so that Spark knows how few they are before it moves any text.
    return rows.join(materialize(dropped, "dropped"), "_row", "left_anti").drop("_row")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each text."""
    rows = with_rows(docs)
    found = exact_dedup.find_copies(rows.select(F.col("_row").alias("doc_id"), "text"))
    return keep_first(rows, found.select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group that shares most five-word shingles."""
    rows = with_rows(docs)
    found = ngram_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    return keep_first(rows, found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack_documents(docs, packing.tokenizer_text())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
