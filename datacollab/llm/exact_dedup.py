"""Exact de-duplication by merging sorted digest runs in a tree.

Every input partition starts as a run of text digests.  In each round, groups
of ``fan_in`` runs exchange parts of their digest range and merge what they
receive, keeping the smallest document id and the number of copies of each
digest.  After ``log(runs)`` rounds each digest lies in one run.  Copies
collapse at every level, so a text that fills a third of the table costs one
row per run, not one task with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.llm.lookup import lookup
from datacollab.session import materialize
from datacollab.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
FAN_IN = 2


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the SHA-256 ``digest`` of its text
    with white space runs as one space, and a second fingerprint of the same
    text (``length`` and ``check``) that verifies equal digests."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("length"), F.xxhash64("text").alias("check"))


def merge_runs(prints: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merges digest runs: one row per text with ``keep_id`` and ``group_size``.

    A run is numbered in base ``fan_in``.  Round ``r`` moves each digest to the
    run whose digit ``r`` is the digest's own, so runs that differ only there
    exchange and merge; at the end a run's number is that of its digests.
    The aggregation sorts both sides of every exchange (a struct minimum is
    aggregated by sorting), which merges sorted runs.
    """
    leaves = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = 1
    while fan_in ** rounds < leaves:
        rounds += 1
    text = ["digest", "length", "check"]
    runs = prints.select(*text, F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id").alias("least"), F.lit(1).cast("long").alias("n"),
                         F.pmod(F.spark_partition_id(), F.lit(fan_in ** rounds)).cast("long").alias("run"))
    home = F.pmod(F.xxhash64("digest"), F.lit(fan_in ** rounds))
    for r in range(rounds):
        place = fan_in ** r

        def digit(number):
            return F.floor(number / place) % fan_in

        moved = F.col("run") + (digit(home) - digit(F.col("run"))) * place
        runs = (runs.withColumn("run", moved.cast("long")).groupBy("run", *text)
                .agg(F.min("least").alias("least"), F.sum("n").alias("n")))
    return runs.select(*text, F.col("least.doc_id").alias("keep_id"), F.col("n").alias("group_size"))


def find_copies(docs: DataFrame) -> DataFrame:
    """For every document, which document of the same text stays.

    Texts are equal when identical after each run of white space is replaced
    by one space; NULL counts as empty.  Of equal texts the smallest
    ``doc_id`` stays, and a NULL one only where no other is known.  Returns ``doc_id, keep_id, group_size, kept,
    text_sha256``, one row per input row; repeated ids count as copies of each
    other and are all kept.  Other columns of ``docs`` are ignored, and an
    empty table gives no rows.
    """
    prints = materialize(fingerprints(docs), "digests")
    merged = materialize(merge_runs(prints), "merged-digests")
    found = lookup(prints, merged, ["digest", "length", "check"], "group_size")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies over the whole ``documents`` table."""
    return find_copies(read_table(spark, root, "documents"))
