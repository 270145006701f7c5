"""Even shards that keep linked documents together.

Balanced label propagation: documents start in shards chosen by hash.  In each
round every group of linked documents looks for the shard that holds most of
its members and still has room, and its other members move there as far as
the room allows.  Groups that are still split then give up their places and
take the free ones as a whole, so full shards swap documents.  Documents without
links fill every shard to its quota, so row counts differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datacollab.llm.lookup import lookup, numbered
from datacollab.session import materialize
from datacollab.sources.tables import read_table

SHARDS = 16
ROUNDS = 24
# Moves are drawn by hash, so a shard may receive slightly more than planned;
# this part of a quota is left for documents without links.
SLACK = 0.02


def _room_for(votes, rooms, size):
    """The shard a group gathers in, as ``struct(n, shard)``: most members among
    the shards with room for the whole group, else among those with any room."""
    def room(v):
        return F.element_at(rooms, v["shard"] + 1)

    whole = F.filter(votes, lambda v: room(v) >= size - v["n"])
    some = F.filter(votes, lambda v: room(v) > 0)
    return F.when(F.size(whole) > 0, F.array_max(whole)).when(F.size(some) > 0, F.array_max(some))


def propagate(members: DataFrame, shards: int, quota: int, rounds: int = ROUNDS) -> DataFrame:
    """Moves linked documents (``doc_id, link``) towards each other's shards.

    Returns ``doc_id, link, shard``.  The driver only sees one row per shard
    and round.
    """
    limit = int(quota * (1 - SLACK))
    state = materialize(members.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")), "labels")
    for turn in range(rounds):
        votes = materialize(state.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n")), "votes")
        loads = {r.shard: r.n for r in votes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        rooms = F.array(*[F.lit(max(0, limit - loads.get(s, 0))) for s in range(shards)])
        groups = votes.groupBy("link").agg(F.collect_list(F.struct("n", "shard")).alias("votes"), F.sum("n").alias("size"))
        split = groups.where(F.size("votes") > 1).withColumn("to", _room_for(F.col("votes"), rooms, F.col("size")))
        wanted = split.where("to IS NOT NULL").select("link", "size", "to", F.explode("votes").alias("v")).select(
            "link", F.col("v.shard").alias("shard"), F.col("v.n").alias("n"), F.col("to.shard").alias("target"),
            ((F.col("v.n") < F.col("to.n")) | ((F.col("v.n") == F.col("to.n")) & (F.col("v.shard") < F.col("to.shard")))
             | (F.element_at(rooms, F.col("to.shard") + 1) >= F.col("size") - F.col("to.n"))).alias("gains"))
        moves = materialize(wanted.where("gains AND shard != target").drop("gains"), "moves")
        asked = {r.target: r.n for r in moves.groupBy("target").agg(F.sum("n").alias("n")).collect()}
        if not asked:
            break
        part = F.array(*[F.lit(min(1.0, max(0, limit - loads.get(s, 0)) / asked.get(s, 1))) for s in range(shards)])
        # Whole groups move while there is room; the rest is shared out by a
        # hash of the group, and a group that no shard can hold by document.
        large = F.col("n") * 8 > F.lit(limit)
        chance = F.pmod(F.xxhash64(F.when(large, F.col("doc_id")), F.when(~large, F.col("link")), F.lit(turn)),
                        F.lit(1 << 30)) / float(1 << 30)
        found = lookup(state, moves, ["link", "shard"], "n")
        goes = F.col("target").isNotNull() & (chance < F.element_at(part, F.col("target") + 1))
        state = materialize(found.select("doc_id", "link", F.when(goes, F.col("target")).otherwise(F.col("shard"))
                                         .cast("int").alias("shard")), "labels")
    return state


def _with_starts(groups: DataFrame, within: list[str], rows: int, block: int = 50_000) -> DataFrame:
    """Adds ``start``: the summed ``size`` of the groups that come before, in the order of a hash."""
    groups = groups.withColumn("_block", F.pmod(F.xxhash64("link"), F.lit(max(1, -(-rows // block)))))
    sums = groups.groupBy(*within, "_block").agg(F.sum("size").alias("_n"))
    before = Window.partitionBy(*(within or [F.lit(0)])).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(*within, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = F.sum("size").over(Window.partitionBy(*within, "_block").orderBy("link").rowsBetween(Window.unboundedPreceding, -1))
    return (groups.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(shifts, [*within, "_block"])
            .withColumn("start", F.col("_shift") + F.col("_inside")).drop("_block", "_inside", "_shift"))


def allot(groups: list[tuple[bytes, int]], free: list[int]) -> list[tuple[bytes, int, int, int]]:
    """Places groups (``link, size``), largest first, where most is ``free``, which it reduces.

    Returns ``link, shard, first, end``; only a group that no shard can hold has several pieces.
    """
    pieces = []
    for link, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        first = 0
        while first < size:
            shard = max(range(len(free)), key=free.__getitem__)
            end = min(size, first + free[shard])
            pieces.append((link, shard, first, end))
            free[shard] -= end - first
            first = end
    return pieces


def settle(labels: DataFrame, quotas: list[int], total: int) -> DataFrame:
    """Gives each group one shard within the quotas: ``doc_id, shard``.

    Groups that propagation has gathered stay while their shard holds them.  The
    others are laid one after another into the free places.  The driver only sees
    groups over an eighth of a quota and those that lie across two shards' places.
    """
    def loads(groups: DataFrame) -> dict[int, int]:
        return {r.shard: r.n for r in groups.where("shard IS NOT NULL").groupBy("shard").agg(F.sum("size").alias("n")).collect()}

    found = labels.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n")).groupBy("link").agg(
        F.sum("n").alias("size"), F.min("shard").alias("shard"), F.max("shard").alias("other"))
    found = materialize(found.select("link", "size", F.when(F.col("shard") == F.col("other"), F.col("shard")).alias("shard")), "groups")
    ends = _with_starts(found.where("shard IS NOT NULL"), ["shard"], total)
    fits = F.col("start") + F.col("size") <= F.element_at(F.array(*map(F.lit, quotas)), F.col("shard") + 1)
    stay = materialize(ends.where(fits).select("link", "size", "shard"), "gathered")
    used = loads(stay)
    free = [q - used.get(s, 0) for s, q in enumerate(quotas)]

    others = materialize(found.select("link", "size").join(stay.select("link"), "link", "left_anti"), "split-groups")
    large = F.col("size") * 8 > max(1, total // len(quotas))
    pieces = allot([(bytes(r.link), r.size) for r in others.where(large).collect()], free)
    shard, edge = F.lit(None).cast("int"), 0
    for s, places in enumerate(free):
        shard = F.when((F.col("start") >= edge) & (F.col("start") + F.col("size") <= edge + places), F.lit(s)).otherwise(shard)
        edge += places
    laid = materialize(_with_starts(others.where(~large), [], total).select("link", "size", shard.alias("shard")), "laid-groups")
    used = loads(laid)
    free = [f - used.get(s, 0) for s, f in enumerate(free)]
    pieces += allot([(bytes(r.link), r.size) for r in laid.where("shard IS NULL").collect()], free)

    homes = materialize(stay.unionByName(laid).unionByName(others.where(large).withColumn("shard", F.lit(None).cast("int"))), "homes")
    placed = materialize(lookup(labels.select("doc_id", "link"), homes, ["link"], "size").select("doc_id", "link", "shard"), "homes")
    spark = labels.sparkSession
    table = spark.createDataFrame([(bytearray(k), *rest) for k, *rest in pieces], "link binary, shard int, first long, end long")
    pieced = numbered(placed.where("shard IS NULL").select("doc_id", "link"), ["link"], "doc_id", "number", total)
    pieced = pieced.join(F.broadcast(table), "link").where("number >= first AND number < end")
    return placed.where("shard IS NOT NULL").select("doc_id", "shard").unionByName(pieced.select("doc_id", "shard"))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Puts every document into one of ``shards`` shards of equal row counts.

    Documents with equal texts are linked and share a shard where the quota
    allows; NULL counts as the empty text.  Returns ``doc_id, size`` (bytes of
    the text plus one), ``text_crc32, shard, slot`` (the row's place in its
    shard, from 0 without gaps), one row per input row, also where ids repeat or
    are NULL.  An empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows are told apart by a number of their own; written, so that it stays the same.
    nodes = materialize(docs.select(
        F.col("doc_id").alias("given_id"), F.monotonically_increasing_id().alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("link")), "nodes")
    total = nodes.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    groups = materialize(nodes.groupBy("link").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "groups")
    marked = materialize(lookup(nodes, groups, ["link"], "copies"), "linked")
    labels = propagate(marked.where("copies > 1").select("doc_id", "link"), shards, max(1, total // shards))

    settled = materialize(settle(labels, quotas, total), "settled")
    placed = materialize(numbered(settled, ["shard"], "doc_id", "slot", total), "placed")
    full = {r.shard: r.n for r in placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    # The others fill what is free, shard after shard.
    rest = marked.join(placed.select("doc_id"), "doc_id", "left_anti").select("doc_id")
    rest = materialize(numbered(rest, [], "doc_id", "place", total), "rest")
    shard, slot, start = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in range(shards):
        free = quotas[s] - full.get(s, 0)
        here = (F.col("place") >= start) & (F.col("place") < start + free)
        shard, slot = F.when(here, F.lit(s)).otherwise(shard), F.when(here, F.col("place") - start + full.get(s, 0)).otherwise(slot)
        start += free
    both = placed.select("doc_id", "shard", "slot").unionByName(
        rest.select("doc_id", shard.cast("int").alias("shard"), slot.cast("long").alias("slot")))
    return nodes.join(both, "doc_id").select(F.col("given_id").alias("doc_id"), "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shards of the whole ``documents`` table, with equal row counts."""
    return assign_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
