"""Near-duplicate vectors with a forest of random-projection trees.

Each tree splits the vectors at the median of a random projection, again and
again.  Vectors close to a split go to both sides, so near neighbours seldom
part.  The upper splits are fitted on a bounded sample and deal all vectors
over tasks; each task goes on splitting what it got.  Vectors that end in the
same leaf are compared, and equal links of different trees are united.

A large group of near-equal vectors falls on both sides of every split.  Such a
dense part is not split further: it is dealt into blocks, each pair of blocks is
compared in a task of its own, and only the number of links per vector and one
chain through each linked group are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.llm.components import connected_components
from datacollab.session import materialize
from datacollab.sources.tables import read_table

LEAST_COSINE = 0.95
TREES = 6
SAMPLE_ROWS = 20_000  # vectors that the upper splits are fitted on
TASK_ROWS = 8_192  # vectors that a tree's part should have when it goes to a task
LARGE_PART = 4 * TASK_ROWS  # a part with more vectors is compared in blocks
BLOCK = 8_192  # vectors of a dense part that a task compares with as many others
LEAF_ROWS = 512
SPILL = 0.25  # width of the overlap, in distances of a pair at the threshold along one axis


def split(vectors: np.ndarray, direction: np.ndarray, middle: float | None, spill: float):
    """The split's place, and which vectors go to its lower and upper side."""
    along = vectors @ direction
    middle = float(np.median(along)) if middle is None else middle
    return middle, along <= middle + spill, along >= middle - spill


def direction_of(tree: int, node: int, size: int) -> np.ndarray:
    """The random unit vector of a tree's node, the same in every task."""
    found = np.random.default_rng((tree, node)).standard_normal(size)
    return found / np.linalg.norm(found)


def spill_width(least: float, size: int) -> float:
    """Linked vectors lie at most ``sqrt(2 - 2 least)`` apart, an even share of it along each axis."""
    return SPILL * 4 * float(np.sqrt((2 - 2 * least) / size))


def shrinks(low: np.ndarray, high: np.ndarray) -> bool:
    """Whether a split leaves clearly fewer vectors on either side."""
    return max(low.sum(), high.sum()) <= 0.85 * len(low)


def fit_tree(sample: np.ndarray, tree: int, depth: int, spill: float) -> list[float]:
    """Places of the upper splits, node by node; NaN where a part isn't split further."""
    middles, parts = [], {0: sample}
    for node in range(2 ** depth - 1):
        part, place = parts.pop(node, sample[:0]), np.nan
        if len(part):
            middle, low, high = split(part, direction_of(tree, node, part.shape[1]), None, spill)
            if shrinks(low, high):
                place, parts[2 * node + 1], parts[2 * node + 2] = middle, part[low], part[high]
        middles.append(place)
    return middles


def upper_parts(unit: np.ndarray, middles: list[list[float]], spill: float) -> Iterator[tuple[int, int, np.ndarray]]:
    """``tree, node, rows`` of each part that the upper splits deal the vectors into."""
    for tree, places in enumerate(middles):
        parts = {0: np.arange(len(unit))}
        for node, middle in enumerate(places):
            if node in parts and not np.isnan(middle):
                at = parts.pop(node)
                _, low, high = split(unit[at], direction_of(tree, node, unit.shape[1]), middle, spill)
                parts[2 * node + 1], parts[2 * node + 2] = at[low], at[high]
        for node, at in parts.items():
            if len(at):
                yield tree, node, at


def leaves(vectors: np.ndarray, tree: int, node: int, spill: float) -> list[tuple[int, np.ndarray]]:
    """Splits a task's vectors on: ``node, rows``; a part that splitting hardly shrinks stays whole."""
    done, todo = [], [(node, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            done.append((node, rows))
            continue
        _, low, high = split(vectors[rows], direction_of(tree, node, vectors.shape[1]), None, spill)
        if shrinks(low, high):
            todo += [(2 * node + 1, rows[low]), (2 * node + 2, rows[high])]
        else:
            done.append((node, rows))
    return done


def unit_vectors(column: pd.Series) -> np.ndarray:
    found = np.stack(column.to_numpy())
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked rows ``a`` and ``b``, and all that have their labels, the smallest label."""
    while True:
        one, two = labels[a], labels[b]
        differ = one != two
        if not differ.any():
            return
        a, b, one, two = a[differ], b[differ], one[differ], two[differ]
        high, at = np.unique(np.maximum(one, two), return_index=True)
        to = np.arange(len(labels))
        to[high] = np.minimum(one, two)[at]
        while (to[to] != to).any():
            to = to[to]
        labels[:] = to[labels]


def linked_pairs(vectors: np.ndarray, rows: np.ndarray, least: float):
    """Pairs of ``rows`` with a cosine of ``least`` or more, compared block by block."""
    for i in range(0, len(rows), 1024):
        for j in range(i, len(rows), 1024):
            a, b = np.nonzero(vectors[rows[i:i + 1024]] @ vectors[rows[j:j + 1024]].T >= least)
            a, b = rows[i:i + 1024][a], rows[j:j + 1024][b]
            yield a[a != b], b[a != b]


def block_links(unit: np.ndarray, copies: np.ndarray, earlier: np.ndarray, block: np.ndarray, least: float):
    """Compares a block with another one, or with itself if there is only one.

    Returns each row's number of links, weighted by ``copies``, and a label that
    linked rows share (the smallest of their row numbers).  Pairs that have a
    mark of ``earlier`` in common are counted elsewhere.
    """
    counts, labels = np.zeros(len(unit)), np.arange(len(unit))
    one, two = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    same = block.min() == block.max()
    for i in range(0, len(one), 1024):
        for j in range(i if same else 0, len(two), 1024):
            a, b = one[i:i + 1024], two[j:j + 1024]
            near = unit[a] @ unit[b].T >= least
            if same and i == j:
                np.fill_diagonal(near, False)
            x, y = np.nonzero(near & (labels[a][:, None] != labels[b][None]))
            unite(labels, a[x], b[y])
            if earlier.shape[1]:
                near &= earlier[a] @ earlier[b].T == 0
            near = near.astype("f8")
            counts[a] += near @ copies[b]
            if not (same and i == j):
                counts[b] += copies[a] @ near
    return counts.astype("i8"), labels


def dense_links(one: DataFrame, members: DataFrame, marks: DataFrame, least: float) -> DataFrame:
    """Compares all vectors of each dense part (``id, leaf``), a pair of blocks per task.

    Returns ``id, others, label``: links found, and a vector that ``id`` is linked with, directly or not.
    """
    blocks = members.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(F.broadcast(blocks), "leaf").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "leaf", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    rows = dealt.join(marks, "id").join(one.select(F.col("first").alias("id"), "copies", "v"), "id")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        block, ids, leaf = part.block.to_numpy(), part.id.to_numpy(), part.leaf.iloc[0]
        if part.x.iloc[0] != part.y.iloc[0] and block.min() == block.max():  # the other block is empty
            return pd.DataFrame({"id": ids[:0], "others": ids[:0], "label": ids[:0]})
        before = [[m for m in found if m < leaf] for found in part.leaves]
        names = {m: i for i, m in enumerate(sorted(set().union(*before)))}
        earlier = np.zeros((len(part), len(names)), dtype="f4")
        for row, found in enumerate(before):
            earlier[row, [names[m] for m in found]] = 1
        counts, labels = block_links(unit_vectors(part.v), part.copies.to_numpy("f8"), earlier, block, least)
        return pd.DataFrame({"id": ids, "others": counts, "label": ids[labels]})

    return rows.groupBy("leaf", "x", "y").applyInPandas(compare, "id long, others long, label long")


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, trees: int = TREES) -> DataFrame:
    """Links vectors with a cosine of ``least`` or more, in double precision.

    Returns ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable) and ``kept`` (whether that is the
    vector itself), one row per input row; ids must be unique.  NULL and zero
    vectors and vectors with NULL or non-finite components link with nothing,
    and vectors of different lengths not with each other.  Other columns are
    ignored; an empty table gives no rows.  Links are never wrong, but a few
    may be missed.
    """
    rows = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    sums = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)  # NULL, NaN or infinite if a component is
    sound = rows.where((sums > 0) & (sums < float("inf")))
    sizes = [r[0] for r in sound.select(F.size("v")).distinct().collect()]
    named = [equal_length_links(sound.where(F.size("v") == size), size, least, trees) for size in sorted(sizes)]
    if not named:
        named = [rows.limit(0).select("v", F.col("vec_id").alias("component"), F.lit(0).alias("links"))]
    result = rows.join(reduce(DataFrame.unionByName, named), "v", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def equal_length_links(vectors: DataFrame, size: int, least: float, trees: int) -> DataFrame:
    """Distinct vectors ``v`` of ``size`` components with their ``component`` and number of ``links``."""
    # Equal vectors go on as one.
    one = materialize(vectors.groupBy("v").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors")
    total = one.count()
    spill = spill_width(least, size)
    depth = max(0, min(12, int(np.ceil(np.log2(max(1, total) / TASK_ROWS)))))
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    picked = one.where(F.pmod(F.xxhash64("first"), F.lit(1 << 20)) < int(share * (1 << 20))).select("v").toPandas()
    sample = np.array(picked.v.tolist(), dtype="f8").reshape(len(picked), size)
    sample /= np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    middles = [fit_tree(sample, t, depth, spill) for t in range(trees)]

    def sizes(frames):
        for frame in frames:
            found = [(tree, node, len(at)) for tree, node, at in upper_parts(unit_vectors(frame.v), middles, spill)]
            yield pd.DataFrame(found, columns=["tree", "node", "n"])

    counted = one.select("v").mapInPandas(sizes, "tree int, node int, n long").groupBy("tree", "node").agg(F.sum("n").alias("n"))
    large = {(r.tree, r.node) for r in counted.where(F.col("n") > LARGE_PART).collect()} if total > LARGE_PART else set()

    def deal(frames):
        for frame in frames:
            unit = unit_vectors(frame.v)
            for tree, node, at in upper_parts(unit, middles, spill):
                if (tree, node) not in large:
                    yield pd.DataFrame({"tree": tree, "node": node, "id": frame["first"].to_numpy()[at], "v": list(unit[at])})

    def deal_large(frames):
        for frame in frames:
            for tree, node, at in upper_parts(unit_vectors(frame.v), middles, spill):
                if (tree, node) in large:
                    yield pd.DataFrame({"id": frame["first"].to_numpy()[at], "leaf": node * trees + tree})

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        """Links ``a, b`` of small leaves, and ``a, leaf`` for each vector of a dense one."""
        unit, ids, tree = np.stack(part.v.to_numpy()), part.id.to_numpy(), int(part.tree.iloc[0])
        found, dense = [np.zeros((2, 0), dtype="i8")], []
        for node, leaf in leaves(unit, tree, int(part.node.iloc[0]), spill):
            if len(leaf) > LEAF_ROWS:
                dense.append(pd.DataFrame({"a": ids[leaf], "leaf": node * trees + tree}))
            else:
                found += [np.stack([ids[a], ids[b]])[:, ids[a] < ids[b]] for a, b in linked_pairs(unit, leaf, least)]
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pd.concat([pd.DataFrame({"a": a, "b": b}), *dense]).reindex(columns=["a", "b", "leaf"]).astype("Int64")

    dealt = one.select("first", "v").mapInPandas(deal, "tree int, node int, id long, v array<double>")
    found = materialize(dealt.groupBy("tree", "node").applyInPandas(compare, "a long, b long, leaf long").distinct(), "links")
    links, members = found.where("leaf IS NULL").select("a", "b"), found.where("leaf IS NOT NULL").select(F.col("a").alias("id"), "leaf")
    if large:
        members = materialize(members.unionByName(one.select("first", "v").mapInPandas(deal_large, "id long, leaf long")), "dense-parts")
    chains, counts = links, []
    if members.take(1):
        marks = materialize(members.groupBy("id").agg(F.collect_list("leaf").alias("leaves")), "dense-marks")
        dense = materialize(dense_links(one, members, marks, least), "dense-links")
        chains = links.unionByName(dense.where("id != label").select(F.col("label").alias("a"), F.col("id").alias("b")))
        counts = [dense.select(F.col("id").alias("first"), "others")]
        # Links within a dense part are counted there.
        for end in ("a", "b"):
            links = links.join(marks.select(F.col("id").alias(end), F.col("leaves").alias("of_" + end)), end, "left")
        links = materialize(links.where(~F.coalesce(F.arrays_overlap("of_a", "of_b"), F.lit(False))).select("a", "b"), "links")
    groups = connected_components(chains).select(F.col("node").alias("first"), "component")
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    single = ends.join(one.select(F.col("first").alias("b"), "copies"), "b").select(F.col("a").alias("first"), F.col("copies").alias("others"))
    counts = reduce(DataFrame.unionByName, counts, single).groupBy("first").agg(F.sum("others").alias("others"))
    return one.join(groups, "first", "left").join(counts, "first", "left").select(
        "v", F.coalesce("component", "first").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates over the whole ``embeddings`` table, whatever the labels."""
    return near_vectors(read_table(spark, root, "embeddings"))
