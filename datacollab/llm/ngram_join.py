"""Similarity join of documents on their sets of word shingles.

Shingles are hashed into groups.  Two sets over the threshold differ in so few
shingles that at least one group must be the same in both, so documents meet
where they share a whole group.  Where they meet, the numbers of shingles per
group are points of an R-tree: the summed minima of two points' coordinates
bound the sets' overlap, and those of two boxes' upper corners bound that of
everything inside.

Documents with equal sets are joined first and go on as one.  At each meeting
place, all are compared with the smallest one: pairs that pass are bounded once
more by finer points, and then verified on the full sets, so that few texts and
sets travel.  Only places that still hold several groups of linked documents
are searched for further pairs.  A large group has far more pairs than members,
so a search only tells which documents hang together by likely pairs.  Their
full sets then meet once, and the links that join groups are found there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datacollab.llm.components import connected_components
from datacollab.llm.lookup import lookup
from datacollab.llm.texts import map_texts
from datacollab.session import materialize
from datacollab.sources.tables import read_table

AXES = 256  # coordinates of an R-tree point; more of them bound the overlap more closely
FINE_AXES = 2048  # coordinates of the points that decide which pairs' full sets travel
LEAF = 64  # points in a leaf
FIRST = 8  # smallest meeting places that a document carries along, so that a pair counts at one place
BLOCK = 8192  # documents of one meeting place that a task compares with as many others
BLOCK_SHINGLES = 1 << 20  # shingles of the full sets that a task compares with as many others
GROWTH = 1.5  # ratio of neighbouring size classes
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles.

    A-Z are lower-cased; words are what ASCII white space separates.  A text
    with fewer words has its whole sequence as one shingle, and one without
    words an empty set.
    """
    split = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    flat = np.empty(sum(map(len, split)), dtype=object)
    flat[:] = [w for s in split for w in s]
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, dtype="u8")
    rolled = hashes
    for k in range(1, words):
        rolled = _mix(rolled[:-1] * MIX + np.uint64(k)) + hashes[k:] if len(hashes) > k else rolled[:0]
    sets, begin = [], 0
    for s in split:
        if len(s) >= words:
            sets.append(np.unique(_mix(rolled[begin:begin + len(s) - words + 1])))
        else:
            whole = hashlib.blake2b(b" ".join(s), digest_size=8).digest()
            sets.append(np.frombuffer(whole if s else b"", dtype="<u8"))
        begin += len(s)
    return sets


@lru_cache(maxsize=64)
def size_classes(percent: int, largest: int) -> list[tuple[int, int, int]]:
    """``(largest size, groups, spare)`` of each class up to size ``largest``.

    If the larger of two linked sets has at most ``u`` shingles, they differ
    in at most ``2u (100 - percent) / (100 + percent)``.  One group more than
    that has to be the same in both; ``spare`` groups are added because
    groups may also agree by being empty.
    """
    classes, top, below = [], 1, 0
    while below < largest:
        differ = 2 * top * (100 - percent) // (100 + percent)
        smallest = max(1.0, (below + 1) * percent / 100)
        spare = math.ceil(2 * (differ + 1) * math.exp(-smallest / (differ + 1))) + 1 if differ else 0
        classes.append((top, differ + 1 + spare, spare))
        below, top = top, max(top + 1, int(top * max(GROWTH, 100 / percent)))
    return classes


def meeting_places(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the set's groups in its size class, and in the next if larger partners lie there.

    Two linked sets differ in at most ``differ`` groups, so the smallest
    ``differ + 1`` hashes of one hold a group that both share, and so do those
    of the other; the smallest shared one is among both.
    """
    size = len(shingles)
    widest = size * 100 // percent
    if (size + widest) * (100 - percent) // (100 + percent) == 0:
        return np.zeros(0, dtype="i8")  # only equal sets are similar enough
    bound = 1 << max(4, widest.bit_length())
    places, below = [], 0
    for number, (top, groups, spare) in enumerate(size_classes(percent, bound)):
        if size <= top and widest > below:
            group = ((shingles >> np.uint64(20)) % np.uint64(groups)).astype("i8")
            sums = np.zeros(groups, dtype="u8")
            np.add.at(sums, group, _mix(shingles * MIX))
            marks = _mix(sums + np.uint64(number << 32) + np.arange(groups, dtype="u8") * MIX)
            full = np.bincount(group, minlength=groups) > 0
            differ = (size + min(widest, top)) * (100 - percent) // (100 + percent)
            places.append(np.sort(marks[full])[:differ + 1] if groups - full.sum() <= spare else marks)
        below = top
    return np.concatenate(places).astype("i8")


def point_of(shingles: np.ndarray, axes: int) -> np.ndarray:
    """Numbers of the set's shingles in ``axes`` groups."""
    return np.bincount((shingles >> np.uint64(7)).astype("i8") % axes, minlength=axes).astype("i4")


def similar_enough(shared, sizes, percent: int):
    """Whether ``shared`` of two sets' shingles, of ``sizes`` in total, reach the threshold."""
    return shared * (100 + percent) >= sizes * percent


def _widest(points: np.ndarray, rows: np.ndarray) -> int:
    """The coordinate that varies most among ``rows``, without a copy of all of them."""
    sums, squares = np.zeros(points.shape[1]), np.zeros(points.shape[1])
    for begin in range(0, len(rows), 1024):
        part = points[rows[begin:begin + 1024]].astype("f8")
        sums += part.sum(axis=0)
        squares += np.einsum("ij,ij->j", part, part)
    return int((squares - sums * sums / len(rows)).argmax())


def near_points(points: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose overlap may reach the threshold, found with an R-tree.

    The tree is packed: points are halved at the median of the coordinate
    that varies most until a leaf is small enough.
    """

    def build(rows: np.ndarray):
        if len(rows) <= LEAF:
            return (points[rows].max(axis=0), sizes[rows].min(), sizes[rows].max()), rows, None
        order = rows[np.argsort(points[rows, _widest(points, rows)], kind="stable")]
        parts = build(order[:len(order) // 2]), build(order[len(order) // 2:])
        (high, least, most), (other_high, other_least, other_most) = parts[0][0], parts[1][0]
        return (np.maximum(high, other_high), min(least, other_least), max(most, other_most)), rows, parts

    tree = build(np.arange(len(points)))
    stack = [(tree, tree)]
    while stack:
        one, two = stack.pop()
        (high, least, most), rows, parts = one
        (other_high, other_least, other_most), other_rows, other_parts = two
        bound = int(np.minimum(high, other_high).sum())
        if not similar_enough(bound, int(least + other_least), percent) or min(most, other_most) * 100 < max(least, other_least) * percent:
            continue
        if one is two and parts:
            stack += [(parts[0], parts[0]), (parts[0], parts[1]), (parts[1], parts[1])]
        elif parts and (not other_parts or len(rows) >= len(other_rows)):
            stack += [(parts[0], two), (parts[1], two)]
        elif other_parts:
            stack += [(one, other_parts[0]), (one, other_parts[1])]
        else:
            shared = np.minimum(points[rows][:, None], points[other_rows][None]).sum(axis=2)
            a, b = np.nonzero(similar_enough(shared, sizes[rows][:, None] + sizes[other_rows][None], percent))
            if one is two:
                a, b = a[a < b], b[a < b]
            yield rows[a], other_rows[b]


def _end(sets: DataFrame, name: str, value: str) -> DataFrame:
    """Column ``value`` of the sets for one end of a pair."""
    return sets.select(F.col("doc_id").alias(name), F.col(value).alias("of_" + name), F.col("size").alias("size_" + name))


def _likely(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``, and other columns) whose points allow enough overlap."""
    minima = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    return materialize(pairs.join(_end(points, "a", "point"), "a").join(_end(points, "b", "point"), "b").where(
        similar_enough(minima, F.col("size_a") + F.col("size_b"), percent)).select(*pairs.columns), "likely-pairs")


def _verified(likely: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``, and other columns) whose sets are similar enough."""
    one, two = (_end(sets, x, "shingles").join(likely.select(x), x, "left_semi") for x in ("a", "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return likely.join(one, "a").join(two, "b").where(
        similar_enough(shared, F.col("size_a") + F.col("size_b"), percent)).select(*likely.columns)


def connecting(a: np.ndarray, b: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Those pairs of rows that join two groups; ``group`` names each row's, and is kept up to date."""
    while True:
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return
        group[group == group[b[0]]] = group[a[0]]
        yield a[0], b[0]


def _in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Deals each key's documents into ``blocks``; each pair ``x, y`` of blocks is one search."""
    return rows.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        key, F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "doc_id", "label", "block")


def _linking(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs that join groups of linked documents, among all that hang together by ``pairs``.

    ``one`` and ``two`` name the groups of ``a`` and ``b``.  A search returns no
    more pairs than it takes to join its groups.
    """
    members = pairs.selectExpr("a AS doc_id", "one AS label").union(pairs.select("b", "two")).distinct()
    clusters = connected_components(pairs).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    cluster = Window.partitionBy("cluster")
    load = F.sum(F.col("size") / BLOCK_SHINGLES + 1 / BLOCK).over(cluster)
    placed = members.join(clusters, "doc_id").join(sets.select("doc_id", "size"), "doc_id")
    dealt = materialize(_in_blocks(placed, "cluster", F.ceil(load)).distinct(), "clusters")

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        ids, sizes, block, full = (frame[c].to_numpy() for c in ("doc_id", "size", "block", "shingles"))
        one_block = frame.x.iloc[0] == frame.y.iloc[0]
        group = np.unique(frame.label, return_inverse=True)[1]
        points = np.stack([point_of(s.astype("u8"), AXES) for s in full])
        links = []
        for a, b in near_points(points, sizes, percent):
            for row in np.unique(a):
                to = b[a == row]
                to = to[(group[to] != group[row]) & (one_block | (block[to] != block[row]))]
                if len(to):
                    shared = np.array([len(np.intersect1d(full[row], full[x], assume_unique=True)) for x in to])
                    to = to[similar_enough(shared, sizes[row] + sizes[to], percent)]
                    links += connecting(np.full(len(to), row), to, group)
        return pd.DataFrame(ids[np.array(links, dtype=int).reshape(-1, 2)], columns=["a", "b"])

    search, parts = ["cluster", "x", "y"], int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = dealt.join(sets.select("doc_id", "size", "shingles"), "doc_id")
    return rows.repartition(parts, *search).groupBy(*search).applyInPandas(link, "a long, b long")


def _further_pairs(places: DataFrame, links: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Likely pairs of documents at one place that belong to different groups of linked documents.

    Of each place only as many pairs are returned as connect all documents that
    likely pairs connect, so there are fewer than documents.  Similar documents
    share many places; a pair is left out where they are known to share a smaller
    one.  ``one`` and ``two`` name the groups of ``a`` and ``b``.
    """
    labels = connected_components(links).withColumnRenamed("node", "doc_id")
    by_place = Window.partitionBy("place")
    open_places = places.join(labels, "doc_id", "left").withColumn("label", F.coalesce("component", "doc_id")).select(
        "place", "doc_id", "label", "least", F.min("label").over(by_place).alias("low"), F.max("label").over(by_place).alias("high"),
        F.count(F.lit(1)).over(by_place).alias("n")).where("low != high AND n > 2 AND doc_id != least")
    rows = _in_blocks(open_places, "place", F.ceil(F.col("n") / BLOCK)).join(points.select("doc_id", "point", "first", "size"), "doc_id")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in _with_end(frames):
            if frame is not None:
                held = frame if held is None else pd.concat([held, frame])
                last = held.iloc[-1]
                ended = ~((held.place == last.place) & (held.x == last.x) & (held.y == last.y))
                ready, held = held[ended], held[~ended]
            else:
                ready, held = held, None
            found = []
            for (place, x, y), group in ready.groupby(["place", "x", "y"], sort=False) if ready is not None and len(ready) else ():
                ids, label, block = (group[c].to_numpy() for c in ("doc_id", "label", "block"))
                if len(ids) < 2 or (label == label[0]).all():
                    continue
                first, tied, ties = np.stack(group["first"].to_numpy()), np.arange(len(ids)), []
                for a, b in near_points(np.stack(group.point.to_numpy()), group["size"].to_numpy(), percent):
                    new = (label[a] != label[b]) & ((x == y) | (block[a] != block[b]))
                    a, b = a[new], b[new]
                    shared = (first[a][:, :, None] == first[b][:, None]).any(axis=2)
                    new = ~(shared & (first[a] < place)).any(axis=1)
                    ties += connecting(a[new], b[new], tied)
                if ties:
                    a, b = np.sort(ties, axis=1).T  # rows are in the order of their ids
                    found.append(pd.DataFrame({"a": ids[a], "b": ids[b], "one": label[a], "two": label[b]}))
            if found:
                yield pd.concat(found).drop_duplicates()

    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "place", "x", "y").sortWithinPartitions("place", "x", "y", "doc_id").mapInPandas(
        search, "a long, b long, one long, two long").distinct()


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id``: the size of the document's
    set and the smallest ``doc_id`` that links lead to.  Documents without
    words (NULL, empty, white space) have no shingles and link with nothing.
    Ids should be unique (rows with equal ids are taken as one document);
    other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")

    def describe(frame: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(list(frame.text), words)
        places = [meeting_places(s, percent) if len(s) else np.zeros(0, dtype="i8") for s in sets]
        return pd.DataFrame({
            "doc_id": frame.doc_id, "n_shingles": [len(s) for s in sets],
            "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "places": places, "point": [point_of(s, AXES) for s in sets],
            "first": [np.resize(np.sort(p), FIRST) for p in places]})  # fewer places are repeated

    found = materialize(map_texts(
        docs, describe, "doc_id long, n_shingles long, digest binary, places array<long>, point array<int>, first array<long>"), "shingles")
    same = materialize(found.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal-sets")
    points = found.where("doc_id IS NOT NULL AND size(places) > 0").select(
        "doc_id", F.col("n_shingles").cast("int").alias("size"), "places", "point", "first")
    # Written, so that Spark knows how few they are before it moves any places.
    copies = materialize(points.select("doc_id").join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_anti"), "copies")

    place = Window.partitionBy("place")
    met = points.select("doc_id", "places").join(copies, "doc_id", "left_anti").select("doc_id", F.explode("places").alias("place"))
    places = materialize(met.withColumn("least", F.min("doc_id").over(place)).withColumn(
        "most", F.max("doc_id").over(place)).where("least != most").drop("most"), "meeting-places")

    def full(frame: pd.DataFrame) -> pd.DataFrame:
        sets = shingle_sets(list(frame.text), words)
        return pd.DataFrame({"doc_id": frame.doc_id, "size": [len(s) for s in sets], "shingles": [s.astype("i8") for s in sets],
                             "point": [point_of(s, FINE_AXES) for s in sets]})

    def full_sets(pairs: DataFrame) -> DataFrame:
        """The full sets and finer points of the pairs' documents; only their texts are read again."""
        ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
        return materialize(map_texts(docs.join(ids, "doc_id", "left_semi"), full,
                                     "doc_id long, size int, shingles array<long>, point array<int>"), "candidate-sets")

    pairs = materialize(places.where("doc_id != least").select(
        F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct(), "pairs")
    likely = _likely(pairs, points, percent)
    sets = full_sets(likely)
    links = materialize(_verified(_likely(likely, sets, percent), sets, percent), "links")
    further = materialize(_further_pairs(places, links, points, percent), "pairs")
    more = materialize(_linking(further, full_sets(further), percent), "links")
    groups = connected_components(links.unionByName(more)).select(F.col("node").alias("first"), "component")
    named = same.join(groups, "first", "left").select("digest", F.coalesce("component", "first").alias("component_id"), "copies")
    return lookup(found.select("doc_id", "n_shingles", "digest"), materialize(named, "named-sets"), ["digest"], "copies").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Groups over the whole ``documents`` table: shingles of three words, similarity of 0.9 or more."""
    return similar_documents(read_table(spark, root, "documents"), words=3, percent=90)
