"""Quality classifier: histogram gradient-boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents.  Each is a
complete binary tree kept as arrays, so a batch of documents walks all trees
at once with a few array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.llm.texts import map_texts
from datacollab.sources.tables import read_table

SAMPLE_ROWS = 20_000  # labelled documents used for fitting, at most about this many
TREES, DEPTH, BINS, RATE, SMOOTH = 80, 4, 64, 0.15, 5.0
ACCEPT = 0.3

_CLASSES = np.zeros(256, dtype="i8")  # of bytes: 0 other ASCII marks
for _chars, _class in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3),
                       (b" ", 4), (b"\n", 5), (b"\t\r\x0b\x0c", 6), (b".", 7), (b",", 8), (b"!?", 9), (b"#$%&*@^~|<>{}[]\\=+_/", 10),
                       (b"'\"-:;()", 11), (bytes(range(128, 256)), 12)):
    _CLASSES[list(_chars)] = _class
KINDS = 13
FEATURES = KINDS + 11


def statistics(text: str) -> list[float]:
    """Numbers that describe the form of a whole text; never who wrote it or where."""
    data = text.encode("utf-8", "replace")
    size = len(data)
    counts = np.bincount(np.frombuffer(data, dtype="u1"), minlength=256)
    kinds = np.bincount(_CLASSES, counts, minlength=KINDS) / max(1, size)
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n, distinct = max(1, len(words)), set(words)
    used = counts[counts > 0] / max(1, size)
    return [*kinds, np.log1p(size), np.log1p(len(words)), size / n, len(distinct) / n, np.log1p(len(lines)),
            len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)), float(-(used * np.log(used)).sum()),
            sum(map(len, distinct)) / max(1, len(distinct)), float(used.max()) if size else 0.0,
            len(distinct) / n ** 0.5]


@dataclass
class Forest:
    """Boosted trees as arrays: ``splits`` and ``limits`` by tree and inner node, ``leaves`` by tree and leaf."""

    start: float
    splits: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees = np.arange(len(self.splits))
        node = np.zeros((len(x), len(trees)), dtype="i8")
        rows = np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.splits[trees, node]] > self.limits[trees, node])
        total = self.start + self.leaves[trees, node - (2 ** DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_forest(x: np.ndarray, y: np.ndarray) -> Forest:
    """Fits trees to log loss.  Each level builds gradient histograms of all its
    nodes and features at once and takes every node's best split."""
    inner, rows = 2 ** DEPTH - 1, len(y)
    splits, limits, leaves = (np.zeros((TREES, inner), dtype="i8"), np.full((TREES, inner), np.inf),
                              np.zeros((TREES, inner + 1)))
    share = (y.sum() + 1) / (rows + 2)
    start = float(np.log(share / (1 - share)))
    if not rows or y.min() == y.max():
        return Forest(start, splits, limits, leaves)
    width = x.shape[1]
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)  # BINS - 1 upper limits per feature
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(width)], axis=1)
    cells = binned + np.arange(width) * BINS
    total = np.full(rows, start)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(rows, dtype="i8")
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width * BINS + cells).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), minlength=nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                    for v in (gradient, weight))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + SMOOTH) + (g_all - g) ** 2 / (h_all - h + SMOOTH) - g_all ** 2 / (h_all + SMOOTH)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            splits[t, first:first + nodes], limits[t, first:first + nodes] = feature, edges[cut, feature]
            mine = node - first
            node = 2 * node + 1 + (binned[np.arange(rows), feature[mine]] > cut[mine])
        leaf = node - inner
        leaves[t] = RATE * np.bincount(leaf, gradient, minlength=inner + 1) / (
            np.bincount(leaf, weight, minlength=inner + 1) + SMOOTH)
        total = total + leaves[t][leaf]
    return Forest(start, splits, limits, leaves)


def held_out() -> F.Column:
    """Whether a document is never learnt from: a fifth, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fits the classifier on labelled documents that aren't held out.

    Of more than ``sample_rows`` of them, a hash of the id picks about so many.
    Only their statistics reach the driver.  Rows without a label are ignored.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("y"))
    share = min(1.0, sample_rows / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def describe(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"y": frame.y, "x": [statistics(t or "") for t in frame.text]})

    got = map_texts(rows.select("text", "y"), describe, "y int, x array<double>").toPandas()
    x = np.array(got.x.tolist(), dtype="f8").reshape(len(got), FEATURES)
    return fit_forest(x, got.y.to_numpy(dtype="f8"))


def quality_score(forest: Forest, text: F.Column) -> F.Column:
    """The probability of good quality of each whole text; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t or "") for t in texts]).reshape(len(texts), FEATURES)
        return pd.Series(forest.score(x))

    return score(text)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Scores every document: ``doc_id, held_out, score, predicted``.

    ``predicted`` is 1 from a score of 0.3 on.  NULL counts as the empty text,
    which is scored like any other.  One row per input row; other columns are
    ignored.  A classifier that saw no labels scores 0.5.
    """
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(forest, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the whole ``documents`` table, as ``labels.quality`` marks it."""
    docs = read_table(spark, root, "documents")
    return score_quality(docs, learn_quality(docs, read_table(spark, root, "labels")))
