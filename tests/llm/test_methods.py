"""The operators' methods, step by step, against plain recomputation.  All texts and URLs are made up for the tests."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from datacollab.llm import language, packing, quality, sharding, url_filter


def test_flat_trees_equal_walking_them():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((600, 5)).round(1)
    forest = quality.fit_forest(x, (x[:, 0] + x[:, 2] * x[:, 3] > 0.3).astype("f8"))
    for row, score in zip(x[:50], forest.score(x[:50]), strict=True):
        total = forest.start
        for splits, limits, leaves in zip(forest.splits, forest.limits, forest.leaves, strict=True):
            node = 0
            while node < len(splits):
                node = 2 * node + (2 if row[splits[node]] > limits[node] else 1)
            total += leaves[node - len(splits)]
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def test_neighbours_come_by_their_bm25_scores():
    rng = random.Random(2)
    docs = [np.array(rng.choices(range(400), [1 / (i + 1) for i in range(400)], k=rng.choice((5, 40, 200))), dtype="<u4") for _ in range(300)]
    held = collections.Counter(t for d in docs for t in set(d.tolist()))
    mean = sum(map(len, docs)) / len(docs)

    def bm25(seed, doc):
        counts = collections.Counter(docs[doc].tolist())
        return sum(math.log(1 + (len(docs) - held[t] + 0.5) / (held[t] + 0.5)) * counts[t] * (packing.K1 + 1)
                   / (counts[t] + packing.K1 * (1 - packing.B + packing.B * len(docs[doc]) / mean)) for t in set(docs[seed].tolist()) if t in counts)

    index = packing.Bm25Shard(docs)
    for seed in (0, 7, 8, 150):
        used = rng.sample(range(300), 60)
        index.free[[seed, *used]] = False
        scores = [bm25(seed, d) for d in index.neighbours(seed)]
        assert scores == pytest.approx(sorted(scores, reverse=True), rel=1e-5)
        expected = [d for d in range(300) if index.free[d] and bm25(seed, d) > 0]
        assert len(scores) == len(expected)


def test_profiles_bundle_every_trigram():
    text = "Abc abd, é!"
    letters = {c: v for c, v in zip("abcdé ", language.letter_vectors(np.array([*map(ord, "abcdé"), language.BLANK])), strict=True)}
    total = np.zeros(language.DIMENSIONS)
    plain = " abc abd é "
    for one, two, three in zip(plain, plain[1:], plain[2:]):
        if two != " ":
            total += np.roll(letters[one], 2) * np.roll(letters[two], 1) * letters[three]
    assert np.allclose(language.bundle([text])[0], total)


def test_languages_have_the_nearest_prototype(spark):
    rng = random.Random(1)
    kinds = {"aa": "abcdefgh", "bb": "hijklmno"}
    texts = [(i, " ".join("".join(rng.choices(kinds[k], k=5)) for _ in range(30)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    prototypes = language.learn_languages(docs)
    learnt = {r.doc_id for r in docs.where(~language.held_out()).collect()}
    unit = {i: v / np.linalg.norm(v) for i, v in enumerate(language.bundle([t for _, t, _ in texts]))}
    for name, found in prototypes.items():
        plain = sum(unit[i] for i, _, k in texts if k == name and i in learnt)
        assert np.allclose(found, plain / np.linalg.norm(plain), atol=1e-5)
    for r in language.identify_languages(docs, prototypes).collect():
        cosines = {k: float(unit[r.doc_id] @ v) for k, v in prototypes.items()}
        assert r.lang_pred == max(cosines, key=cosines.get) and r.score == pytest.approx(max(cosines.values()), abs=1e-4)


def test_smoothed_probabilities(spark):
    """Witten-Bell smoothing over contexts of falling length, gram by gram."""
    urls = {"allowed": ["shop/a", "shop/b", "ship"], "blocked": ["spin/a", "spam"]}
    order, counts = url_filter.ORDER, {}
    grams = collections.defaultdict(collections.Counter)
    for side, texts in urls.items():
        counts[side] = collections.defaultdict(collections.Counter)
        for t in texts:
            t = url_filter.START * (order - 1) + t + url_filter.END
            for i in range(len(t) - order + 1):
                gram = t[i:i + order]
                grams[gram][side] += 1
                for n in range(order):
                    counts[side][gram[order - 1 - n:-1]][gram[-1]] += 1

    def probability(side, gram):
        p = 1 / url_filter.ALPHABET
        for n in range(order):
            seen = counts[side].get(gram[order - 1 - n:-1])
            if seen:
                p = (seen[gram[-1]] + len(seen) * p) / (seen.total() + len(seen))
        return p

    examples = spark.createDataFrame([(g, c["allowed"], c["blocked"]) for g, c in grams.items()], "gram string, allowed long, blocked long")
    wanted = [*grams, "xxxxx", "shopx", "\x02\x02\x02\x02q"]
    got = url_filter.gram_ratios(examples, spark.createDataFrame([(g,) for g in wanted], "gram string")).collect()
    assert {r.gram: pytest.approx(r.ratio) for r in got} == {g: math.log(probability("allowed", g) / probability("blocked", g)) for g in wanted}


def test_propagation_gathers_linked_documents(spark):
    members = spark.range(2000).select(F.col("id").alias("doc_id"), F.unhex(F.sha2((F.floor(F.col("id") / 4)).cast("string"), 256)).alias("link"))

    def split(labels):
        return labels.groupBy("link").agg(F.countDistinct("shard").alias("n")).where("n > 1").count()

    begin = members.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(8)))
    end = sharding.propagate(members, 8, 400)  # room for 3,200 documents
    assert split(begin) > 450 and split(end) < 25
    assert end.groupBy("shard").count().agg(F.max("count")).first()[0] <= 400
