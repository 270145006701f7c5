"""Corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from datacollab.llm import (exact_dedup, language, ngram_join, packing, piece_encoding, piece_model, quality, sharding,
                            token_counts, url_filter, vector_forest)

DOCS = "doc_id long, text string, lang string, digest string, copies long"  # the last two clash with names used inside
ODD = [None, "", " ", "\n\t", "a", "a ", "É!", "🙂 🙂", "12 34", "▁ x", "one two", "One  two", "x" * 50_000, "<|endoftext|>"]


def words(rng, n):
    return " ".join(rng.choice(("stone", "river", "cloud", "green", "north", "seven", "paper", "light", "sound", "glass"))
                    + rng.choice("abcdefghij") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, rng.choice((3, 9, 12, 40, 200))) for _ in range(60)]
    near = []
    for t in base[:30]:
        w = t.split()
        w[rng.randrange(len(w))] = "changed"
        near.append(" ".join(w))
    hot = words(rng, 150).split()  # many near copies of one text
    for i in range(40):
        w = list(hot)
        w[i % 7] = f"edit{i}"
        near.append(" ".join(w))
    return ODD + base + near + base[:10] * 3 + [base[0]] * 30


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3 + 1, t, None, "x", 7) for i, t in enumerate(texts)], DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def ids(texts):
    return {i * 3 + 1: t for i, t in enumerate(texts)}


def test_exact_copies(docs, texts, empty):
    groups = collections.defaultdict(list)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in ids(texts).items()}
    for i, t in plain.items():
        groups[t].append(i)
    got = by_id(exact_dedup.find_copies(docs))
    assert len(got) == len(texts)
    for i, t in plain.items():
        r = got[i]
        assert (r.keep_id, r.group_size, r.kept) == (min(groups[t]), len(groups[t]), i == min(groups[t]))
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert exact_dedup.find_copies(empty).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, texts, empty):
    got = by_id(sharding.assign_shards(docs, 4))
    shards = collections.defaultdict(list)
    for r in got.values():
        shards[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1 and len(shards) == 4
    places = collections.defaultdict(set)
    for i, t in ids(texts).items():
        assert (got[i]["size"], got[i].text_crc32) == (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
        places[t or ""].add(got[i].shard)
    assert sum(len(p) > 1 for p in places.values()) <= 1
    assert sharding.assign_shards(empty).count() == 0


def test_shards_split_a_text_that_fills_most_of_the_table(spark):
    docs = spark.createDataFrame([(i, "same" if i % 3 else f"t{i}") for i in range(300)], "doc_id long, text string")
    rows = sharding.assign_shards(docs, 8).collect()
    assert set(collections.Counter(r.shard for r in rows).values()) <= {37, 38}


@pytest.mark.parametrize("copies", [2, 5])
def test_shards_keep_copies_together_without_free_room(spark, copies):
    docs = spark.createDataFrame([(i, f"t{i // copies}") for i in range(800)], "doc_id long, text string")
    rows = sharding.assign_shards(docs, 8).collect()
    assert collections.Counter(r.shard for r in rows) == dict.fromkeys(range(8), 100)
    assert len({(r.doc_id // copies, r.shard) for r in rows}) == 800 // copies


def test_a_split_group_moves_to_a_shard_that_holds_none_of_it():
    free = [1, 2, 9]
    assert sharding.allot([(b"a", 3), (b"b", 5)], free) == [(b"b", 2, 0, 5), (b"a", 2, 0, 3)] and free == [1, 2, 1]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(docs, texts, empty, size, percent):
    sets = {}
    for i, t in ids(texts).items():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
    component = {i: i for i in sets}
    order = sorted(sets)
    for a in order:
        for b in order:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = by_id(ngram_join.similar_documents(docs, size, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), component[i]) for i in sets}
    assert ngram_join.similar_documents(empty).count() == 0


def test_rtree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 6, (400, 8))
    points[200:] = points[:200] + (rng.random((200, 8)) < 0.1)
    sizes = points.sum(axis=1)
    found = {tuple(sorted(p)) for a, b in ngram_join.near_points(points, sizes, 90) for p in zip(a.tolist(), b.tolist())}
    shared = np.minimum(points[:, None], points[None]).sum(axis=2)
    true = {(a, b) for a in range(400) for b in range(a + 1, 400) if shared[a, b] * 190 >= 90 * (sizes[a] + sizes[b])}
    assert true <= found


def test_pieces_equal_the_library_and_decode(docs, texts, empty):
    import sentencepiece

    data = piece_model.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    encoded = piece_encoding.encode_documents(docs, data)
    got = by_id(encoded)
    more = ["a   b", "  lead", "trail  ", "x==y\n  z", "日本 é"]
    machine = piece_encoding.transducer(data)
    assert all(np.frombuffer(machine.encode(t), "<u4").tolist() == library.encode(t) for t in more)
    decoded = by_id(piece_encoding.decode_documents(encoded, data))
    for i, t in ids(texts).items():
        assert list(got[i].ids) == library.encode(t or "")
        assert decoded[i].text == (t or "").replace("▁", " ")
    assert all(r.round_trip for r in piece_encoding.round_trips(docs.where("text NOT LIKE '%▁%'"), data).collect())
    assert piece_encoding.round_trips(empty, data).count() == 0


def test_token_counts_equal_a_unigram_model(docs, texts, empty):
    from tokenizers import models

    data = piece_model.model_bytes()
    scores = token_counts.log_probabilities(data)
    model = models.Unigram([("<unk>", 0.0), *scores.items()], 0, False)
    got = by_id(token_counts.count_tokens(docs, data))
    for i, t in ids(texts).items():
        if t and len(t) < 10_000 and all(c in scores for c in t.replace(" ", "")):
            assert got[i].n_tokens == sum(len(model.tokenize("▁" + w)) for w in t.split(" "))
    assert got[1].n_tokens == 0 and len(got) == len(texts)
    assert token_counts.count_tokens(empty, data).count() == 0


def test_packing_holds_every_token_once(docs, texts, empty):
    from tokenizers import Tokenizer

    text = packing.tokenizer_text()
    plain = Tokenizer.from_str(text)
    pieces = packing.pack_documents(docs, text, window=256).collect()
    sequences, parts = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        parts[p.doc_id].append(p)
    for s in sequences.values():
        at = 0
        for p in sorted(s, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    for i, t in ids(texts).items():
        tokens = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for p in sorted(parts[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(tokens)
            assert p.ids_crc32 == zlib.crc32(tokens[at:at + p.length].tobytes())
            at += p.length
        assert at == len(tokens)
    assert packing.pack_documents(empty, text).count() == 0


def test_quality_on_held_out_documents(spark, empty):
    rng = random.Random(2)
    rows = [(i, words(rng, 60) if i % 3 else "".join(rng.choice("#$%&XY9 ") for _ in range(300))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (9001, None), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(9001, None)], "doc_id long, quality int")
    got = by_id(quality.score_quality(docs, quality.learn_quality(docs, labels)))
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert held == [i for i in range(600) if got[i].held_out]
    assert np.mean([got[i].predicted == int(i % 3 > 0) for i in held]) > 0.97
    assert got[9001].score == got[9002].score and 0 <= got[9001].score <= 1
    nothing = quality.learn_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, nothing).collect()} == {0.5}
    assert quality.score_quality(empty, nothing).count() == 0


def test_languages_of_held_out_documents(spark, docs, empty):
    rng = random.Random(3)
    sounds = {"aa": ("lo", "mi", "ra", "ne"), "bb": ("sch", "ung", "kro", "wet"), "cc": ("éau", "ouç", "ère", "ieu")}
    rows = [(i, " ".join("".join(rng.choice(sounds[s]) for _ in range(3)) for _ in range(25)), s)
            for i, s in enumerate(list(sounds) * 100)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language.learn_languages(known)
    got = by_id(language.identify_languages(known, prototypes))
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert np.mean([got[i].lang_pred == s for i, _, s in held]) > 0.97
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, prototypes).collect()}
    assert all((odd[i * 3 + 1] == "und") == (not any(c.isalpha() for c in t or "")) for i, t in enumerate(ODD))
    assert language.learn_languages(empty) == {}
    assert language.identify_languages(empty, {}).count() == 0


def test_url_rules_and_models(spark):
    urls = [None, "", "no-mark", "http://A.Com/x?y#z", "https://example.com/en/1", "https://www.example.com/en/1", "x://net/es/",
            "http://b.net/es/q", "http://com", "http://notcom/", "http://a.org/p://q/"]
    urls += [f"http://good{i}.com/page/{i}" for i in range(60)] + [f"http://bad{i}.net/fr/spam{i}" for i in range(60)]
    urls += ["http://good7.org/page/7", "http://bad7.org/fr/spam7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    parts = [("", ""), ("", ""), ("", ""), ("a.com", "/x"), ("example.com", "/en/1"), ("www.example.com", "/en/1"), ("net", "/es/"),
             ("b.net", "/es/q"), ("com", ""), ("notcom", "/"), ("a.org", "/p://q/")]
    assert [(got[i].host, got[i].path) for i in range(11)] == parts
    assert [got[i].rule for i in range(11)] == [None, None, None, "com/", "example.com/en/", "www.example.com/en/", "net/es/", "net/es/",
                                                None, None, None]
    assert [got[i].verdict for i in range(3, 8)] == ["allow", "block", "allow", "block", "block"]
    assert (got[len(urls) - 2].verdict, got[len(urls) - 1].verdict) == ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((900, 16))
    rows = [*base, *(base[:200] + 0.05 * rng.standard_normal((200, 16))), *base[:50], *[base[0]] * 40]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0], []]
    data = [(i, list(map(float, v)), 1) for i, v in enumerate(rows)] + [(5000 + i, v, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, copies int")
    got = {r.vec_id: r for r in vector_forest.near_vectors(frame).collect()}
    true = near.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert len(got) == len(data) and (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert all(got[5000 + i].n_links == 0 and got[5000 + i].kept for i in range(len(odd)))
    assert vector_forest.near_vectors(frame.limit(0)).count() == 0


def test_links_in_a_large_group_of_near_equal_vectors(spark):
    rng = np.random.default_rng(6)
    rows = np.concatenate([np.ones((36_000, 8)) + 0.01 * rng.standard_normal((36_000, 8)), rng.standard_normal((2_000, 8))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(rows)), "embedding": rows.tolist()})).repartition(8)
    got = vector_forest.near_vectors(frame).toPandas().sort_values("vec_id")
    true = np.concatenate([(part @ unit.T >= 0.95).sum(axis=1) - 1 for part in np.array_split(unit, 40)])
    found = got.n_links.to_numpy()
    assert len(got) == len(rows) and (found <= true).all() and found.sum() >= 0.99 * true.sum()
    assert (found[:36_000] >= 35_999).all() and (got.component_id[:36_000] == 0).all()


def test_neighbours_share_any_term():
    seed = np.array([*range(100, 140), *range(30), 50], dtype="<u4")  # 40 terms of its own
    others = [np.array([*range(30), 60], dtype="<u4"), np.array([50, 61], dtype="<u4"), np.array([62, 63], dtype="<u4")]
    index = packing.Bm25Shard([seed, *others, *others[:1]])
    index.free[0] = False
    assert list(index.neighbours(0)) == [1, 4, 2]
    index.free[[1, 4]] = False
    assert list(index.neighbours(0)) == [2]


def test_pipeline_keeps_one_row_of_each_text(spark):
    import corpus_pipeline

    rng = random.Random(8)
    one, two, three = (words(rng, 60) for _ in range(3))
    rows = [(5, one), (5, one), (None, two), (7, two), (None, three), (None, three), (5, words(rng, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        got = {(r.doc_id, r.text) for r in stage(spark, docs, "").collect()}
        assert got == {(5, one), (7, two), (None, three), rows[-1]} and stage(spark, docs, "").count() == 4


def test_pipeline_drops_texts_in_no_known_language(spark):
    import corpus_pipeline

    rng = random.Random(9)
    known = [(i, words(rng, 60), "aa") for i in range(200)]
    other = " ".join("".join(rng.choice("жщфыэюябдг") for _ in range(6)) for _ in range(60))
    docs = spark.createDataFrame([*known, (900, other, None), (901, "12 34", None), (902, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == set(range(200))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, "").collect()} == {*range(200), 900}


def test_pipeline_keeps_and_packs(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == columns, name
        assert 0 < kept.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, root)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert packed.count() > 0


def test_two_groups_are_linked_by_one_pair_or_by_any(spark):
    near, far = list(range(20)), list(range(100, 120))
    sets = spark.createDataFrame([(1, 20, near), (2, 20, far), (3, 20, near), (4, 20, near), (5, 20, near)],
                                 "doc_id long, size int, shingles array<long>")
    pairs = spark.createDataFrame([(1, 2, 1, 2), (1, 3, 1, 2), (1, 4, 1, 4), (1, 5, 1, 4)], "a long, b long, one long, two long")
    assert sorted(map(tuple, ngram_join._linking(pairs, sets, 90).collect())) == [(1, 3), (1, 4)]


def test_only_likely_pairs_bring_their_full_sets(spark, monkeypatch):
    rng = random.Random(5)
    passage = words(rng, 12)
    # Made-up texts: all share a passage, and the last one is a near copy of the first.
    texts = [f"{passage} {words(rng, 60)}" for _ in range(60)]
    texts.append(texts[0] + " end")
    written = {}

    def record(df, name="stage"):
        kept = materialize(df, name)
        written[name] = written.get(name, 0) + kept.count()
        return kept

    materialize = ngram_join.materialize
    monkeypatch.setattr(ngram_join, "materialize", record)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: i for i in range(60)} | {60: 0}
    assert written["meeting-places"] > 60 and written["candidate-sets"] == 2


def test_a_place_gives_fewer_likely_pairs_than_documents(spark):
    # Made-up points: 50 equal ones, then 50 others, and no document is linked yet.  All meet at three places.
    points = spark.createDataFrame([(i, [4, 0] if i < 50 else [0, 4], [7, 8], 4) for i in range(100)],
                                   "doc_id long, point array<int>, first array<long>, size int")
    places = points.select(F.explode(F.array(*(F.lit(x).cast("long") for x in (7, 8, 9)))).alias("place"), "doc_id",
                           F.lit(0).cast("long").alias("least"))
    pairs = ngram_join._further_pairs(places, spark.createDataFrame([], "a long, b long"), points, 90)
    assert pairs.count() == 48 + 49  # the smallest document is compared with all others before
    assert {tuple(r) for r in ngram_join.connected_components(pairs).groupBy("component").count().collect()} == {(1, 49), (50, 50)}


@pytest.mark.parametrize("block", [8192, 16])
def test_links_among_likely_documents_join_their_groups(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    # Made-up sets: each shares 36 of 40 shingles with the next one, and too few with those further on.
    sets = spark.createDataFrame([(i, 40, list(range(4 * i, 4 * i + 40))) for i in range(60)], "doc_id long, size int, shingles array<long>")
    pairs = spark.createDataFrame([(0, i, 0, i) for i in range(1, 60) if i != 30], "a long, b long, one long, two long")
    links = ngram_join._linking(pairs, sets, 80).collect()
    assert {tuple(sorted(x)) for x in links} == {(i, i + 1) for i in range(59) if i not in (29, 30)}
