"""Repeated, missing and mixed rows in the corpus operators.  All rows are made up for the tests."""

import collections

from datacollab.llm import exact_dedup, sharding, url_filter, vector_forest


def test_copies_with_missing_ids(spark):
    rows = [(7, "a b"), (None, "a  b"), (9, "a\tb"), (None, "x"), (None, "x"), (3, None), (3, "")]
    got = collections.Counter(map(tuple, exact_dedup.find_copies(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", "keep_id", "group_size", "kept").collect()))
    assert got == {(7, 7, 3, True): 1, (None, 7, 3, False): 1, (9, 7, 3, False): 1, (None, None, 2, True): 2, (3, 3, 2, True): 2}


def test_shards_of_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c")] * 4
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert collections.Counter(r.doc_id for r in got) == {1: 12, None: 8}
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(4) for i in range(5)]


PAGES = "page_id long, url string, host string, score int, row string"  # the last three clash with names used inside


def judged(spark, rows, **kwargs):
    return url_filter.judge_urls(spark.createDataFrame([(*r, "h", 1, "r") for r in rows], PAGES), **kwargs).collect()


def test_pages_with_equal_and_missing_ids_are_judged_one_by_one(spark):
    rows = [(i, f"https://shop.com/good/{i}") for i in range(60)] + [(i, f"https://casino.net/es/spin{i}") for i in range(60)]
    asked = [(5, "https://shop.org/good/7"), (5, "https://casino.org/es/spin7"), (None, "https://shop.org/good/8"), (None, "https://casino.org/es/spin8"),
             (None, None)]
    got = judged(spark, rows + asked)
    assert len(got) == 125
    assert {r.host + r.path: r.verdict for r in got if r.host.endswith(".org")} == {
        "shop.org/good/7": "allow", "casino.org/es/spin7": "block", "shop.org/good/8": "allow", "casino.org/es/spin8": "block"}
    assert all(r.score is not None for r in got if r.rule is None)


def test_threshold_without_held_out_examples_of_a_side(spark):
    # No blocked page has an id whose checksum holds it out of the models.
    from zlib import crc32

    kept = [i for i in range(400) if crc32(str(i).encode()) % 5]
    rows = [(i, f"https://shop.com/good/{i}") for i in range(60)] + [(i, f"https://casino.net/es/spin{i}") for i in kept[:60]]
    got = judged(spark, [*rows, (900, "https://casino.org/es/spin77"), (901, "https://shop.org/good/77")])
    assert {r.page_id: r.verdict for r in got if r.page_id >= 900} == {900: "block", 901: "allow"}
    only = judged(spark, [*rows[:60], (900, "https://casino.org/es/spin77")])
    assert {r.verdict for r in only} == {"allow"}


def test_vectors_link_with_those_of_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.01]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [0.0, 1.0]), (6, [1.0]), (7, None), (8, [])]
    got = vector_forest.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        1: (1, 1, True), 2: (1, 1, False), 3: (1, 3, True), 4: (1, 3, False), **{i: (0, i, True) for i in (5, 6, 7, 8)}}
