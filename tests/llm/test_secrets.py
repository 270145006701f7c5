"""Secrets planted in ordinary text.  All credentials are made up for the tests."""

import hashlib
import random
import re
import string

import pytest

from datacollab.llm.secrets import document_secrets, find_secrets

DOCS = "doc_id long, text string, found string, lang string"  # the last two clash with names used inside
PLAIN = ["internationalisation of the characteristically", "see https://example.com/en/documentation/getting-started_now",
         "card 4929 1234 5678 9012 or 4929123456789012", "call get_user_name_from_database_connection2", "2024-01-09T16-30-27-688",
         "0123456789abcdefghijklmnopqrstuvwxyz", "a" * 40, "aaaaaaaabbbbbbbb", "abababababababababab"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["river", "stone", "the", "of", "Green", "north", "seven", "light", "sound", "and"]
    planted = {}
    for name, letters, size in (("hex", "0123456789abcdef", 40), ("base64", string.ascii_letters + string.digits + "+/", 44),
                                ("upper", string.ascii_uppercase + string.digits, 32)):
        for i in range(20):
            planted[f"{name}{i}"] = "".join(rng.choice(letters) for _ in range(size))
    texts = [" ".join(rng.choices(words, k=60)) + " " + p for p in PLAIN]
    texts += [" ".join(rng.choices(words, k=30)) + f" É🙂 {p} " + " ".join(rng.choices(words, k=30)) for p in planted.values()]
    odd = [None, "", 'API_KEY = "abc"', "secret=token:abcdef", "Password: hunter22", "AKIA" + "Z9" * 8, "AKIA" + "Z9" * 7, "ſecret=abcdefgh"]
    return texts + odd, list(planted.values())


def test_spans(spark, texts):
    texts, planted = texts
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)] + [(1, texts[1], "x", None)], DOCS).repartition(3)
    rows = find_secrets(docs).collect()
    assert len(rows) == len(texts) + 1
    got = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start:s.end]) for s in r.spans] for r in rows}
    random_ones = [[t for k, t in got[i] if k == "random"] for i in range(len(texts))]
    first = len(PLAIN)
    assert not any(random_ones[:first])
    caught = sum(random_ones[first + i] == [p] for i, p in enumerate(planted))
    assert caught >= 0.95 * len(planted)
    odd = first + len(planted)
    assert [[s for s in got[odd + i] if s[0] != "random"] for i in range(8)] == [
        [], [], [], [], [("assign", "Password: hunter22")], [("access", "AKIA" + "Z9" * 8)], [], []]
    assert find_secrets(docs.limit(0)).count() == 0


def test_digest_of_the_patterns(spark, texts, tmp_folder):
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts[0])], DOCS)
    docs.write.parquet(f"{tmp_folder}/documents.parquet")
    for r in document_secrets(spark, tmp_folder).collect():
        text = texts[0][r.doc_id] or ""
        found = [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
        pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        found += [(m.start(), 0, m.end()) for m in re.finditer(pattern, text, re.A) if len(m.group(2)) >= 6]
        listed = [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(found)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(filter(None, listed)) <= set(r.spans.split(",")) and r.n_hex == sum(k == 2 for _, k, _ in found)
