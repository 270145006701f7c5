"""Finds secrets in texts: by their form, and by how random they look.

Assignments to names like ``password``, access keys and long hexadecimal
numbers are found by patterns.  Other long strings are put to three tests of
randomness over the alphabet that their characters belong to: a chi-squared
test of uniform frequencies, one of the number of runs of letters and digits,
and one of the correlation between neighbours.  A string that passes is only
reported if ordinary text would hardly look as random.  That probability
depends on the length, and a bound on it is chosen for each range of lengths, so
that few of the strings reported there are expected to be ordinary.
"""

from __future__ import annotations

import re
import string
from math import erfc, log10, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.llm.texts import map_texts
from datacollab.session import materialize
from datacollab.sources.tables import read_table

# Patterns by kind, in the order in which spans at one place are listed, and the
# characters that a match needs in its last group (or as a whole).
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

LEAST_LENGTH = 16
CANDIDATE = re.compile(f"[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}={{0,2}}")
# Alphabets from the smallest on; a string is taken to be in the first that has all its characters.
ALPHABETS = ["0123456789abcdef", "0123456789ABCDEF", "234567" + string.ascii_uppercase,
             string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
             string.digits + string.ascii_letters, string.digits + string.ascii_letters + "+/",
             string.digits + string.ascii_letters + "-_"]
REJECTED = 0.001  # probability that a random string fails one of the tests
FALSE_SHARE = 0.01  # of the reported strings, expected to be ordinary
DEEPEST = 60  # improbabilities are told apart down to 10 to the minus this


def upper_tail(z: float) -> float:
    return erfc(z / sqrt(2)) / 2


def chi_squared_tail(value: float, freedom: float) -> float:
    """Probability of a larger chi-squared value (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * freedom)
    return upper_tail(((value / freedom) ** (1 / 3) - 1 + spread) / sqrt(spread))


def kind_of(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.islower() else 2 if character.isupper() else 3


class Battery:
    """Tests of randomness, against what the corpus's ordinary text looks like.

    ``counts`` are the numbers of each ASCII character, ``changes`` the share of
    neighbouring letters and digits that differ in kind.
    """

    def __init__(self, counts: np.ndarray, changes: float):
        self.changes = min(0.5, max(changes, 0.01))
        self.repeats = []  # probability that two ordinary characters of an alphabet are equal
        for alphabet in ALPHABETS:
            share = counts[[ord(c) for c in alphabet]] + 1.0
            self.repeats.append(((share / share.sum()) ** 2).sum())

    def improbability(self, text: str) -> int:
        """Minus the decimal logarithm of the probability that ordinary text looks as random; 0 if not random."""
        body = text.rstrip("=")
        number = next((i for i, a in enumerate(ALPHABETS) if not set(body) - set(a)), None)
        if number is None or body.isdigit():
            return 0
        alphabet, n = ALPHABETS[number], len(body)
        size = len(alphabet)
        at = np.array([alphabet.index(c) for c in body])
        squares = float((np.bincount(at, minlength=size) ** 2).sum())
        uneven = size * squares / n - n
        kinds = np.array([kind_of(c) for c in body])
        changed = int((kinds[1:] != kinds[:-1]).sum())
        share = np.bincount([kind_of(c) for c in alphabet]) / size
        change = 1 - float((share ** 2).sum())
        fewer = ((n - 1) * change - changed) / sqrt((n - 1) * change * (1 - change))
        centred = at - (size - 1) / 2
        serial = abs(float((centred[1:] * centred[:-1]).sum())) / sqrt(n - 1) / ((size ** 2 - 1) / 12)
        if min(chi_squared_tail(uneven, size - 1), upper_tail(fewer), 2 * upper_tail(serial)) < REJECTED:
            return 0
        # Ordinary text repeats its characters more, and changes less between letters and digits.
        more = n * (size * self.repeats[number] - 1)
        even = upper_tail((size - 1 + more - uneven) / sqrt(2 * (size - 1 + 2 * more)))
        expected = max((n - 1) * self.changes, 1e-9)
        mixed = 0.0 if changed <= expected else (changed * log10(changed / expected) - (changed - expected) / np.log(10))
        return int(min(DEEPEST, max(0.0, mixed - log10(max(even, 1e-300)))))


def spans_of(text: str, battery: Battery) -> list[tuple[int, int, int, int]]:
    """``kind, start, end, improbability`` of each match; the last is 0 for patterns."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(kind, *m.span(), 0) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found + [(len(PATTERNS), *m.span(), battery.improbability(m.group())) for m in CANDIDATE.finditer(text)]


def learn_ordinary(docs: DataFrame) -> Battery:
    """Character counts and changes of all texts, summed up in tasks."""

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        codes = np.frombuffer("\n".join(frame.text.dropna()).encode("ascii", "replace"), dtype="u1")
        kinds = np.array([kind_of(chr(c)) if chr(c).isalnum() else 9 for c in range(128)])[codes]
        both = (kinds[1:] < 9) & (kinds[:-1] < 9)
        changed = both & (kinds[1:] != kinds[:-1])
        return pd.DataFrame({"counts": [np.bincount(codes, minlength=128)], "pairs": [both.sum()], "changed": [changed.sum()]})

    parts = map_texts(docs.select("text"), count, "counts array<long>, pairs long, changed long")
    total = parts.agg(*[F.sum(F.col("counts")[c]) for c in range(128)], F.sum("changed"), F.sum("pairs")).first()
    *counts, changed, pairs = [v or 0 for v in total]
    return Battery(np.array(counts, dtype="f8"), changed / max(1, pairs))


def length_range(length: F.Column) -> F.Column:
    """Ranges that double: 16 to 31 characters, 32 to 63 and so on."""
    return F.floor(F.log2(length)).cast("int")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each whole text: ``doc_id, spans``, one row per input row.

    ``spans`` is an array of ``kind, start, end`` in code points, by start and
    then in the order of ``KINDS``; spans of different kinds may overlap.  NULL
    and empty texts have none; repeated rows are repeated; other columns are
    ignored; an empty table gives no rows.
    """
    battery = learn_ordinary(docs)

    @F.pandas_udf("array<struct<start:int,kind:int,end:int,improbable:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "kind": k, "end": e, "improbable": p} for k, s, e, p in spans_of(t or "", battery)]
                          for t in texts])

    found = materialize(docs.select("doc_id", scan("text").alias("found")), "secrets")
    bounds = false_discovery_bounds(found.select(F.explode("found").alias("s")).where(F.col("s.kind") == len(PATTERNS)).select(
        length_range(F.col("s.end") - F.col("s.start")).alias("range"), "s.improbable"))
    least = F.array(*[F.lit(bounds.get(i, DEEPEST + 1)) for i in range(32)])
    kept = F.filter("found", lambda s: (s["kind"] < len(PATTERNS)) | (
        s["improbable"] >= F.get(least, length_range(s["end"] - s["start"]))))
    names = F.array(*map(F.lit, KINDS))
    return found.select("doc_id", F.transform(F.array_sort(kept), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def false_discovery_bounds(tested: DataFrame) -> dict[int, int]:
    """The improbability that a string of each range of lengths needs to be reported.

    It is the least one at which, by Benjamini and Hochberg's rule, no more than
    ``FALSE_SHARE`` of the strings beyond are ordinary.
    """
    counts: dict[int, np.ndarray] = {}
    for r in tested.groupBy("range", "improbable").count().collect():
        counts.setdefault(r["range"], np.zeros(DEEPEST + 1))[r.improbable] = r["count"]
    bounds = {}
    for lengths, n in counts.items():
        beyond = n[::-1].cumsum()[::-1]
        enough = (beyond > 0) & (n.sum() * 10.0 ** -np.arange(DEEPEST + 1) <= FALSE_SHARE * beyond)
        if enough.any():
            bounds[lengths] = int(enough.argmax())
    return bounds


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: numbers per pattern, a digest of
    their spans, and all spans as ``kind:start:end``, joined by commas."""
    found = find_secrets(read_table(spark, root, "documents"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *map(number, PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
