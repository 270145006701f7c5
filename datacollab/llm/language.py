"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the first rotated twice, the second once, multiplied.
The bundle (sum) of a text's vectors is its profile; the bundle of all texts
in a language is the language's prototype.  A text gets the language whose
prototype has the highest cosine with its profile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.llm.texts import kept, map_texts
from datacollab.session import materialize
from datacollab.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
BLANK = 0  # stands for whatever separates words
CODE = 21  # bits of a character code
GRAMS = 2048  # trigrams bound at once; each takes some kilobytes
FIT_ROWS = 30  # held-out documents that a rejection limit is fitted on, at least


def _letters() -> np.ndarray:
    """Lower-case code of each letter below 65,536; BLANK for other characters."""
    codes = np.zeros(1 << 16, dtype="i8")
    for c in range(1 << 16):
        low = chr(c).lower()
        if chr(c).isalpha():
            codes[c] = ord(low) if len(low) == 1 else c
    return codes


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of a whole text, as numbers, with their counts."""
    letters = kept("letters", _letters)
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype("i8")
    high = chars >= 1 << 16
    codes = letters[np.where(high, 0, chars)]
    if high.any():
        codes[high] = [c if chr(c).isalpha() else BLANK for c in chars[high]]
    codes = np.concatenate(([BLANK], codes, [BLANK]))
    codes = codes[np.append(True, (codes[1:] != BLANK) | (codes[:-1] != BLANK))]  # one blank between words
    triples = codes[:-2] << 2 * CODE | codes[1:-1] << CODE | codes[2:]
    return np.unique(triples[codes[1:-1] != BLANK], return_counts=True)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each character code."""
    x = codes.astype("u8")[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(DIMENSIONS, dtype="u8") * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x >> np.uint64(63)).astype("f4") * 2) - 1


def gram_vectors(triples: np.ndarray) -> np.ndarray:
    """Binds each trigram's letters into one vector."""
    mask = (1 << CODE) - 1
    letters, at = np.unique(np.concatenate([triples >> 2 * CODE, triples >> CODE & mask, triples & mask]), return_inverse=True)
    vectors = letter_vectors(letters)
    first, second, third = at.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def bundle(texts: list[str]) -> np.ndarray:
    """Profiles of texts; a row of zeros for a text without letters."""
    return bundle_grams([grams(t) for t in texts])


def bundle_grams(counted: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Profiles of texts whose trigrams are counted."""
    out = np.zeros((len(counted), DIMENSIONS), dtype="f4")
    step = 256
    for begin in range(0, len(counted), step):
        part = counted[begin:begin + step]
        triples, at = np.unique(np.concatenate([t for t, _ in part]), return_inverse=True)
        counts = np.zeros((len(part), len(triples)), dtype="f4")
        counts[np.repeat(np.arange(len(part)), [len(t) for t, _ in part]), at] = np.concatenate([n for _, n in part])
        for low in range(0, len(triples), GRAMS):
            out[begin:begin + step] += counts[:, low:low + GRAMS] @ gram_vectors(triples[low:low + GRAMS])
    return out


def held_out() -> F.Column:
    """Whether a document is never learnt from: a quarter, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes: the summed unit profiles of all documents of each ``lang``.

    Uses every document with a language and letters that isn't held out.
    Tasks add up their own texts, so one vector per task and language is
    shuffled.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out()).select("text", "lang")

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        profiles = bundle([t or "" for t in frame.text])
        profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
        names, at = np.unique(frame.lang.to_numpy(dtype=str), return_inverse=True)
        sums = np.zeros((len(names), DIMENSIONS))
        np.add.at(sums, at, profiles)
        return pd.DataFrame({"lang": names, "vector": list(sums)})

    parts = map_texts(known, add, "lang string, vector array<double>")
    total = parts.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(
        F.sum("value").alias("value")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v"))
    found = {r.lang: np.array(r.value) for r in total.select("lang", F.col("v.value").alias("value")).collect()}
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if np.linalg.norm(v) > 0}


def language(prototypes: dict[str, np.ndarray], text: F.Column) -> F.Column:
    """``struct(lang, score, variety)`` of each whole text; ``und`` if it is NULL or has no letter.

    ``variety`` is the number of binary digits of its count of distinct trigrams, 0 without letters.
    """
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    matrix = np.array([*prototypes.values(), np.zeros(DIMENSIONS)]).astype("f4")

    @F.pandas_udf("lang string, score double, variety int")
    def predict(texts: pd.Series) -> pd.DataFrame:
        counted = [grams(t or "") for t in texts]
        profiles = bundle_grams(counted)
        norms = np.linalg.norm(profiles, axis=1)
        cosines = profiles @ matrix.T / np.maximum(norms, 1e-9)[:, None]
        cosines[:, -1] = np.where(norms > 0, -2, 2)
        best = cosines.argmax(axis=1)
        score = np.where(best == len(names) - 1, 0, np.clip(cosines.max(axis=1), 0, 1))
        return pd.DataFrame({"lang": names[best], "score": score.astype("f8"), "variety": [len(t).bit_length() for t, _ in counted]})

    return predict(text)


def rejection_limits(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> list[float]:
    """The score that a text of each ``variety``, from 0 on, needs to be in a known language.

    Fitted on held-out documents whose ``lang`` is found: all of them pass, and so
    does what lies within six standard deviations of their mean.  Texts with few
    distinct trigrams score low in any language, so each variety has its own limit;
    one with too few documents to fit has that of the variety below.
    """
    # Written, because a filter on the scores would otherwise compute them a second time.
    known = materialize(docs.where(F.col("lang").isNotNull() & held_out()).select(
        F.col("lang").alias("known"), language(prototypes, F.col("text")).alias("found")), "scores").select("known", "found.*")
    fitted = known.where("known = lang AND variety > 0").groupBy("variety").agg(
        F.least(F.min("score"), F.avg("score") - 6 * F.stddev_pop("score")).alias("least"), F.count(F.lit(1)).alias("n"))
    found, limits = {r.variety: r.least for r in fitted.where(F.col("n") >= FIT_ROWS).collect()}, [0.0]
    for variety in range(1, 64):
        limits.append(found.get(variety, limits[-1]))
    return limits


def in_known_language(prototypes: dict[str, np.ndarray], limits: list[float], text: F.Column) -> F.Column:
    """Whether a text has letters and scores enough; without prototypes, letters are enough."""
    found = language(prototypes, text)
    least = F.element_at(F.array(*map(F.lit, limits)), found["variety"] + 1)
    return (found["variety"] > 0) & ((found["score"] >= least) if prototypes else F.lit(True))


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Predicts each document's language: ``doc_id, held_out, lang_pred, score``.

    ``score`` is the cosine with the language's prototype, 0 at least.  NULL
    texts and texts without a letter are ``und`` with score 0, as is every
    text if there are no prototypes.  One row per input row; other columns
    are ignored.
    """
    found = docs.select("doc_id", held_out().alias("held_out"), language(prototypes, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the whole ``documents`` table."""
    docs = read_table(spark, root, "documents")
    return identify_languages(docs, learn_languages(docs))
