"""Packs documents into training sequences next to lexically similar ones.

Documents are dealt over tasks by a lexical key, so likely neighbours arrive
together.  Each task keeps a BM25 inverted index over a bounded shard of them.
A seed document asks the index for its best unused neighbours, which fill the
seed's sequence; the last one is cut where the sequence is full and its rest
opens the next.  Only a task's last sequence needs padding.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from datacollab.llm.texts import WordCache, kept, slices
from datacollab.sources.tables import read_table

WINDOW = 2048
END_ID = 1
SHARD_TOKENS = 4_000_000  # tokens of documents that one index holds
HELD_WORDS = 1 << 18  # a worker keeps these after its tasks; most words are rare, so more would hardly help
K1, B = 1.2, 0.75
FREQUENT = 64  # a term is frequent if more than one document in so many has it
MATRIX_CELLS = 1 << 24  # gains of frequent terms held as a matrix
SCORE_CELLS = 1 << 22  # scores of the next seeds held at once
ENOUGH = 64  # neighbours that are sorted before all others
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokenizer:
    """Token ids of whole texts, with words that were met before remembered.

    Only for tokenizers that drop white space and never join words over it,
    which the first texts are checked for; others encode each text directly.
    """

    # White space to Python or to tokenizers only; capitals that lower-case by their place.
    ODD = re.compile("[\x1c-\x1f\x85\u03a3\u0130]")

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(description)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self.direct("One two\n 3 four.") == b"".join(map(self.direct, ("one", "two", "3", "four", ".")))
        # Tokens that end a word, if the vocabulary marks them.
        size = self.tokenizer.get_vocab_size()
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.words = WordCache(HELD_WORDS)

    def direct(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def plain(self, text: str) -> bool:
        """Whether the text's ids are those of its lower-case words, one after another."""
        return (self.by_word and not self.ODD.search(text) and not any(s in text for s in self.special)
                and (text.isascii() or is_normalized("NFC", text)))

    def learn(self, new: set[str]) -> None:
        """Encodes new words; a sentence mark after letters is a token of its own."""
        ended = [w for w in new if w[-1] in ".," and w[:-1].isalpha()]
        todo = new.difference(ended) | {w[:-1] for w in ended} | {".", ","}
        letters = [w for w in todo if w.isalpha()]
        # Words of letters are encoded together and told apart by their last tokens.
        parts = [letters[begin:begin + 256] for begin in range(0, len(letters), 256)]
        for part, encoded in zip(parts, self.tokenizer.encode_batch_fast(list(map(" ".join, parts)), add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, dtype="<u4")
            cuts = np.flatnonzero(self.ends[ids]) * 4 + 4
            if len(cuts) != len(part):
                continue
            data, at = ids.tobytes(), 0
            for word, cut in zip(part, cuts.tolist(), strict=True):
                self.words[word] = data[at:cut]
                at = cut
        for word in todo:
            if word not in self.words:
                self.words[word] = self.direct(word)
        for w in ended:
            self.words[w] = self.words[w[:-1]] + self.words[w[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        split = [t.lower().split() if self.plain(t) else None for t in texts]
        words = set().union(*[s for s in split if s])
        new = words.difference(self.words)
        if new:
            before = len(self.words)
            self.words.make_room(2 * len(new))
            self.learn(new if len(self.words) == before else words)
        return [self.direct(t) if s is None else b"".join(map(self.words.__getitem__, s))
                for t, s in zip(texts, split, strict=True)]


class Bm25Shard:
    """An inverted index over the token ids of some documents.

    Most matches come from few, frequent terms.  Their gains are held as a full
    matrix, which scores a group of seeds at once; other terms have lists.
    """

    def __init__(self, docs: list[np.ndarray]):
        size, lengths = len(docs), np.array([len(d) for d in docs])
        # Each document's number and token id in one number, so that one sort counts all terms.
        keys = np.repeat(np.arange(size, dtype="u8") << np.uint64(32), lengths) | np.concatenate(docs)
        keys.sort()
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts, keys = np.diff(np.append(begin, len(keys))).astype("f4"), keys[begin]
        owner, ids = (keys >> np.uint64(32)).astype("i4"), (keys & np.uint64(0xFFFFFFFF)).astype("i8")
        self.begin = np.searchsorted(owner, np.arange(size + 1))
        found = np.bincount(ids)
        number = np.cumsum(found > 0, dtype="i4") - 1
        self.terms, self.df = number[ids], found[found > 0]  # each document's terms, one document after another
        norm = (K1 * (1 - B + B * lengths / lengths.mean())).astype("f4")
        idf = np.log1p((size - self.df + 0.5) / (self.df + 0.5)).astype("f4")
        gain = counts * (K1 + 1) / (counts + norm[owner]) * idf[self.terms]

        frequent = np.flatnonzero(self.df > size / FREQUENT)
        frequent = frequent[np.argsort(-self.df[frequent], kind="stable")][:MATRIX_CELLS // size]
        self.row = np.full(len(self.df), -1, dtype="i4")
        self.row[frequent] = np.arange(len(frequent), dtype="i4")
        self.matrix = np.zeros((len(frequent), size), dtype="f4")
        rows = self.row[self.terms]
        full = rows >= 0
        self.matrix[rows[full], owner[full]] = gain[full]
        listed = ~full & (self.df[self.terms] > 1)
        order = np.flatnonzero(listed)[np.argsort(self.terms[listed], kind="stable")]
        self.first = np.searchsorted(self.terms[order], np.arange(len(self.df) + 1))
        self.owner, self.gain = owner[order], gain[order]
        self.free = np.ones(size, dtype=bool)
        self.docs = np.arange(size)  # the documents that the matrix and the lists still have
        self.scored: dict[int, np.ndarray] = {}

    def forget_used(self) -> None:
        """Takes used documents out of the index once they are a quarter of it."""
        keep = self.free[self.docs]
        if np.count_nonzero(keep) < 0.75 * len(keep):
            place, listed = np.cumsum(keep, dtype="i4") - 1, keep[self.owner]
            self.first = np.concatenate(([0], np.cumsum(listed)))[self.first]
            self.owner, self.gain = place[self.owner[listed]], self.gain[listed]
            self.matrix, self.docs, self.scored = self.matrix[:, keep], self.docs[keep], {}

    def terms_of(self, doc: int) -> np.ndarray:
        return self.terms[self.begin[doc]:self.begin[doc + 1]]

    def frequent_scores(self, seed: int) -> np.ndarray:
        """What frequent terms add to each document; computed for the next seeds, too."""
        if seed not in self.scored:
            later = seed + 1 + np.flatnonzero(self.free[seed + 1:])[:min(63, SCORE_CELLS // len(self.docs))]
            seeds = [seed, *later.tolist()]
            asked = np.zeros((len(seeds), len(self.matrix)), dtype="f4")
            for i, doc in enumerate(seeds):
                rows = self.row[self.terms_of(doc)]
                asked[i, rows[rows >= 0]] = 1
            self.scored = dict(zip(seeds, asked @ self.matrix, strict=True))
        return self.scored[seed]

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share a term with the seed, best first."""
        self.forget_used()
        if not len(self.docs):
            return
        terms = self.terms_of(seed)
        terms = terms[self.first[terms] < self.first[terms + 1]]
        spans = [slice(a, b) for a, b in zip(self.first[terms].tolist(), self.first[terms + 1].tolist(), strict=True)]
        scores = self.frequent_scores(seed).copy()
        if spans:
            owners, gains = np.concatenate([self.owner[s] for s in spans]), np.concatenate([self.gain[s] for s in spans])
            scores += np.bincount(owners, gains, minlength=len(scores)).astype("f4")
        scores[~self.free[self.docs]] = 0
        yield from self.docs[best_first(scores)].tolist() if len(scores) <= 4 * ENOUGH else self.in_turn(scores)

    def in_turn(self, scores: np.ndarray) -> Iterator[int]:
        """The same order, with the best documents sorted first: they mostly fill the sequence."""
        least = np.partition(scores, -ENOUGH)[-ENOUGH]
        yield from self.docs[best_first(np.where(scores > least, scores, 0))].tolist()
        yield from self.docs[best_first(np.where(scores <= least, scores, 0))].tolist()


def best_first(scores: np.ndarray) -> np.ndarray:
    """Places of positive scores, the highest first."""
    found = np.flatnonzero(scores > 0)
    return found[np.argsort(-scores[found], kind="stable")]


class Packer:
    """Fills sequences of one task, one after another."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.filled = window, first_sequence, 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray, start: int = 0) -> None:
        """Appends a document's ids from ``start`` on, cut where sequences end."""
        while start < len(ids):
            length = min(self.window - self.filled, len(ids) - start)
            crc = zlib.crc32(ids[start:start + length].tobytes())
            self.rows.append((doc_id, start, length, crc, len(ids), self.sequence, self.filled))
            start, self.filled = start + length, self.filled + length
            if self.filled == self.window:
                self.sequence, self.filled = self.sequence + 1, 0

    def fill(self, doc_ids: list[int], docs: list[np.ndarray]) -> None:
        """Packs a shard of documents, each sequence with its seed's neighbours."""
        index = Bm25Shard(docs)
        for seed in range(len(docs)):
            if not index.free[seed]:
                continue
            index.free[seed] = False
            self.add(doc_ids[seed], docs[seed])
            if not self.filled:
                continue
            for near in index.neighbours(seed):
                sequence = self.sequence
                index.free[near] = False
                self.add(doc_ids[near], docs[near])
                if self.sequence != sequence:
                    break

    def take(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Packs every document into sequences of ``window`` tokens.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file.  A document is
    its token ids and one end id; NULL and empty texts are the end id alone.
    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  Every id lies in exactly one piece, and offsets in
    a sequence have no gaps.  Repeated rows are packed as often as they come;
    other columns are ignored; an empty table gives no rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Similar texts share their last word in sort order more often than others;
    # the id splits keys that many documents have.
    key = F.array_max(F.split(F.coalesce("text", F.lit("")), " "))
    dealt = docs.select("doc_id", "text", F.substring(key, 1, 32).alias("key")).repartitionByRange(
        parts, "key", "doc_id").sortWithinPartitions("key", "doc_id").select("doc_id", "text")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = kept(tokenizer, lambda: WordTokenizer(tokenizer))
        packer = Packer(window, TaskContext.get().partitionId() << 32)
        end = np.array([END_ID], dtype="<u4").tobytes()
        doc_ids, ids, held = [], [], 0
        for frame in slices(frames):
            for doc_id, found in zip(frame.doc_id, words.encode([t or "" for t in frame.text]), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(found + end, dtype="<u4"))
                held += len(ids[-1])
            if held >= SHARD_TOKENS:
                packer.fill(doc_ids, ids)
                yield packer.take()
                doc_ids, ids, held = [], [], 0
        if ids:
            packer.fill(doc_ids, ids)
            yield packer.take()

    return dealt.mapInPandas(pack, SCHEMA)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table, packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_text())
