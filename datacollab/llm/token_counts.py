"""Token counts without tokenising: forward scores shared along a trie.

Each task collects the distinct words of its texts and walks them in sorted
order, which visits their trie depth first: the forward scores of a prefix
are computed once and serve every word below it.  Only the number of tokens
at a word's end is kept; a document's count is the sum over its words.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from datacollab.llm import piece_model
from datacollab.llm.piece_model import BPE, NORMAL
from datacollab.llm.texts import CACHE_WORDS, WordCache, map_texts
from datacollab.sources.tables import read_table

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def log_probabilities(data: bytes) -> dict[str, float]:
    """Unigram log probabilities of a model's pieces.

    BPE model files hold merge ranks instead; by Zipf's law a piece's
    probability falls as one over its rank.
    """
    model = piece_model.parse_model(data)
    return {p: -math.log(1 + max(1.0, -s)) if model.model_type == BPE else s
            for p, s, k in zip(model.pieces, model.scores, model.kinds, strict=True) if k == NORMAL}


class TokenCounter:
    """Counts the tokens of the likeliest unigram segmentation."""

    def __init__(self, scores: dict[str, float]):
        # Scores of pieces; None for what only ends a piece.
        self.endings: dict[str, float | None] = {p[i:]: None for p in scores for i in range(len(p))} | scores
        self.joints = {p[i:i + 2] for p in scores for i in range(len(p) - 1)}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.known = WordCache()

    def single(self, char: str) -> int:
        """Tokens of one character: itself, or one per byte."""
        return 1 if self.endings.get(char) is not None else len(char.encode())

    def learn(self, words: list[str]) -> None:
        """Terminal counts of new words, which must be sorted."""
        endings, unknown, known = self.endings, self.unknown, self.known
        best, count, previous = [0.0], [0], ""
        for word in words:
            text = SPACE + word
            shared = 0
            for a, b in zip(previous, text):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], count[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                top, tokens = best[-1] + unknown, 0
                for begin in range(end - 1, -1, -1):
                    score = endings.get(text[begin:end], 0)
                    if score is None:
                        continue
                    if score == 0:  # no piece ends like this, nor does anything longer
                        break
                    if best[begin] + score > top:
                        top, tokens = best[begin] + score, count[begin] + 1
                best.append(top)
                count.append(tokens or count[-1] + len(text[end - 1].encode()))
            known[word] = count[-1]
            previous = text

    def count(self, texts: list[str]) -> list[int]:
        known = self.known
        split = [t.split(" ") if t else [] for t in texts]
        words = set().union(*split)
        new = words.difference(known)
        if len(known) + 2 * len(new) > CACHE_WORDS:
            known.clear()
            new = words
        # No piece spans the end of most sentences: such words differ from
        # others by a token for the last character only.
        ended = [w for w in new if len(w) > 1 and w[-2:] not in self.joints]
        new.difference_update(ended)
        new.update(w[:-1] for w in ended)
        self.learn(sorted(new.difference(known)))
        for w in ended:
            known[w] = known[w[:-1]] + self.single(w[-1])
        return [sum(map(known.__getitem__, ws)) for ws in split]


_counters: dict[bytes, TokenCounter] = {}


def _counter(data: bytes) -> TokenCounter:
    if data not in _counters:
        _counters.clear()
        _counters[data] = TokenCounter(log_probabilities(data))
    return _counters[data]


def count_tokens(docs: DataFrame, data: bytes) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text.

    Words are what single spaces separate, each with the space before it.
    NULL and empty texts have no words.  One row per input row; other columns
    are ignored.
    """

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        texts = [t or "" for t in frame.text]
        return pd.DataFrame({"doc_id": frame.doc_id, "n_words": [t.count(" ") + 1 if t else 0 for t in texts],
                             "n_tokens": _counter(data).count(texts)})

    return map_texts(docs.select("doc_id", "text"), count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(read_table(spark, root, "documents"), piece_model.model_bytes())
