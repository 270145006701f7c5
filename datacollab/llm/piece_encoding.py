"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is the composition of three machines: the normaliser (a space
before the text, spaces as ``▁``), the pieces, and a byte fallback for
characters without a piece.  Composed with a text it is a graph over the
text's places, with an arc for every piece that fits there.  Its
tropical-semiring shortest path is the encoding:

* unigram models weigh an arc by the piece's negative log probability;
* BPE models weigh a pair of neighbouring pieces: zero if the model's merge
  order leaves the two side by side, infinite if it would have merged across
  them.  Exactly one path is finite, and it equals the merges' result.
"""

from __future__ import annotations

import heapq
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datacollab.llm import piece_model
from datacollab.llm.piece_model import BPE, BYTE, NORMAL, USER_DEFINED
from datacollab.llm.texts import WordCache, map_texts
from datacollab.sources.tables import read_table

SPACE = "▁"
INFINITE = float("inf")
UNKNOWN_PENALTY = 10.0  # below the worst piece, as in unigram models


class PieceTransducer:
    """Encodes texts to piece ids and decodes them again."""

    def __init__(self, data: bytes):
        model = piece_model.parse_model(data)
        if model.character_map or model.remove_extra_whitespaces or not model.escape_whitespaces:
            raise ValueError("only models that keep characters and spaces as they are can be compiled")
        if USER_DEFINED in model.kinds:
            raise ValueError("models with user-defined pieces can't be compiled")
        self.prefix = SPACE if model.add_dummy_prefix else ""
        self.texts = model.pieces
        self.bpe = model.model_type == BPE
        self.ids = {p: i for i, (p, k) in enumerate(zip(model.pieces, model.kinds, strict=True)) if k == NORMAL}
        self.scores = model.scores
        self.byte_ids = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(model.pieces, model.kinds, strict=True)) if k == BYTE}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        self.longest = max(map(len, self.ids))
        # Ids of pieces; None for what only begins a piece.
        self.beginnings: dict[str, int | None] = {p[:i]: None for p in self.ids for i in range(1, len(p))} | self.ids
        self.unknown = UNKNOWN_PENALTY - min(self.scores[i] for i in self.ids.values())
        # Neighbouring characters inside pieces; a text can be cut between any others.
        self.joints = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.spines: dict[int, tuple] = {}
        self.pairs = WordCache()
        self.words, self.parts = WordCache(), WordCache()
        self.bytes = [p.replace(SPACE, " ").encode() for p in self.texts]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        for i, k in enumerate(model.kinds):
            if k not in (NORMAL, BYTE):
                self.bytes[i] = b""

    # Merge order of BPE models.

    def merged(self, text: str, but: str | None = None) -> list[str]:
        """The symbols left when the best pair is merged again and again, leftmost first; never to ``but``."""
        symbols: list[str | None] = list(text)
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0:
                pair = symbols[i] + symbols[after[i]]
                if pair in self.ids and pair != but:
                    heapq.heappush(queue, (-self.scores[self.ids[pair]], i, pair))

        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, i, pair = heapq.heappop(queue)
            if symbols[i] is None or after[i] < 0 or symbols[i] + symbols[after[i]] != pair:
                continue
            gone = after[i]
            symbols[i], symbols[gone], after[i] = pair, None, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s is not None]

    def spine(self, piece: int) -> tuple[list, list]:
        """The symbols at the piece's left and right edge while it is built: ``(text, merged away at)``."""
        found = self.spines.get(piece)
        if found is None:
            text, rank = self.texts[piece], -self.scores[piece]
            left, right = [(text, INFINITE)], [(text, INFINITE)]
            halves = self.merged(text, but=text) if len(text) > 1 else []
            if len(halves) == 2:
                for side, half, at in ((left, halves[0], 0), (right, halves[1], 1)):
                    inner = self.spine(self.ids[half])[at]
                    side += [(t, min(end, rank)) for t, end in inner]
            found = self.spines[piece] = (left, right)
        return found

    def apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces side by side."""
        key = left << 20 | right
        known = self.pairs.get(key)
        if known is None:
            known = True
            for a, a_ends in self.spine(left)[1]:
                a_begins = -self.scores[self.ids[a]] if len(a) > 1 else -INFINITE
                for b, b_ends in self.spine(right)[0]:
                    i = self.ids.get(a + b)
                    if i is None or a_begins >= b_ends:
                        continue
                    b_begins = -self.scores[self.ids[b]] if len(b) > 1 else -INFINITE
                    # At equal ranks the pair further left is merged first.
                    if b_begins < a_ends and -self.scores[i] < a_ends and -self.scores[i] <= b_ends:
                        known = False
                        break
                if not known:
                    break
            self.pairs.make_room(1)
            self.pairs[key] = known
        return known

    # Shortest path.

    def arcs(self, text: str, begin: int) -> list[tuple[int, int]]:
        """``(end, piece)`` of every arc that leaves ``begin``, the longest last."""
        found = []
        for end in range(begin + 1, len(text) + 1):
            piece = self.beginnings.get(text[begin:end], -1)
            if piece is None:
                continue
            if piece < 0:
                break
            found.append((end, piece))
        return found or [(begin + 1, -1 - begin)]

    def finite_path(self, text: str) -> list[int]:
        """The one path of finite weight through ``text`` in a BPE model.

        Tries long pieces first and steps back from places that the last
        piece can't be followed from.
        """
        path: list[int] = []
        last, size, open_arcs = -1, len(text), [self.arcs(text, 0)]
        while True:
            arcs = open_arcs[-1]
            while arcs:
                end, piece = arcs.pop()
                if last < 0 or piece < 0 or self.apart(last, piece):
                    break
            else:
                open_arcs.pop()
                path.pop()
                last = path[-1] if path else -1
                continue
            path.append(piece)
            if end == size:
                return path
            last = piece
            open_arcs.append(self.arcs(text, end))

    def lightest_path(self, text: str) -> list[int]:
        """The path of least negative log probability in a unigram model."""
        size = len(text)
        cost, last, start = [0.0] + [INFINITE] * size, [-1] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            if text[end - 1] not in self.ids:
                cost[end], last[end], start[end] = cost[end - 1] + self.unknown, -end, end - 1
            for begin in range(max(0, end - self.longest), end):
                piece = self.ids.get(text[begin:end])
                if piece is not None and cost[begin] - self.scores[piece] < cost[end]:
                    cost[end], last[end], start[end] = cost[begin] - self.scores[piece], piece, begin
        path, at = [], size
        while at:
            path.append(last[at])
            at = start[at]
        return path[::-1]

    def shortest_path(self, text: str) -> list[int]:
        """Ids along the shortest path; ``-1 - place`` stands for a character without a piece."""
        return self.finite_path(text) if self.bpe else self.lightest_path(text)

    def part(self, text: str) -> bytes:
        """Ids of a text that no piece border is known in, as 32-bit numbers."""
        found = self.parts.get(text)
        if found is None:
            if self.bpe and SPACE * 2 in text:
                # Runs of spaces are merged out of rank order in some models.
                path = [self.ids.get(s, -1) for s in self.merged(text)]
                places = iter([c for c in text if c not in self.ids])
                path = [p if p >= 0 else next(places) for p in path]
            else:
                path = [p if p >= 0 else text[-p - 1] for p in self.shortest_path(text)]
            ids: list[int] = []
            for p in path:
                ids += [p] if isinstance(p, int) else [self.byte_ids[b] for b in p.encode()]
            found = np.array(ids, dtype="<u4").tobytes()
            self.parts.make_room(1)
            self.parts[text] = found
        return found

    def cut(self, text: str) -> bytes:
        parts, begin = [], 0
        for i in range(1, len(text)):
            if text[i - 1:i + 1] not in self.joints:
                parts.append(self.part(text[begin:i]))
                begin = i
        parts.append(self.part(text[begin:]))
        return b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Piece ids of ``text`` as little-endian 32-bit numbers."""
        if not text:
            return b""
        if not self.prefix or "  " in text or text[0] in (" ", SPACE) or SPACE in text:
            whole = self.prefix + text.replace(" ", SPACE)
            return b"".join(map(self.cut, re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", whole)))
        words = text.split(" ")
        known = self.words
        new = {w for w in words if w not in known}
        if new:
            known.make_room(len(new))
            new = set(words) if not known else new
            for w in new:
                known[w] = self.cut(SPACE + w)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; the space that encoding put in front goes."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_compiled: dict[bytes, PieceTransducer] = {}


def transducer(data: bytes) -> PieceTransducer:
    """The compiled model, kept for the life of the Python worker."""
    if data not in _compiled:
        _compiled.clear()
        _compiled[data] = PieceTransducer(data)
    return _compiled[data]


def encode_documents(docs: DataFrame, data: bytes) -> DataFrame:
    """``doc_id, ids``: the piece ids of every whole text (NULL and empty: none)."""

    def encode(frame: pd.DataFrame) -> pd.DataFrame:
        machine = transducer(data)
        return pd.DataFrame({"doc_id": frame.doc_id, "ids": [
            np.frombuffer(machine.encode(t or ""), dtype="<u4").astype("i4") for t in frame.text]})

    return map_texts(docs.select("doc_id", "text"), encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, data: bytes) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; NULL ids give an empty text."""

    def decode(frames):
        machine = transducer(data)
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame.doc_id, "text": [
                machine.decode(np.asarray(i, dtype="i4")) if i is not None else "" for i in frame.ids]})

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, text string")


def round_trips(docs: DataFrame, data: bytes) -> DataFrame:
    """Encodes and decodes every text in one pass and returns digests:
    ``doc_id, n_tokens, ids_crc32, decoded_crc32, round_trip``.

    ``round_trip`` says whether the decoded text equals the original, which
    only texts with the character ``▁`` fail.  One row per input row; NULL
    counts as empty; other columns are ignored.
    """

    def both(frame: pd.DataFrame) -> pd.DataFrame:
        machine, rows = transducer(data), []
        for doc_id, text in zip(frame.doc_id, frame.text, strict=True):
            ids = machine.encode(text or "")
            decoded = machine.decode(np.frombuffer(ids, dtype="<u4"))
            rows.append((doc_id, len(ids) // 4, zlib.crc32(ids), zlib.crc32(decoded.encode()), decoded == (text or "")))
        return pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_crc32", "decoded_crc32", "round_trip"])

    return map_texts(docs.select("doc_id", F.col("text")), both,
                     "doc_id long, n_tokens long, ids_crc32 long, decoded_crc32 long, round_trip boolean")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece encodings of the whole ``documents`` table, as digests."""
    return round_trips(read_table(spark, root, "documents"), piece_model.model_bytes())
