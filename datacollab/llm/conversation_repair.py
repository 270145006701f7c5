"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Each turn is kept, given the other role or
deleted, and empty turns may be inserted.  A Viterbi search over the role of
the last turn left finds the cheapest edits, and of equally cheap ones those
whose initials come first in the alphabet.

The search keeps one path per role in a tree of steps that count their uses.
As soon as all paths share their first steps, these are final and are returned,
so a conversation of any length is repaired in a few turns' memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datacollab.llm.lookup import lookup
from datacollab.llm.rows import map_rows

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # of a truncated turn that isn't deleted
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}  # that edits can give

# The initial of the last turn left ("" before the first), and the one that may follow it.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
# What finishing from the first role can cost more than from the second, whatever follows.
DETOUR = {
    "": {"s": 0, "u": 2, "a": 0},
    "s": {"": 4, "u": 2, "a": 4},
    "u": {"": 5, "s": 2, "a": 2},
    "a": {"": 3, "s": 0, "u": 2},
}


class Step:
    """An edit after those of ``before``; ``uses`` counts later steps and paths that end here."""

    __slots__ = ("before", "edit", "uses")

    def __init__(self, before: Step | None, edit: str):
        self.before, self.edit, self.uses = before, edit, 1
        if before:
            before.uses += 1


def release(step: Step | None) -> None:
    """Gives up one use of a step, and of those before it that nothing else uses."""
    while step:
        step.uses -= 1
        step = None if step.uses else step.before


class Search:
    """The cheapest edits so far for each role that the last turn left may have.

    Of a path, ``(cost, (place, edits), step)`` is known.  ``place`` is that of
    its edits up to the turn before among all paths, in alphabetical order, and
    ``edits`` are those since.  So paths of equal cost are compared as if by all
    edits that they don't share, without reading these again.
    """

    def __init__(self):
        self.root = Step(None, "")
        self.paths = {"": (0, (0, ""), self.root)}
        self.patience = 0  # turns until the shared steps are looked for again
        self.insert(self.paths)

    def offer(self, paths: dict, role: str, path: tuple, cost: int, edit: str) -> bool:
        """Goes on with ``path`` by an edit, if that is the best way to ``role``."""
        cost, order = path[0] + cost, (path[1][0], path[1][1] + edit)
        known = paths.get(role)
        if known and known[:2] <= (cost, order):
            return False
        paths[role] = cost, order, Step(path[2], edit)
        if known:
            release(known[2])
        return True

    def insert(self, paths: dict) -> None:
        """Adds paths that go on with empty turns."""
        todo = list(paths)
        while todo:
            role = todo.pop()
            todo += [new for new in FOLLOWS[role] if new in ROLES and self.offer(paths, new, paths[role], COST[INSERT], INSERT)]

    def turn(self, role: str, fault: str | None) -> str:
        """Takes the next turn; returns the edits that are final by now."""
        paths: dict[str, tuple] = {}
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for last, path in self.paths.items():
            self.offer(paths, last, path, COST[DELETE], DELETE)
            if fault not in (BLANK, DUPLICATE):
                for new in FOLLOWS[last]:
                    if role[:1] == new:
                        self.offer(paths, new, path, COST[KEEP] + extra, KEEP)
                    elif new in ROLES:
                        self.offer(paths, new, path, COST[REROLE] + extra, REROLE)
        self.insert(paths)
        for path in self.paths.values():
            release(path[2])
        left = {r: p for r, p in paths.items()
                if not any(o in paths and paths[o][0] + more.get(r, 0) < p[0] for o, more in DETOUR.items())}
        for r in paths.keys() - left.keys():
            release(paths[r][2])
        # Edits up to this turn never begin with one another, so their order stays.
        upto = {r: (place, edits.rstrip(INSERT)) for r, (_, (place, edits), _) in left.items()}
        places = {order: i for i, order in enumerate(sorted(set(upto.values())))}
        self.paths = {r: (cost, (places[upto[r]], edits[len(upto[r][1]):]), step)
                      for r, (cost, (_, edits), step) in left.items()}
        self.patience -= 1
        return self.settle() if self.patience <= 0 else ""

    def settle(self) -> str:
        """The steps that all paths share, which are then forgotten."""
        way = self.way(next(iter(self.paths.values()))[2])
        shared = 0
        while shared < len(way) and self.root.uses == 1:
            self.root, shared = way[shared], shared + 1
            self.root.before = None
        self.patience = len(way) - shared
        return "".join(step.edit for step in way[:shared])

    def way(self, step: Step) -> list[Step]:
        """The steps that aren't final yet, up to ``step``."""
        found = []
        while step is not self.root:
            found.append(step)
            step = step.before
        return found[::-1]

    def finish(self) -> str:
        """The remaining edits of the best complete path."""
        best = min(self.paths[role][:2] + (role,) for role in COMPLETE if role in self.paths)
        return "".join(step.edit for step in self.way(self.paths[best[2]][2]))


def repair(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edits one conversation's turns ``(turn, role, text, fault)``, in order.

    Returns ``(edit, turn, role, text, fault, new_role)``; ``new_role`` is None for deleted turns.
    """
    search, waiting, last = Search(), deque(), ""

    def apply(edits: str) -> Iterator[tuple]:
        nonlocal last
        for edit in edits:
            turn = (None, None, "", None) if edit == INSERT else waiting.popleft()
            new = None
            if edit == KEEP:
                new, last = turn[1], turn[1][0]
            elif edit != DELETE:
                last = "a" if last == "u" else "u"
                new = ROLES[last]
            yield edit, *turn, new

    for turn in turns:
        waiting.append(turn)
        yield from apply(search.turn(turn[1], turn[3]))
    yield from apply(search.finish())


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its first fault: blank, a copy of an earlier turn, or cut off before its end."""
    space = "\\x20\\x09-\\x0D"
    known = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    known = known.withColumn("message", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256)).withColumn(
        "at", F.struct(F.col("turn").isNotNull().alias("known"), "turn"))
    # One row per message, so that a message with very many copies is counted where its copies are.
    first = known.groupBy("message").agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    found = lookup(known, first, ["message"], "copies")
    fault = (F.when(~F.col("text").rlike(f"[^{space}]"), BLANK).when(F.col("at") > F.col("first_at"), DUPLICATE)
             .when(~F.col("text").rlike(f"[.!?][{space}]*\\z"), TRUNCATED))
    return found.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repairs every conversation of ``turns`` (``conv_id, turn, role, text``).

    Turns count by ``turn``, NULL first, then by role and text.  A turn without
    visible characters is ``blank``, one whose role and text came earlier a
    ``duplicate``; both are deleted.  One that doesn't end in ``.``, ``!`` or
    ``?`` is ``truncated``.  NULL roles and texts are one space; a NULL
    ``conv_id`` is a conversation like others.  Other columns are ignored, and
    an empty table gives no rows.

    Returns one row per turn and inserted turn: ``conv_id, edit`` (K kept, R
    other role, D deleted, I inserted), ``turn, role, text, fault, new_role``.
    Each conversation's rows follow one another, in order, in one partition.
    """
    order = ["conv_id", "turn", "role", "text"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_faults(turns).repartition(parts, "conv_id").sortWithinPartitions(*order)

    def mark_copies(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Of equal turns at one place, all but the first are copies."""
        before = None
        for _, *turn, fault in rows:
            yield *turn, DUPLICATE if turn == before and fault != BLANK else fault
            before = turn

    def edit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=itemgetter(0)):
            for edited in repair(mark_copies(group)):
                yield conv_id, *edited

    types = {f.name: f.dataType.simpleString() for f in turns.schema}
    return map_rows(dealt, edit, f"conv_id {types['conv_id']}, edit string, turn {types['turn']}, "
                                 "role string, text string, fault string, new_role string")


def summarize(turns: Iterator[tuple]) -> tuple:
    """Figures of one repaired conversation; see :func:`repair_report`."""
    counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    lowest = highest = before = None
    distinct = illegal = cost = written = 0
    audit, digest = [], hashlib.sha256()
    for _, edit, turn, role, text, fault, new_role in turns:
        audit.append(edit)
        cost += COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                counts[fault] += 1
            if turn is not None and turn != highest:  # turns come in order
                lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
        if new_role is not None:
            digest.update((("\n" if written else "") + f"{new_role}:{text}").encode())
            written += 1
    gaps = highest - lowest + 1 - distinct if distinct else 0
    return gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, read in its order.

    ``gaps`` counts missing turn numbers; ``blank, duplicate, truncated`` the
    first faults of turns; ``illegal`` neighbours whose roles can't follow one
    another; ``cost`` and ``audit`` are those of the edits.  ``repaired_sha256``
    is the digest of the repaired turns (``role:text``), joined by line ends.
    """

    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=itemgetter(0)):
            yield conv_id, *summarize(group)

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return map_rows(repaired, report, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, "
                                      "illegal long, cost long, audit string, repaired_sha256 string")
