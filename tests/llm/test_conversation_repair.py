"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from datacollab.llm.conversation_repair import COST, FOLLOWS, Search, repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, message string, fault int"  # the last two clash with names used inside


def cheapest(turns):
    """Every way to edit the turns, with up to three empty turns in a row; the cheapest, then the first."""
    def with_inserts(ways):
        todo = list(ways.items())
        while todo:
            (role, edits), cost = todo.pop()
            for new in FOLLOWS[role]:
                if new in "ua" and not edits.endswith("III") and (new, edits + "I") not in ways:
                    ways[new, edits + "I"] = cost + 2
                    todo.append(((new, edits + "I"), cost + 2))
        return ways

    ways = with_inserts({("", ""): 0})
    for _, role, _, fault in turns:
        after = {}
        for (last, edits), cost in ways.items():
            options = [(last, "D", 3)]
            if fault not in ("blank", "duplicate"):
                options += [(n, "K", fault == "truncated") for n in FOLLOWS[last] if role[:1] == n]
                options += [(n, "R", 2 + (fault == "truncated")) for n in FOLLOWS[last] if n in "ua"]
            for new, edit, more in options:
                key = new, edits + edit
                after[key] = min(after.get(key, 99), cost + more)
        ways = with_inserts(after)
    return min((cost, edits) for (role, edits), cost in ways.items() if role in ("", "a"))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(400):
        turns = [(i, rng.choice(["system", "user", "assistant", "user", "assistant", " "]), "x",
                  rng.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(rng.randrange(6))]
        done = list(repair(iter(turns)))
        cost = sum(COST[e[0]] + (e[4] == "truncated" and e[0] != "D") for e in done)
        assert (cost, "".join(e[0] for e in done)) == cheapest(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(e[5][0] for e in done if e[5]))


def test_edits_are_returned_while_turns_come():
    search, waiting, most = Search(), 0, 0
    for i in range(20_000):
        waiting += 1 - len(search.turn("user" if i % 2 else "assistant", "duplicate" if i % 7 == 3 else None))
        most = max(most, waiting)
    assert most < 50


@pytest.fixture(scope="module")
def report(spark):
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, None, None, None),
             (2, 5, "user", "Hi."), (2, 7, "assistant", "cut"), (None, 3, "system", "S."), (None, 4, "user", " \n"), (3, 0, "assistant", "é?" * 30_000)]
    rows = spark.createDataFrame([(*t, "m", 1) for t in turns], SCHEMA).repartition(3)
    return {r.conv_id: r for r in repair_report(repair_conversations(rows)).collect()}


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_report(report):
    assert report[1][1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Yes!"))
    # Blank, kept, copy at the same turn, later copy, kept though cut off; turns 0, 5 and 7.
    assert report[2][1:] == (5, 1, 2, 1, 3, 10, "DKDDK", digest("user:Hi.", "assistant:cut"))
    assert report[None][1:] == (0, 1, 0, 0, 0, 6, "DD", digest())
    assert report[3][1:] == (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:" + "é?" * 30_000))


def test_a_message_with_many_copies_counts_once(spark):
    rows = spark.range(3000).selectExpr("7L AS conv_id", "id AS turn", "'user' AS role", "'Same.' AS text")
    r = repair_report(repair_conversations(rows)).first()
    assert (r.duplicate, r.audit[:3], r.cost) == (2999, "DDD", 9000) or (r.duplicate, r.audit[0]) == (2999, "K")
    assert repair_report(repair_conversations(rows.limit(0))).count() == 0
