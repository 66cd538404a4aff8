"""Conversation repair against an exhaustive search, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tarmac.llm import conversation_repair as repair


def first_cheapest(turns):
    """Cost, edits and repaired turns by a search over all edits in order of cost, then letters.

    ``turns`` are (role, text, fault) with fault 'useless', 'cut' or None.
    """
    queue = [(0, "", 0, ())]
    while True:
        cost, letters, i, written = heapq.heappop(queue)
        roles = "".join(role[:1] for role, _ in written)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, written
        steps = [("I", 2, i, (role, "")) for role in ("user", "assistant")] if len(written) < len(turns) + 3 else []
        if i < len(turns):
            role, text, fault = turns[i]
            steps.append(("D", 3, i + 1, None))
            if fault != "useless":
                steps += [(letter, price + (fault == "cut"), i + 1, (new, text))
                          for letter, price, new in (("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant"))]
        for letter, price, to, turn in steps:
            after = written + ((turn,) if turn else ())
            if re.fullmatch("s?(ua)*u?", "".join(role[:1] or "?" for role, _ in after)):
                heapq.heappush(queue, (cost + price, letters + letter, to, after))


def examined(rows):
    """A conversation's turns in order with their first fault, and the counts of faults."""
    seen, out, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        out.append((role, text, {None: None, "truncated": "cut"}.get(fault, "useless")))
    return out, counts


def test_conversations_equal_exhaustive_search(spark):
    draw = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "tool", ""], ["Yes.", "No!", "and", " ", "", None, "A ?", "so\n"]
    rows = [(conv, turn, draw.choice(roles), draw.choice(texts), "x") for conv in range(60)
            for turn in range(draw.randint(1, 5)) if draw.random() > 0.1]
    rows += [(60, None, "user", "Hi.", "x"), (60, 3, "assistant", "Hello.", "x"), (60, 7, "assistant", "Hello.", "x")]
    rows += [(None, 1, "user", "Nobody's.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in range(62)], "conv_id long")
    found = {r["conv_id"]: r for r in repair.repair(turns, ids).collect()}
    assert sorted(found) == list(range(62))
    for conv, row in found.items():
        own = sorted(((turn is not None, turn or 0, role if role is not None else " ", text if text is not None else " ")
                      for c, turn, role, text, _ in rows if c == conv))
        own_turns, counts = examined([r[2:] for r in own])
        cost, letters, written = first_cheapest(own_turns)
        assert (row["cost"], row["audit"]) == (cost, letters), own
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, written)).encode()).hexdigest()
        assert {name: row[name] for name in counts} == counts
        initials = [role[:1] for role, _, _ in own_turns]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {r[1] for r in own if r[0]}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_empty_table_and_text_ids(spark):
    turns = spark.createDataFrame([("a", 0, "user", "Hi."), ("a", 1, "assistant", "Hello.")],
                                  "conv_id string, turn int, role string, text string")
    assert repair.repair(turns.limit(0)).count() == 0
    assert [r["audit"] for r in repair.repair(turns).collect()] == ["KK"]


def test_a_very_long_conversation():
    """Prices rise a few times per turn, so the work grows with the length alone."""
    turn = {"u": 2, "a": 3}
    assert repair.cheapest_edits(bytes(turn[r] for r in "ua" * 20_000)) == (0, "K" * 40_000)
    cost, letters = repair.cheapest_edits(bytes([turn["a"]] * 20_001))
    assert cost == 20_002 and letters.count("D") == 0
