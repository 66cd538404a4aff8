"""Repair of conversations whose turns don't alternate, by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn.  Keeping a turn is free; giving it another role, deleting
it or inserting an empty one has a whole-number cost.  The cheapest edits are a shortest path through a
lattice of (turns read, last role written), which an auction finds: every node has a price, a
path grows along arcs that their prices make tight, and where none is tight the last
node's price rises and the path shrinks.  When all prices have converged, the tight arcs are exactly those
of cheapest repairs, and following the first letter at each node gives the first of them.

The lattice needs one byte for each turn, so texts of any length only pass through.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Last role written: none, system, user, assistant.  A user's turn follows all but a user's.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

# A turn's code: its role, plus what is wrong with it.
FINE, CUT, USELESS = 0, 4, 8


def arcs(codes: bytes, node: int) -> Iterator[tuple[str, int, int]]:
    """The edits possible at a node, in the order of their letters: (letter, cost, next node).

    Node ``4 * i + role`` stands for ``i`` turns read and ``role`` written last.
    """
    i, last = divmod(node, 4)
    role = NEXT[last]
    if i == len(codes):
        yield "I", INSERT, node - last + role
        return
    fault, own = codes[i] & ~3, codes[i] & 3
    yield "D", DELETE, node + 4
    yield "I", INSERT, node - last + role
    if fault != USELESS:
        cut = TRUNCATED if fault == CUT else 0
        if own == role or (own == SYSTEM and last == NONE):
            yield "K", cut, node - last + 4 + own
        yield "R", REROLE + cut, node - last + 4 + role


def converged_prices(codes: bytes) -> list[int]:
    """For every node of the lattice the least cost from there to a finished conversation.

    Paths start from the nodes of the last turns first.  Prices begin at the least one
    a turn later, which no true cost undercuts, so each rises a few times however long the conversation is.
    """
    last = 4 * len(codes)
    prices, settled = [0] * (last + 4), bytearray(last + 4)
    settled[last + NONE] = settled[last + ASSISTANT] = 1
    for first in range(last, -1, -4):
        if first < last:
            prices[first:first + 4] = [min(prices[first + 4:first + 8])] * 4
        for origin in range(first, first + 4):
            path = [origin]
            while not settled[path[-1]]:
                node = path[-1]
                least, after = min((cost + prices[to], to) for _, cost, to in arcs(codes, node))
                if prices[node] < least:
                    prices[node] = least
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(after)
            for node in path:
                settled[node] = 1
    return prices


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair, the first in ASCII order if several cost the same."""
    prices, node, letters = converged_prices(codes), 0, []
    while node < 4 * len(codes) or prices[node]:
        letter, node = next((letter, to) for letter, cost, to in arcs(codes, node)
                            if cost + prices[to] == prices[node])
        letters.append(letter)
    return prices[0], "".join(letters)


# Short conversations share few patterns of roles and faults.
remembered_edits = functools.lru_cache(maxsize=100_000)(cheapest_edits)


def examined(turns: DataFrame) -> DataFrame:
    """One slim row for each turn: its place, and a code for its role and first fault."""
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    end = F.rtrim(F.col("text"), F.lit(WHITE))
    role = F.coalesce(*[F.when(F.substring("role", 1, 1) == letter, F.lit(code))
                        for letter, code in INITIALS.items()], F.lit(NONE))
    return (turns.select("conv_id", "turn", "role", "digest", role.alias("own"), (end == "").alias("blank"),
                         (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("cut"))
            .withColumn("again", F.row_number().over(seen) > 1))


def in_order(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """All rows of a conversation one after the other in one partition, sorted on disk if need be."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *columns)


def audited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of ``COUNTS`` and the cheapest edits of each conversation, from its examined turns in order."""
    def close() -> tuple:
        cost, audit = (remembered_edits if len(codes) <= 32 else cheapest_edits)(bytes(codes))
        gaps = high - low + 1 - different if different else 0
        return current, [gaps, *faults, illegal, cost], audit

    columns = ["conv_id", "counts", "audit"]
    current, codes = None, bytearray()
    for frame in frames:
        found = []
        for conv, turn, own, blank, again, cut in zip(
                frame["conv_id"], frame["turn"], frame["own"], frame["blank"], frame["again"], frame["cut"]):
            if conv != current:
                if codes:
                    found.append(close())
                current, codes, faults, illegal, different, low, high = conv, bytearray(), [0, 0, 0], 0, 0, 0, None
            elif (codes[-1] & 3, own) not in LEGAL:
                illegal += 1
            if not pd.isna(turn) and turn != high:
                low, high, different = low if different else int(turn), int(turn), different + 1
            fault = 0 if blank else 1 if again else 2 if cut else None
            if fault is not None:
                faults[fault] += 1
            codes.append(own + (FINE if fault is None else CUT if fault == 2 else USELESS))
        yield pd.DataFrame(found, columns=columns)
    if codes:
        yield pd.DataFrame([close()], columns=columns)


class Repaired:
    """Hash of a repaired conversation, fed with its turns one at a time."""

    def __init__(self, audit: str):
        self.audit, self.at, self.last = audit, 0, NONE
        self.digest, self.between = hashlib.sha256(), b""

    def write(self, role: str, text: str) -> None:
        self.digest.update(self.between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
        self.between = b"\n"

    def insert(self) -> None:
        """Write the empty turns that are due before the next one."""
        while self.audit.startswith("I", self.at):
            self.last, self.at = NEXT[self.last], self.at + 1
            self.write(ROLES[self.last], "")

    def read(self, role: str, text: str) -> None:
        self.insert()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == "K":
            self.last = INITIALS[role[0]]
            self.write(role, text)
        elif edit == "R":
            self.last = NEXT[self.last]
            self.write(ROLES[self.last], text)

    def close(self) -> str:
        self.insert()
        return self.digest.hexdigest()


def applied(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each conversation's counts, edits and repaired hash, from its edits followed by its turns in order."""
    columns = ["conv_id", "counts", "audit", "repaired_sha256"]
    head = repaired = None
    for frame in frames:
        found = []
        for conv, counts, audit, role, text in zip(*(frame[c] for c in (*columns[:3], "role", "text"))):
            if audit is None:
                repaired.read(role, text)
                continue
            if head:
                found.append((*head, repaired.close()))
            head, repaired = (conv, counts, audit), Repaired(audit)
        yield pd.DataFrame(found, columns=columns)
    if head:
        yield pd.DataFrame([(*head, repaired.close())], columns=columns)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and the repaired text's hash of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored.  Turns count
    in the order of ``turn``, nulls first, then of role and a digest of the text.  A null role or
    text counts as one space, and rows without ``conv_id`` are left out.  A turn's first fault
    counts: ``blank``, ``duplicate`` (role and text occurred before) or ``truncated`` (no
    closing mark).  ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles
    don't follow each other, ``cost`` is the cheapest repair's.  ``audit`` has a letter for each of its edits: Delete,
    Insert, Keep, Rerole.  An empty table gives an empty result.

    ``conversations`` may name, in ``conv_id``, conversations that may have lost all their
    turns; those get zeros, no edits and the hash of an empty text.  ``turns`` is read
    twice and has to give the same rows each time.
    """
    turns = (turns.where(F.col("conv_id").isNotNull())
             .select("conv_id", F.col("turn").cast("long").alias("turn"),
                     F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
             .withColumn("digest", F.unhex(F.sha2("text", 256))))
    kind = turns.schema["conv_id"].dataType.simpleString()
    place = (F.asc_nulls_first("turn"), "role", "digest")
    audits = in_order(examined(turns), *place).mapInPandas(
        audited, f"conv_id {kind}, counts array<long>, audit string")
    both = audits.unionByName(turns, allowMissingColumns=True)
    found = in_order(both, F.col("audit").isNull(), *place).mapInPandas(
        applied, f"conv_id {kind}, counts array<long>, audit string, repaired_sha256 string")
    if conversations is not None:
        found = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(F.get("counts", F.lit(i)), F.lit(0).cast("long")).alias(name)
                                     for i, name in enumerate(COUNTS)],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
