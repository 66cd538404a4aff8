"""Token counts that follow edits without encoding a whole text again.

A text is divided at borders that the tokenizer never joins across.  Each part is a
leaf of a binary tree whose nodes hold the sums of characters and tokens below them.
An edit is found by descending the character sums; only the parts it touches are encoded
again, with a neighbour where the edit spoilt the border between them, and the sums above them follow.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import filled
from tarmac.llm.tokens import encoder

# A leaf ends at the first border after so many characters: it holds a few words.
LEAF_CHARS = 64
# Before a single space between two words the tokenizer starts anew.
BORDER = re.compile(r"\S(?= \S)")


class SumTree(list):
    """A binary tree of sums in one list: node i has the children 2i and 2i + 1, the root is 1."""

    @classmethod
    def of(cls, leaves: list[int]) -> SumTree:
        width = 1 << max(0, len(leaves) - 1).bit_length()
        tree = cls([0] * width + leaves + [0] * (width - len(leaves)))
        for node in range(width - 1, 0, -1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
        return tree

    @property
    def leaves(self) -> list[int]:
        return self[len(self) // 2:]

    def set(self, leaf: int, value: int) -> None:
        node = len(self) // 2 + leaf
        change = value - self[node]
        while node:
            self[node] += change
            node //= 2

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that a position falls in, and the place within it; a border belongs to the left leaf."""
        node = 1
        while node < len(self) // 2:
            node *= 2
            if position > self[node]:
                position, node = position - self[node], node + 1
        return node - len(self) // 2, position


def parts(text: str) -> list[str]:
    """A text cut at borders into parts of about ``LEAF_CHARS`` characters."""
    found, start = [], 0
    while border := BORDER.search(text, start + LEAF_CHARS):
        found.append(text[start:border.end()])
        start = border.end()
    return found + [text[start:]]


class CountedText:
    """A text with its trees of characters and tokens."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = SumTree(chars), SumTree(tokens)
        self.parts, start = [], 0
        for size in self.chars.leaves:
            self.parts.append(text[start:start + size])
            start += size
        self.touched: set[int] = set()

    def edit(self, position: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``position`` on; both are held to the text's ends."""
        position = min(max(position, 0), self.chars[1])
        stop = min(position + max(removed, 0), self.chars[1])
        (first, start), (last, end) = self.chars.find(position), self.chars.find(stop)
        changed = self.parts[first][:start] + inserted + self.parts[last][end:]
        self.merge(first, last, changed)
        for step in (-1, 1):  # boundary context
            near = first + step
            while 0 <= near < len(self.parts):
                left, right = (self.parts[near], self.parts[first])[::-step]
                if left and right and BORDER.match(left[-1] + right[:2]):
                    break
                if self.parts[near]:
                    self.merge(min(near, first), max(near, first), left + right)
                    first = min(near, first)
                near += step

    def merge(self, first: int, last: int, text: str) -> None:
        for leaf in range(first, last + 1):
            self.parts[leaf] = text if leaf == first else ""
            self.chars.set(leaf, len(self.parts[leaf]))
            self.touched.add(leaf)

    def count(self, encode: Callable[[str], list[int]]) -> int:
        """Encode what edits touched; returns how many characters that took."""
        for leaf in self.touched:
            self.tokens.set(leaf, len(encode(self.parts[leaf])))
        return sum(len(self.parts[leaf]) for leaf in self.touched)


TREES = "id long, text string, chars array<int>, tokens array<int>"


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its trees: (id, text, chars, tokens).

    The first element after 0 of ``tokens`` is the count of the whole text.  Null
    texts count as empty and have no tokens.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        for frame in frames:
            cut = [parts(t) for t in frame["text"]]
            yield frame.assign(chars=[SumTree.of([len(p) for p in ps]) for ps in cut],
                               tokens=[SumTree.of([len(encode(p)) for p in ps]) for ps in cut])

    return (docs.select(F.col(key).cast("long").alias("id"), filled(text).alias("text"))
            .mapInPandas(counted, TREES))


def apply_edits(trees: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """Carry out ``edits`` (id, position, removed, inserted) on counted documents.

    Positions refer to the text before any edit; edits are made from the last to the first,
    equal positions in the order of their other columns.  Edits with a null position or of
    unknown documents are left out, and null elsewhere means nothing removed or inserted.
    Returns the trees with ``edits`` and ``encoded_chars``, the characters encoded again.
    """
    edit = F.struct("position", F.coalesce("removed", F.lit(0)).alias("removed"),
                    F.coalesce("inserted", F.lit("")).alias("inserted"))
    grouped = (edits.where("position is not null").groupBy("id")
               .agg(F.sort_array(F.collect_list(edit), asc=False).alias("made")))

    def edited(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                text = CountedText(row.text, list(row.chars), list(row.tokens))
                made = row.made if row.made is not None else []
                for change in made:
                    text.edit(change["position"], change["removed"], change["inserted"])
                encoded = text.count(encode)
                rows.append((row.id, "".join(text.parts), list(text.chars), list(text.tokens), len(made), encoded))
            yield pd.DataFrame(rows, columns=["id", "text", "chars", "tokens", "edits", "encoded_chars"])

    return trees.join(grouped, "id", "left").mapInPandas(edited, TREES + ", edits int, encoded_chars long")
