"""Packing documents into fixed-length training sequences, best two fit.

A sequence is filled greedily with the longest pieces that fit; then its
shortest piece gives way to two unpacked pieces that fill the widened gap more
tightly.  Which pieces go together depends on nothing but their lengths, so the plan is
made from the number of pieces of each length, a table no longer than the sequence
length however large the corpus is.  Spark then deals every piece its place.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import filled, slices, stored, table
from tarmac.llm.tokens import encoder, vocabulary_file

CAPACITY = 2048
END = 0


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document as token ids with an end id, cut only where longer than ``capacity``.

    Returns one row per piece: ``key``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    numbers).  A document's pieces are of full length except the first.  Null and empty
    texts give one piece with the end id alone.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        for frame in frames:
            rows = []
            for doc, content in zip(frame["id"], frame["content"]):
                ids = encode(content)
                ids.append(end)
                packed, stop, start = array("I", ids).tobytes(), (len(ids) - 1) % capacity + 1, 0
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc, piece, start, stop - start, packed[4 * start:4 * stop]))
                    start, stop = stop, stop + capacity
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("id"), filled(text).alias("content"))
            .mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", key))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, Counter]]:
    """Contents of all sequences, from the number of pieces of each length.

    Returns (times, lengths): so many sequences hold pieces of these lengths.
    Equal fillings are made in one go, so the work depends on the number of
    different lengths alone.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    plan = []
    while lengths:
        content, gap, at = Counter(), capacity, len(lengths)
        while (at := bisect_right(lengths, gap, 0, at)) > 0:
            length = lengths[at - 1]
            n = min(gap // length, left[length])
            content[length], gap, at = n, gap - n * length, at - 1
        if gap and len(content) > 1:
            shortest = min(content)
            if pair := tightest_pair(lengths, left, content, shortest, gap + shortest):
                content[shortest] -= 1
                content.update(pair)
                content = +content
        times = min(left[length] // n for length, n in content.items())
        plan.append((times, content))
        for length, n in content.items():
            left[length] -= times * n
            if not left[length]:
                lengths.remove(length)
    return plan


def tightest_pair(lengths: list[int], left: dict[int, int], taken: Counter, above: int,
                  room: int) -> tuple[int, int] | None:
    """The two unpacked lengths of the greatest sum over ``above`` and up to ``room``."""
    free = np.array([length for length in lengths if left[length] > taken[length]])
    if not len(free):
        return None
    partner = np.searchsorted(free, room - free, side="right") - 1
    single = np.array([left[int(x)] - taken[int(x)] < 2 for x in free])
    partner -= single & (partner == np.arange(len(free)))
    total = np.where(partner >= 0, free + free[partner], 0)
    best = int(total.argmax())
    return (int(free[best]), int(free[partner[best]])) if total[best] > above else None


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Deal every piece a place: adds ``sequence_id`` and ``offset`` to ``pieces``.

    A sequence's pieces lie side by side from offset 0 and hold at most
    ``capacity`` tokens.  ``pieces`` must have lengths from 1 to ``capacity`` and
    should be a stored table, as it is read twice.  An empty table stays empty.
    Only the counts by length reach the driver, ``capacity`` numbers at most.
    """
    counts = {row[0]: row[1] for row in pieces.groupBy(length).count().collect()}
    taken, sequences, places = Counter(), 0, []
    for times, content in plan_sequences(counts, capacity):
        offset = 0
        for size, n in sorted(content.items(), reverse=True):
            places.append((size, taken[size], n, sequences, offset))
            taken[size] += times * n
            offset += n * size
        sequences += times
    size, first, each, sequence, offset = np.array(sorted(places) or [(0,) * 5], dtype="int64").T
    begins = np.searchsorted(size, np.arange(capacity + 2))

    # Pieces of one length are numbered within small slices, then over the slices.
    numbered = pieces.withColumn("__slice", F.pmod(F.xxhash64(*pieces.columns), F.lit(slices(pieces.sparkSession))))
    within = Window.partitionBy(length, "__slice").orderBy(*[c for c in pieces.columns if c != length])
    before = Window.partitionBy(length).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    base = (numbered.groupBy(length, "__slice").agg(F.count("*").alias("__n"))
            .select(length, "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base")))
    numbered = (numbered.withColumn("__rank", F.row_number().over(within) - 1)
                .join(base, [length, "__slice"])
                .select(*pieces.columns, (F.col("__rank") + F.col("__base")).alias("__rank")))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes, rank = frame[length].to_numpy("int64"), frame.pop("__rank").to_numpy("int64")
            low, high = begins[sizes], begins[sizes + 1]
            while len(low) and (high - low > 1).any():  # binary search among the places of each length
                middle = (low + high) // 2
                right = first[middle] <= rank
                low, high = np.where(right, middle, low), np.where(right, high, np.maximum(middle, low + 1))
            nth = rank - first[low]
            yield frame.assign(sequence_id=sequence[low] + nth // each[low],
                               offset=offset[low] + nth % each[low] * sizes)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """The place of every document's pieces in training sequences, with a checksum of their ids."""
    pieces = token_pieces(table(spark, path, "documents"), vocabulary_file())
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                       "token-pieces"))


def training_sequences(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """All documents as packed pieces with their ids: what a training job reads by sequence."""
    pieces = stored(token_pieces(docs, vocabulary, capacity), "token-ids")
    places = pack(pieces.select("doc_id", "piece", "length"), capacity)
    return pieces.join(places.drop("length"), ["doc_id", "piece"])
