"""Near-duplicate documents: an exact join of word n-gram sets by Jaccard similarity.

Each set is indexed under its rarest n-grams only, as many as any similar set
must share one of.  An index list is cut into blocks of like set size, and
within a block positions bound how many n-grams two sets can still share, so most of a
list is skipped.

Sets that resemble each other have nearly the same answers.  Every set is therefore
compared first with the leaders of its blocks.  Whatever a leader is linked with is then
known for its followers too, and only pairs of sets that are still unconnected
are looked at again.  A large group of near copies costs one comparison or a few for each
member instead of one for each pair, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import filled, settled, sized, stored, table, without
from tarmac.llm.graph import components

WORDS = 4
PERCENT = 85
# n-grams that occur in this many documents count as frequent and are indexed
# last.  The list of them that tasks receive is held to FREQUENT_MOST entries, 16 MB.
FREQUENT = 30
FREQUENT_MOST = 1_000_000
FREQUENT_FROM = 1 << 62

# Words are what lies between ASCII white space; A-Z count as a-z.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))
# Fixed random 64-bit numbers, one for each byte value and each word of an n-gram.
NUMBERS = np.random.default_rng(20240301).integers(1, 2**63, 256 + 64, dtype="uint64") * np.uint64(2) + np.uint64(1)
BYTE = np.where(SPACE, np.uint64(0), NUMBERS[:256])
PLACE = NUMBERS[256:]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """The distinct word n-grams of a text as sorted 64-bit fingerprints.

    A text with fewer words has one n-gram, all of it; one without words has none.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(LOWER), dtype="uint8")
    inside = ~SPACE[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, dtype="uint64")
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(place.max()) + 1, PLACE[-1], dtype="uint64"))
    each = mixed(np.add.reduceat(BYTE[data[starts[0]:]] * powers[place], starts - starts[0]))
    n = min(words, len(each))
    total = np.full(len(each) - n + 1, n, dtype="uint64")
    for i in range(n):
        total += each[i:len(each) - n + 1 + i] * PLACE[i]
    return np.unique(mixed(total))


def frequent_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """Fingerprints of n-grams that many documents share, rarest first.

    Counted over all documents.  n-grams seen once in a batch are left out of the sum, as
    the list only decides in which order n-grams are indexed, never what is found.
    """
    def repeated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            found, counts = np.unique(np.concatenate([ngrams(t, words) for t in frame["content"]]),
                                      return_counts=True)
            yield pd.DataFrame({"ngram": found[counts > 1].view("int64"), "n": counts[counts > 1]})

    rows = (docs.select("content").mapInPandas(repeated, "ngram long, n long")
            .groupBy("ngram").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
            .orderBy(F.desc("n"), "ngram").limit(FREQUENT_MOST).select("ngram"))
    return rows.toPandas()["ngram"].to_numpy("int64")[::-1].view("uint64")


def indexed_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, digest and index entries of every document's n-gram set.

    ``tokens`` holds the set's first n-grams in the index order, as many as needed
    for every set similar enough to share one: rare n-grams in the order of their
    fingerprints, then frequent ones by frequency.
    """
    frequent = frequent_ngrams(docs, words)
    order = np.argsort(frequent)
    shipped = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, rank = shipped.value
        for frame in frames:
            rows = []
            for doc, text in zip(frame["id"], frame["content"]):
                grams = ngrams(text, words)
                token = (grams >> np.uint64(2)).view("int64")
                if len(known):
                    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                    token = np.where(known[at] == grams, FREQUENT_FROM + rank[at], token)
                n = len(grams)
                first = n - -(-percent * n // 100) + 1 if n else 0
                digest = (int(np.bitwise_xor.reduce(grams)), int(mixed(grams).sum())) if n else (0, 0)
                rows.append((doc, n, "%016x%016x" % digest, np.sort(token)[:first]))
            yield pd.DataFrame(rows, columns=["id", "n", "digest", "tokens"])

    return docs.mapInPandas(index, "id long, n long, digest string, tokens array<long>")


def similar(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose whole n-gram sets are similar enough."""
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "grams": [ngrams(t, words).tobytes() for t in frame["content"]]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            linked = []
            for x, y in zip(frame["grams_a"], frame["grams_b"]):
                both = np.concatenate((np.frombuffer(x, "uint64"), np.frombuffer(y, "uint64")))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield frame.loc[linked, ["a", "b"]]

    named = sized(stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ngram-candidates"))
    grams = stored(docs.join(named, "id", "left_semi").mapInPandas(sets, "id long, grams binary"), "ngram-sets")
    return (pairs.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("grams_b")), "b")
            .mapInPandas(compare, "a long, b long"))


def promising(meetings: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that can still be similar, from one row for each index list they meet in.

    Rows have either side's ``id``, ``n`` and ``place``.  Two sets cannot share more
    than the n-grams they meet in plus what follows the index entries of one
    of them, nor more than what follows the first place they meet.
    """
    ends = meetings.groupBy("id_a", "id_b", "n_a", "n_b").agg(
        F.count("*").alias("met"), F.min("place_a").alias("place_a"), F.min("place_b").alias("place_b"))
    return ends.where(f"""
        {100 + percent} * least(n_a - place_a, n_b - place_b, met + ceil({percent} * greatest(n_a, n_b) / 100) - 1)
        >= {percent} * (n_a + n_b)""").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Groups of documents connected by n-gram sets of at least ``percent`` % Jaccard similarity.

    Returns one row per document: ``key`` (a whole number, unique), ``n_shingles``, the
    set's size, and ``component_id``, the smallest key reachable by links.  Texts
    without words, null ones included, are linked with nothing.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), filled(text).alias("content"))
    sets = stored(indexed_sets(docs, words, percent), "ngram-index")
    # Equal sets have equal answers: the smallest key stands for all.
    classes = stored(sets.where("n > 0").groupBy("digest", "n").agg(F.min("id").alias("class")), "ngram-classes")
    # A block of an index list holds sets of like size; a similar set is in the same block or the next.
    block = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / (percent - 0.5)))).cast("int")
    rows = (sets.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
            .select("id", "n", block.alias("block"), F.posexplode("tokens").alias("place", "token")))

    # Only lists of several sets matter.  Those of rare n-grams are short enough to count in a
    # window; frequent n-grams stand in many documents anyway.
    rare = rows.where(F.col("token") < FREQUENT_FROM).withColumn(
        "sets", F.count("*").over(Window.partitionBy("token"))).where("sets > 1").drop("sets")
    in_set = Window.partitionBy("id").orderBy("place")
    listed = stored(rare.unionByName(rows.where(F.col("token") >= FREQUENT_FROM))
                    .withColumn("before", F.row_number().over(in_set) - 1), "ngram-lists")
    # A list's leader is the set with the fewest n-grams of its own: the text that others were copied from.
    own = listed.groupBy("id", "n").agg((F.expr(f"n - ceil({percent} * n / 100) + 1") - F.count("*")).alias("own"))
    leaders = listed.join(own.drop("n"), "id").groupBy("token").agg(
        F.min(F.struct("own", "id", "n", "place")).alias("leader"))
    near = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    # Where two sets meet, they share no more than either has listed before and than follows in either.
    reach = (f"{100 + percent} * (least(before_a, before_b) + least(n_a - place_a, n_b - place_b)) "
             f">= {percent} * (n_a + n_b)")
    led = promising(listed.join(leaders, "token").where("id != leader.id").select(
        *[F.col(f"leader.{c}").alias(f"{c}_a") for c in ("id", "n", "place")],
        *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "place")]).where(near), percent)
    links = stored(similar(stored(led, "ngram-pairs"), docs, words, percent), "ngram-links")

    # What is connected by now has its answers; lists that hold one group only are skipped whole.
    known = components(links, "a", "b").select(F.col("node").alias("id"), "component")
    entries = (listed.join(known, "id", "left")
               .withColumn("group", F.coalesce("component", "id")).drop("component"))
    several = (entries.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low != high").select("token"))
    entries = stored(entries.join(several, "token", "left_semi"), "ngram-lists")
    smaller, larger = (entries.select("token", "block", *[F.col(c).alias(f"{c}_{side}")
                                                          for c in ("id", "n", "place", "before", "group")])
                       for side in "ab")
    larger = larger.withColumn("block", F.explode(F.array(F.col("block"), F.col("block") - 1)))
    rest = promising(smaller.join(larger, ["token", "block"])
                     .where("group_a != group_b and (n_a < n_b or n_a = n_b and id_a < id_b)")
                     .where(near).where(reach), percent)
    links = links.unionByName(similar(stored(rest, "ngram-pairs"), docs, words, percent))

    found = (classes.join(components(links, "a", "b"), F.col("class") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "class").alias("component_id")))
    return (sets.join(found, "digest", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def keep_one(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest key."""
    def others() -> DataFrame:
        return near_duplicates(docs, words, percent, key).where(F.col(key) != F.col("component_id")).select(key)

    return without(docs, settled("near-copies", others), key)


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(table(spark, path, "documents"))
