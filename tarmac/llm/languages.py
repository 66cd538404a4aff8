"""Languages of a text and their proportions, from the likelihood of its character trigrams.

Each word of a text is taken to come from one of several languages.  A word's
trigrams give its likelihood in each language, and expectation-maximisation finds the
proportions under which all words together are likeliest.  A text starts
with its likeliest single language; another one joins only if it raises the
likelihood by more than a penalty that grows with the number of words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import table

UNKNOWN = "und"
# Bound of the sample that a model is fitted on: labelled texts of each language.
EXAMPLES = 4_000
# Trigrams are counted by a hash of so many bits: 1 MB of likelihoods for four languages.
BITS = 16
# How many powers of e one word can count for or against a language.  It keeps an
# address or a random string from outweighing the rest of a text.
WORD_MOST = 12.0
# Log-likelihood that a further language must add, for each e-fold of the number of words.
PENALTY = 3.0
ROUNDS = 12
# Characters that are turned into trigrams at a time.
BLOCK = 1_000_000


@dataclass
class LanguageModel:
    """The languages' names and the log-likelihood of each trigram's hash in each of them."""

    languages: list[str]
    likelihood: np.ndarray


@functools.cache
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the trigrams of all words, and where each word's begin.

    A word is a run of letters, lower-cased, with a boundary on either side, so one of
    n letters has n trigrams.
    """
    code = np.frombuffer(f"  {text.lower()}  ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = letters()[code]
    code = np.where(letter, code, 0)
    at = np.flatnonzero(letter)
    mixed = (code[at - 1] * np.uint32(0x9E3779B1)) ^ (code[at] * np.uint32(0x85EBCA6B) + code[at + 1])
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    return mixed >> np.uint32(32 - BITS), np.flatnonzero(~letter[at - 1])


def blocks(text: str) -> Iterator[str]:
    """A text in blocks of about ``BLOCK`` characters, cut at a space where there is one."""
    start = 0
    while len(text) - start > BLOCK:
        stop = text.rfind(" ", start + 1, start + BLOCK)
        stop = start + BLOCK if stop < 0 else stop
        yield text[start:stop]
        start = stop
    yield text[start:]


def word_likelihoods(text: str, model: LanguageModel) -> np.ndarray:
    """Each word's likelihood in each language, relative to its best one."""
    found = []
    for block in blocks(text):
        hashes, begins = trigrams(block)
        if len(begins):
            log = np.add.reduceat(model.likelihood[hashes], begins, axis=0)
            found.append(np.exp(np.maximum(log - log.max(axis=1, keepdims=True), -WORD_MOST)))
    return np.concatenate(found) if found else np.empty((0, len(model.languages)))


def proportions(words: np.ndarray) -> np.ndarray:
    """The share of each language in a text, 0 for those outside the selected set.

    ``words`` holds the likelihood of each word in each language.
    """
    n, total = words.shape
    log = np.log(words).sum(axis=0)
    chosen = [int(log.argmax())]
    best, shares = log[chosen[0]], np.ones(1)
    penalty = PENALTY * np.log(n + 1)
    while len(chosen) < total:
        # How much the likelihood rises when a little of each language is mixed in.
        slope = (words / (words[:, chosen] @ shares)[:, None]).mean(axis=0)
        slope[chosen] = 0
        added = int(slope.argmax())
        if slope[added] <= 1:
            break
        columns = words[:, chosen + [added]]
        mixed = np.append(shares * 0.9, 0.1)
        for _ in range(ROUNDS):
            parts = columns * mixed
            mixed = (parts / parts.sum(axis=1, keepdims=True)).mean(axis=0)
        value = np.log(columns @ mixed).sum()
        if value - best <= penalty:
            break
        chosen, best, shares = chosen + [added], value, mixed
    out = np.zeros(total)
    out[chosen] = shares
    return out


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
          examples: int = EXAMPLES) -> LanguageModel:
    """Fit a model on about ``examples`` texts of each language, or all of a rarer one.

    The sample is drawn by a hash of the key, so it is the same for any layout of the table.  Rows
    with a null text or language are left out.  Trigrams are counted where the rows
    are, and only counts are shuffled.
    """
    rows = docs.select(F.xxhash64(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("content"))
    sizes = rows.where("language is not null").groupBy("language").count().collect()
    drawn = F.lit(False)
    for name, size in sizes:
        drawn |= (F.col("language") == name) & (F.pmod("key", F.lit(1 << 40)) < int(examples / size * (1 << 40)))
    sample = rows.where(drawn).select("language", "content").dropna()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {}
        for frame in frames:
            for name, content in zip(frame["language"], frame["content"]):
                own = counts.setdefault(name, np.zeros(1 << BITS, dtype="int64"))
                for block in blocks(content):
                    own += np.bincount(trigrams(block)[0], minlength=1 << BITS)
        for name, own in counts.items():
            at = np.flatnonzero(own)
            yield pd.DataFrame({"language": name, "hash": at, "n": own[at]})

    rows = (sample.mapInPandas(count, "language string, hash long, n long")
            .groupBy("language", "hash").agg(F.sum("n").alias("n"))
            .groupBy("language").agg(F.collect_list("hash").alias("hash"), F.collect_list("n").alias("n"))
            .orderBy("language").toPandas())
    counts = np.full((1 << BITS, len(rows)), 0.5)
    for i, (at, n) in enumerate(zip(rows["hash"], rows["n"])):
        counts[at, i] += n
    return LanguageModel(rows["language"].tolist(), np.log(counts / counts.sum(axis=0)).astype("float32"))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``languages``, ``lang_pred`` and ``score`` to every row.

    ``languages`` maps each selected language to its share of the words, ``lang_pred``
    is the one with the greatest share (the first by name if equal), and ``score`` is that share, drawn
    towards chance by half a word of each language, so that short texts score lower.  Null texts,
    texts without a letter, and all texts if the model knows no language, give an empty map, ``und``
    and 0.  Columns of these names in ``docs`` are replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("languages map<string,double>, lang_pred string, score double")
    def mixture(texts: pd.Series) -> pd.DataFrame:
        known, rows = shipped.value, []
        for content in texts:
            words = word_likelihoods(content or "", known) if known.languages else []
            if not len(words):
                rows.append(({}, UNKNOWN, 0.0))
                continue
            shares = proportions(words)
            first = int(shares.argmax())
            rows.append(({known.languages[i]: float(shares[i]) for i in np.flatnonzero(shares)},
                         known.languages[first],
                         float((shares[first] * len(words) + 0.5) / (len(words) + 0.5 * len(shares)))))
        return pd.DataFrame(rows, columns=["languages", "lang_pred", "score"])

    found = docs.drop("languages", "lang_pred", "score").withColumn("__found", mixture(F.col(text)))
    return found.select("*", "__found.*").drop("__found")


def held_out(key: str = "doc_id"):
    """True for a fixed quarter of the documents, from which no language is ever learned."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The main language of every document, its mixture, and whether its label was held out."""
    docs = table(spark, path, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
