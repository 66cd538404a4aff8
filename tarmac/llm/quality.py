"""Text quality from how well a text compresses with good and with bad examples.

Two zstandard dictionaries are trained, one from texts labelled good and one from
texts labelled bad.  A text that resembles the good examples becomes
smaller with the first.  The difference of both sizes relative to their sum, and each size
relative to the text, go through a logistic calibration that yields the chance
of a good text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import filled, stored, table

LEVEL = 3
DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 4_000
# Bounds of the sample that a model is fitted on: whole labelled texts of either label,
# and blocks of them for either dictionary.
EXAMPLES = 4_000
BLOCKS = 4_000
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Dictionaries of bad and good texts, and the calibration of the sizes they give."""

    dictionaries: tuple[bytes, bytes]
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """The chance that each text is good, from 0 to 1."""
        return calibrated((compressed_sizes(texts, self.dictionaries) - self.centre) / self.spread, self.weights)


def compressed_sizes(texts: list[str], dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Per text: the relative difference of its two sizes, and either size by the text's own."""
    import zstandard
    bad, good = (zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d),
                                          write_content_size=False, write_dict_id=False) for d in dictionaries)
    out = np.empty((len(texts), 3))
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        small, large = len(good.compress(data)), len(bad.compress(data))
        out[i] = (large - small) / (large + small), small / (len(data) + 8), large / (len(data) + 8)
    return out


def calibrated(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic function of the weighted features; the last weight is the constant."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def dictionary(blocks: list[bytes]) -> bytes:
    """A dictionary trained on blocks of texts; too few blocks to train on are the dictionary themselves."""
    import zstandard
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def calibrate(dictionaries: tuple[bytes, bytes], x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the calibration on the sizes ``x`` of texts labelled ``y`` (1 good, 0 bad)."""
    if not len(y):
        return QualityModel(dictionaries, np.zeros(3), np.ones(3), np.zeros(4))
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.c_[(x - centre) / spread, np.ones(len(x))]
    weights = np.zeros(4)
    for _ in range(25):  # Newton's method with a light ridge
        p = calibrated(x[:, :-1], weights)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(4)
        weights -= np.linalg.solve(curvature, x.T @ (p - y) + 0.01 * weights)
    return QualityModel(dictionaries, centre, spread, weights)


def held_out(key: str = "doc_id"):
    """True for a fixed fifth of the documents, from which no label is ever learned."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(5)) == 0


def train(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel:
    """Fit a model on up to ``examples`` labelled documents of either label.

    The sample is drawn by a hash of the document's number, so it is the same for
    any layout of the tables.  Half of it trains the dictionaries and the rest the calibration, so that no size
    is measured on a text that its dictionary has seen.  Texts are cut and compressed where they are; only blocks
    for the dictionaries and sizes come together.  Held-out documents, null labels and null
    texts are left out, and repeated rows count once.  With one label or none, all scores come out
    near that label or at 0.5.
    """
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    sample = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
        sample = part if sample is None else sample.unionByName(part)
    texts = stored(docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(sample), "doc_id"),
                   "labelled-texts").dropDuplicates(["doc_id", "quality"])
    odd = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 1

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc, text, label in zip(frame["doc_id"], frame["text"], frame["quality"]):
                data = text.encode("utf-8", "surrogatepass")
                starts = range(0, len(data), BLOCK_BYTES)
                yield pd.DataFrame({"doc_id": doc, "start": starts, "quality": label,
                                    "block": [data[i:i + BLOCK_BYTES] for i in starts]})

    kind = texts.schema["doc_id"].dataType.simpleString()
    blocks = texts.where(~odd).mapInPandas(cut, f"doc_id {kind}, start long, quality int, block binary")
    dictionaries = tuple(
        dictionary([bytes(row["block"]) for row in blocks.where(F.col("quality") == label)
                    .orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(BLOCKS).collect()])
        for label in (0, 1))
    shipped = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("array<double>")
    def sizes(texts: pd.Series) -> pd.Series:
        return pd.Series(list(compressed_sizes(texts.tolist(), shipped.value)))

    rows = sorted(texts.where(odd).select("doc_id", "quality", sizes("text").alias("sizes")).collect())
    drawn = np.array([row["quality"] for row in rows], dtype=float)
    model = calibrate(dictionaries, np.array([row["sizes"] for row in rows]), drawn)
    shares = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    good, bad = (drawn == 1).sum(), (drawn == 0).sum()
    if good and bad:  # the sample holds more of the rarer label than the corpus does
        model.weights[-1] += np.log(shares[1] / shares[0] * bad / good)
    return model


def score(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``, the chance that a row's whole text is good; null texts count as empty.

    A column of that name in ``docs`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shipped.value.scores(texts.tolist()))

    return docs.withColumn(name, scored(filled(text)))


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality score and verdict of every document, and whether its label was held out."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, table(spark, path, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
