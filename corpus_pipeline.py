"""The corpus pipeline: from raw documents to packed training sequences.

``run`` applies the stages in order.  Each stage works on all documents that the one
before it kept, and its result is written as Parquet and read again for the next.  What a stage
stores for its own use is deleted then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import exact_dedup, ngram_join, packing, quality
from tarmac.llm.common import settled, table
from tarmac.llm.tokens import vocabulary_file


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, doesn't reject."""
    model = quality.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    scored = quality.score(docs, model, name="__score")
    return scored.where(f"__score >= {quality.THRESHOLD}").drop("__score")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group connected by 80 % of common five-word sequences."""
    return ngram_join.keep_one(docs, words=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids, each piece with its place in a training sequence."""
    return packing.training_sequences(docs, vocabulary_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents stored under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settled(name.replace(" ", "-"), stage, spark, docs, sf_dir)
    return STAGES[-1][1](spark, docs, sf_dir)
