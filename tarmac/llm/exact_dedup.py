"""Exact de-duplication that stays balanced when one text has very many copies.

Copies are combined in three steps, each comparing the full text besides its
digest: within a task before anything is shuffled, then within one salted part
of a digest's rows, then over the parts.  A text that a third of all rows share
therefore reaches the last step as at most ``SALTS`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import filled, settled, sized, stored, table, without

SALTS = 32


def sha256(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Which row of each group of equal texts stays, for every row of ``docs``.

    Returns one row per input row: ``key``, ``keep_id`` (the group's largest
    key, which stays), ``group_size``, ``kept`` and ``digest``.  Null texts count as
    empty and so equal each other.  ``key`` must identify a row; rows that
    repeat a key are each returned.  An empty table gives an empty result, and other
    columns, whatever their names, play no part.
    Different texts that share a digest are told apart by their content.
    """
    rows = docs.select(F.col(key).alias("id"), filled(text).alias("content"))
    rows = rows.withColumns({"digest": digest(F.col("content")),
                             "salt": F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")})
    parts = (rows.groupBy("digest", "salt", "content")
             .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (parts.groupBy("digest", "content")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                   F.collect_set("salt").alias("salts")))
    groups = stored(groups.select("digest", "keep_id", "group_size", "salts"), "text-groups")
    members = groups.select("digest", F.explode("salts").alias("salt"), "keep_id", "group_size")

    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():
        found = rows.select("id", "digest", "salt").join(members, ["digest", "salt"])
    else:
        # Groups that share a digest with another text are found by their content as well.
        alone = rows.select("id", "digest", "salt").join(shared, "digest", "left_anti")
        mixed = rows.join(shared, "digest", "left_semi")
        keepers = mixed.join(groups.select(F.col("keep_id").alias("id"), "keep_id", "group_size"), "id")
        found = (alone.join(members, ["digest", "salt"])
                 .select("id", "digest", "keep_id", "group_size")
                 .unionByName(mixed.join(keepers.select("digest", "content", "keep_id", "group_size"),
                                         ["digest", "content"])
                              .select("id", "digest", "keep_id", "group_size")))
    return found.select(F.col("id").alias(key), "keep_id", "group_size",
                        (F.col("id") == F.col("keep_id")).alias("kept"), "digest")


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest key.

    Of rows that repeat both key and text, as when a part of the table was loaded twice, one stays.
    Rows that share a key but not the text are judged each by its own text.
    """
    def copies() -> DataFrame:
        return duplicate_groups(docs, key, text).where("not kept").select(
            F.col(key).alias("__dropped"), F.col("digest").alias("__digest"))

    dropped = settled("copies", copies)
    repeated = stored(docs.groupBy(F.col(key).alias("__repeated")).count().where("count > 1").select("__repeated"),
                      "repeated-keys")
    if repeated.isEmpty():
        return without(docs, dropped.select("__dropped"), key)
    # Copies are combined within each task before the shuffle, so a row repeated very often stays cheap.
    repeated, same = sized(repeated), F.col(key) == F.col("__repeated")
    once = (docs.join(repeated, same, "left_semi").withColumn("__content", filled(text))
            .dropDuplicates([key, "__content"]))
    once = once.join(dropped, (F.col(key) == F.col("__dropped")) & (sha256(F.col("__content")) == F.col("__digest")),
                     "left_anti").drop("__content")
    return without(docs.join(repeated, same, "left_anti"), dropped.select("__dropped"), key).unionByName(once)


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Groups of equal texts over all documents, with the SHA-256 of each text."""
    found = duplicate_groups(table(spark, path, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
