"""Helpers shared by the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import work_path


# Paths stored so far within the innermost :func:`settled`, if there is one.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    The copy outlives lost executors, and what follows starts from it
    instead of repeating the work behind ``df``.
    """
    path = work_path(df.sparkSession, purpose, unique=True)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(purpose: str, work: Callable[..., DataFrame], *args) -> DataFrame:
    """The result of ``work(*args)``, stored; what ``work`` itself stored on the way is deleted after that.

    So a long run keeps only results in the shared folder.  The tables are deleted after an error too.
    """
    passing: list[str] = []
    within = copy_context()
    within.run(_passing.set, passing)
    try:
        return stored(within.run(work, *args), purpose)
    finally:
        context = SparkSession.active().sparkContext
        for path in passing:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def filled(column: str) -> Column:
    """A text column with nulls read as empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def slices(spark: SparkSession) -> int:
    """In how many parts one hot group is dealt: as many as there are shuffle partitions."""
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))


# Rows of one number each that a task may receive whole: about 32 MB.
BROADCAST_ROWS = 1_000_000


def sized(keys: DataFrame) -> DataFrame:
    """``keys``, a stored table of single numbers, marked for broadcast if it is short enough.

    A longer one is left to a shuffled join.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``key`` is in the one column of ``dropped``, a stored table."""
    dropped = sized(dropped.toDF("__dropped"))
    return docs.join(dropped, F.col(key) == F.col("__dropped"), "left_anti")
