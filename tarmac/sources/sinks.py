"""Writers: partitioned tables with per-partition replacement, JSON exports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_partitions(df: DataFrame, path: str, partition_cols: list[str],
                     fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic overwrite); other partitions stay.

    The ``rebalance`` hint clusters rows by the partition columns, so each
    task writes few files per partition, and lets adaptive execution split
    a hot partition (one airport-day holding a large share of rows) over
    several tasks and merge small ones, instead of one task per partition.
    """
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def stored_partitions(spark: SparkSession, path: str, schema: StructType,
                      partition_cols: list[str]) -> list[dict]:
    """Partition values currently stored under ``path`` (empty if it does not exist)."""
    try:
        df = read_partitioned(spark, path, schema)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r.asDict() for r in df.select(*partition_cols).distinct().collect()]


def clear_partitions(spark: SparkSession, path: str, schema: StructType,
                     partition_values: list[dict]) -> None:
    """Make the given partitions of the table at ``path`` empty by
    overwriting each with no rows (Spark's overwrite of that partition).

    Used when a rebuild of a day range produces no rows for a partition that
    holds rows from an earlier build; dynamic overwrite alone would leave
    those rows in place.  Only partitions inside the rebuilt range that the
    rebuild has no rows for are passed here.
    """
    part_cols = list(partition_values[0].keys()) if partition_values else []
    data_schema = StructType([f for f in schema.fields if f.name not in part_cols])
    for values in partition_values:
        sub = "/".join(f"{k}={v}" for k, v in values.items())
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(f"{path}/{sub}")


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema (partition
    columns keep their types, and filters on them prune folders)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


# Timestamps in JSON exports keep their microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def export_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON records (one object per line), replacing the folder."""
    (df.write.mode("overwrite").option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "false").json(path))


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON records written by :func:`export_json` with their schema."""
    return spark.read.schema(schema).option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT).json(path)


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a reporting database table (created if absent)."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def period_filter(ts_col: str, year: int, month: int | None = None, day: int | None = None):
    """Predicate selecting rows whose timestamp falls in a year, month or day.

    Numbers may be given padded or unpadded (``'03'`` equals ``3``).  The
    predicate is a half-open timestamp range, so it is pushed to the scan.
    """
    import datetime as _dt
    y = int(year)
    if month is None:
        lo, hi = _dt.datetime(y, 1, 1), _dt.datetime(y + 1, 1, 1)
    elif day is None:
        m = int(month)
        lo = _dt.datetime(y, m, 1)
        hi = _dt.datetime(y + (m == 12), m % 12 + 1, 1)
    else:
        lo = _dt.datetime(y, int(month), int(day))
        hi = lo + _dt.timedelta(days=1)
    c = F.col(ts_col)
    lit = lambda t: F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (c >= lit(lo)) & (c < lit(hi))


def _in_range(values: dict, lo, hi, day_col: str) -> bool:
    import datetime as _dt
    d = values[day_col]
    if lo is None and hi is None:
        return True
    lo_d = _dt.date.fromisoformat(str(lo)) if lo is not None else None
    hi_d = _dt.date.fromisoformat(str(hi)) if hi is not None else None
    return (lo_d is None or d >= lo_d) and (hi_d is None or d <= hi_d)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       lo=None, hi=None, day_col: str = "day") -> DataFrame:
    """Replace the partitions of a stored table with the rows of ``df``.

    Partitions that ``df`` has rows for are overwritten.  Stored partitions
    in the day range ``[lo, hi]`` that ``df`` has no rows for are emptied, so the
    range afterwards holds exactly ``df``; without a range that is the whole table.
    Partitions outside the range are never touched, and running the same
    rebuild twice leaves the same table.

    ``df`` is persisted while its (few) partition values are listed and it
    is written, so its lineage runs once; a lost cached block is recomputed
    from lineage.  The returned DataFrame reads the published rows of the
    affected days back from storage, so tables derived from it start from
    the stored copy.
    """
    spark = df.sparkSession
    schema = df.schema
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_parts = {tuple(r) for r in df.select(*partition_cols).distinct().collect()}
        before = stored_partitions(spark, path, schema, partition_cols)
        write_partitions(df, path, partition_cols)
    finally:
        df.unpersist()
    stale = [p for p in before
             if _in_range(p, lo, hi, day_col)
             and tuple(p[c] for c in partition_cols) not in new_parts]
    if stale:
        clear_partitions(spark, path, schema, stale)
    published = read_partitioned(spark, path, schema)
    if lo is not None:
        published = published.where(F.col(day_col) >= F.lit(str(lo)).cast("date"))
    if hi is not None:
        published = published.where(F.col(day_col) <= F.lit(str(hi)).cast("date"))
    return published.select(*schema.fieldNames())
