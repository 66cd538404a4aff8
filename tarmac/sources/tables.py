"""Reading the input tables under a folder, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{path}/{name}.parquet``.

    The declared schema is applied, so column pruning and predicate pushdown
    reach the Parquet scan and no inference pass over the files is needed.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, p).flights``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.path, name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read an operational database table or query over JDBC.

    With a numeric ``partition_column`` and its bounds the read is split
    into ``num_partitions`` parallel range queries instead of one.
    """
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def scan_partitions(spark: SparkSession, path: str, year, month=None, day=None) -> DataFrame:
    """Read one year, month or day of a table partitioned by ``year``,
    ``month`` and ``day``.

    Partition values are compared as integers, so ``'03'`` equals ``3``
    whether the folders are padded or not; the filters prune folders before
    any file is opened.
    """
    from pyspark.sql import functions as F
    df = spark.read.option("basePath", path).parquet(path)
    cond = F.col("year").cast("int") == F.lit(int(year))
    if month is not None:
        cond = cond & (F.col("month").cast("int") == F.lit(int(month)))
    if day is not None:
        cond = cond & (F.col("day").cast("int") == F.lit(int(day)))
    return df.where(cond)
