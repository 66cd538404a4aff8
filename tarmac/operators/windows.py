"""Window building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], order: str, value: str,
                  out: str) -> DataFrame:
    """Cumulative sum of ``value`` over ``order`` within each group of ``keys``."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w))


def _join_back(df: DataFrame, agg: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-group values back to the rows; a NULL key is a group of its own."""
    agg = agg.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     *[c for c in agg.columns if c not in keys])
    cond = [df[k].eqNullSafe(agg[f"_k_{k}"]) for k in keys]
    return df.join(agg, cond, "left").drop(*[f"_k_{k}" for k in keys])


def partition_metric(df: DataFrame, keys: list[str], col: str, fn: str, out: str) -> DataFrame:
    """Attach a group's max, min, sum, mean or count of ``col`` to each row.

    Computed as an aggregate joined back on the keys, so partial
    aggregation and adaptive skew handling apply to a very large group."""
    agg = {"max": F.max, "min": F.min, "sum": F.sum, "mean": F.avg, "count": F.count}[fn]
    return _join_back(df, df.groupBy(*keys).agg(agg(col).alias(out)), keys)


def partition_distinct(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """Attach a group's distinct count of ``col`` to each row (Spark has no
    distinct window, so an aggregate is joined back)."""
    return _join_back(df, df.groupBy(*keys).agg(F.count_distinct(col).alias(out)), keys)


def interval_gaps(df: DataFrame, keys: list[str], start: str, end: str, tie: str,
                  gap: str = "gap_min", next_start: str = "next_start") -> DataFrame:
    """Minutes from the previous interval's end to this start on the same
    resource (NULL for the first) and the next interval's start; rows are
    ordered by start, then ``tie``."""
    w = Window.partitionBy(*keys).orderBy(start, tie)
    prev_end = F.lag(end).over(w)
    return df.withColumns({
        gap: F.timestamp_diff("MICROSECOND", prev_end, F.col(start)) / F.lit(60_000_000.0),
        next_start: F.lead(start).over(w),
    })
