"""Aggregation building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round_even


def status_share(df: DataFrame, keys: list[str], status: str = "status",
                 count_name: str = "n", total_name: str = "total",
                 pct_name: str = "pct", digits: int | None = 2) -> DataFrame:
    """Count per status within each group, the group total and the percentage.

    The group total is a window over the already aggregated (small) rows,
    so only the first aggregation touches the input.
    """
    counts = df.groupBy(*keys, status).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*[F.col(k) for k in keys])
    out = counts.withColumn(total_name, F.sum(count_name).over(w))
    pct = F.lit(100.0) * F.col(count_name) / F.col(total_name)
    return out.withColumn(pct_name, round_even(pct, digits) if digits is not None else pct)


def adjacent_pair_vote(df: DataFrame, keys: list[str], order: list, status: str = "status",
                       out: str = "vote") -> DataFrame:
    """One vote per group from its ordered statuses.

    Delay if two adjacent rows are both Delay; else Ontime if two adjacent
    rows are both Ontime; else Delay.  ``lag`` over the group order finds the
    pairs, and two ``bool_or`` aggregates decide the vote.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(status).over(w)
    paired = (df.withColumn("_dd", (F.col(status) == "Delay") & (prev == "Delay"))
              .withColumn("_oo", (F.col(status) == "Ontime") & (prev == "Ontime")))
    return (paired.groupBy(*keys)
            .agg(F.bool_or(F.coalesce("_dd", F.lit(False))).alias("_any_dd"),
                 F.bool_or(F.coalesce("_oo", F.lit(False))).alias("_any_oo"))
            .withColumn(out, F.when(F.col("_any_dd"), "Delay")
                        .when(F.col("_any_oo"), "Ontime").otherwise("Delay"))
            .drop("_any_dd", "_any_oo"))


def top_k(df: DataFrame, keys: list[str], metric: str, k: int = 5, tie: str | None = None,
          rank_name: str = "rank", descending: bool = True) -> DataFrame:
    """Largest ``k`` rows per group of ``keys`` by ``metric``; ties by ``tie`` ascending.

    ``df`` must already be aggregated to one row per (keys, item), so each
    window partition is as small as the number of items of a group.
    """
    order = [F.col(metric).desc() if descending else F.col(metric).asc()]
    if tie:
        order.append(F.col(tie).asc_nulls_last())
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))


_METRICS = {"count": lambda c: F.count(F.lit(1)) if c == "*" else F.count(c), "sum": F.sum,
            "mean": F.avg, "min": F.min, "max": F.max}


def group_metrics(df: DataFrame, keys: list[str], metrics: dict[str, tuple[str, str]]) -> DataFrame:
    """Count, sum, mean, min and max by key: ``{out: (function, column)}``.

    Groups with a NULL key are kept as groups of their own; partial and
    final aggregation are planned by Spark.
    """
    return df.groupBy(*keys).agg(*[_METRICS[fn](c).alias(out) for out, (fn, c) in metrics.items()])


def count_distinct_by(df: DataFrame, keys: list[str], col: str, out: str = "n") -> DataFrame:
    """Exact distinct count of ``col`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(out))


def status_counts_wide(df: DataFrame, keys: list[str], status: str, values: list[str]) -> DataFrame:
    """One count column per listed status value (0 when absent)."""
    return df.groupBy(*keys).agg(*[F.count_if(F.col(status) == F.lit(v)).alias(v) for v in values])


def with_total_row(df: DataFrame, keys: list[str], group_col: str, metrics: dict,
                   total_label: str = "All") -> DataFrame:
    """Per-group metrics plus one ``total_label`` row per ``keys`` over every row.

    Each row is counted under its group and under the total in one pass
    (rows with a NULL group only under the total)."""
    labelled = df.withColumn(group_col, F.explode(F.array_compact(F.array(F.col(group_col), F.lit(total_label)))))
    return group_metrics(labelled, [*keys, group_col], metrics)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-missing combinations of ``cols`` (for filter lists)."""
    return df.select(*cols).dropna().distinct()


def per_day_average(daily: DataFrame, scope: list[str], keys: list[str], values: list[str],
                    day: str = "day") -> DataFrame:
    """Average daily figures over the days each ``scope`` (e.g. an airport)
    spans: the sum of each value over its days divided by the number of
    days from the scope's first to its last day, so days without a row
    count as zero."""
    span = daily.groupBy(*scope).agg((F.datediff(F.max(day), F.min(day)) + 1).alias("_days"))
    sums = daily.groupBy(*scope, *keys).agg(*[F.sum(v).alias(v) for v in values])
    return (sums.join(span, scope, "inner")
            .select(*scope, *keys, *[(F.col(v) / F.col("_days")).alias(v) for v in values]))
