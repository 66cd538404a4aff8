"""Statistical transforms: mean imputation, sigma trimming and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round_even


def impute_group_mean(df: DataFrame, keys: list[str], cols: list[str],
                      digits: int = 1) -> DataFrame:
    """NULL values become the group mean of the column, rounded half to even.

    The means are a small aggregate joined back on the group keys.
    """
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    out = df.join(means, keys, "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"),
                                           round_even(f"_mean_{c}", digits)))
    return out.drop(*[f"_mean_{c}" for c in cols])


def trim_sigma(df: DataFrame, keys: list[str], value: str, k: float = 3.0) -> DataFrame:
    """Keep rows within ``k`` sample standard deviations of the group mean.

    A group with a single row (undefined deviation) keeps nothing, and so
    does a row whose value is NULL.  Group statistics are aggregated once and
    joined back, so no group is gathered into one task.
    """
    stats = df.groupBy(*keys).agg(F.avg(value).alias("_mu"), F.stddev_samp(value).alias("_sd"))
    return (df.join(stats, keys, "inner")
            .where(F.col("_sd").isNotNull() & F.col(value).isNotNull()
                   & (F.abs(F.col(value) - F.col("_mu")) <= F.lit(k) * F.col("_sd")))
            .drop("_mu", "_sd"))


def histogram_from_min(df: DataFrame, keys: list[str], value: str, width: float) -> DataFrame:
    """Right-closed bins of ``width`` starting at each group's minimum.

    Bins are [m, m+w], (m+w, m+2w], ... up to the first upper edge that
    reaches the maximum; empty bins are kept.  The input is read once and
    reduced to counts per distinct value; the group minimum is a window over
    those few counts, and each group gathers only its bin counts (as many
    as its value range spans bins, never its rows), from which the full
    spine of bins is generated, so no intermediate result is used twice.
    """
    v = F.col(value).cast("double")
    counts_by_value = (df.where(F.col(value).isNotNull())
                       .groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*[F.col(k) for k in keys])
    binned = counts_by_value.withColumn("_m", F.min("_v").over(w)).withColumn(
        "_bin", F.greatest(F.ceil((F.col("_v") - F.col("_m")) / F.lit(width)) - 1, F.lit(0)).cast("int"))
    per_bin = binned.groupBy(*keys, "_m", "_bin").agg(F.sum("_n").alias("_c"))
    per_group = per_bin.groupBy(*keys, "_m").agg(
        F.map_from_entries(F.collect_list(F.struct("_bin", "_c"))).alias("_bins"),
        F.max("_bin").alias("_top"))
    return (per_group.select(*keys, "_m", "_bins",
                             F.explode(F.sequence(F.lit(0), F.col("_top"))).alias("_bin"))
            .withColumn("flights", F.coalesce(F.try_element_at("_bins", F.col("_bin")), F.lit(0)).cast("long"))
            .withColumn("bin_lo", F.col("_m") + F.col("_bin") * F.lit(width))
            .withColumn("bin_hi", F.col("_m") + (F.col("_bin") + 1) * F.lit(width))
            .drop("_m", "_bin", "_bins"))
