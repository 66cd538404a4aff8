"""Baggage belts and taxiing.

Belt delivery is judged on whole minutes from on-block to first and last
bag; the belt heatmap counts visits per hour, quarter-hour slot and belt.
Taxi-in runs from landing to on-block, taxi-out from off-block to take-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (SENSOR_RUNWAY_AIRPORTS, clean_text_columns, floor_minutes,
                                 quarter_slot, round_even, terminal, whole_minutes)
from ..operators.filters import filter_days, scoped
from ..operators.stats import histogram_from_min, impute_group_mean, trim_sigma
from ..sources.tables import Tables

# Bag delivery limits in minutes (first bag, last bag).
FLAT_LIMITS = (10, 25)
DOMESTIC_LIMITS = (10, 30)
OTHER_LIMITS = (15, 40)
# Histogram bin width of taxi times, minutes.
TAXI_BIN_MIN = 2
# Remote terminals left out of taxi statistics.
TAXI_EXCLUDED_TERMINALS = ("F", "X", "Z")


def belt_sla(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bag times of each arriving visit and whether they met the limits; ``keep`` names further columns."""
    df = clean_text_columns(flights).where(
        F.col("on_block_time").isNotNull() & F.col("belt_first_bag").isNotNull()
        & F.col("belt_last_bag").isNotNull() & F.col("belt").isNotNull()
        & F.col("flight_number_arrival").isNotNull())
    df = df.withColumns({"first_bag_min": floor_minutes("on_block_time", "belt_first_bag"),
                         "last_bag_min": floor_minutes("on_block_time", "belt_last_bag")})
    met = lambda lim: (F.col("first_bag_min") <= lim[0]) & (F.col("last_bag_min") <= lim[1])
    label = lambda cond: F.when(cond, F.lit("Met")).otherwise(F.lit("Not Met"))
    domestic = F.coalesce(F.col("flight_type") == "Domestic", F.lit(False))
    return df.select(
        "log_id", F.col("operation_unit").alias("airport"), F.to_date("on_block_time").alias("day"),
        "terminal_arrival", "belt", "flight_number_arrival", "flight_type", "first_bag_min", "last_bag_min",
        label(met(FLAT_LIMITS)).alias("sla_flat"),
        label(F.when(domestic, met(DOMESTIC_LIMITS)).otherwise(met(OTHER_LIMITS))).alias("sla_by_type"), *keep)


def belt_sla_by_flight(sla: DataFrame) -> DataFrame:
    return (sla.groupBy("airport", "flight_number_arrival", F.col("sla_by_type").alias("status"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 round_even(F.avg("first_bag_min"), 0).alias("mean_first_bag_min"),
                 round_even(F.avg("last_bag_min"), 0).alias("mean_last_bag_min")))


def belt_visits(flights: DataFrame) -> DataFrame:
    """Arrivals with a belt and both bag times."""
    return flights.dropna(subset=["on_block_time", "belt_first_bag", "belt_last_bag", "belt"])


def belt_heatmap(flights: DataFrame) -> DataFrame:
    """Visits per (airport, day, hour, terminal, slot, belt), trimmed at 3 sigma.

    Each visit contributes its first-bag slot and its last-bag slot, both
    under the first-bag hour.  The sigma test is taken over the (visit,
    hour, slot) entries, each carrying its cell's count.
    """
    entries = belt_visits(flights).select(
        "log_id", F.col("operation_unit").alias("airport"), F.to_date("belt_first_bag").alias("day"),
        F.hour("belt_first_bag").alias("hour"), terminal("terminal_arrival").alias("terminal"), "belt",
        F.explode(F.array_distinct(F.array(quarter_slot("belt_first_bag"),
                                           quarter_slot("belt_last_bag")))).alias("slot"))
    cell = ["airport", "day", "hour", "terminal", "slot", "belt"]
    counts = entries.groupBy(*cell).agg(F.count_distinct("log_id").alias("flights"))
    # Entries are distinct per visit within a cell, so a cell has exactly
    # `flights` entries, each carrying `flights`: repeating each cell row
    # that many times gives the entry values without reading the flights
    # again, and the sigma test runs on the counts alone.
    weighted = counts.withColumn("_entry", F.explode(F.array_repeat(F.lit(1), F.col("flights").cast("int"))))
    kept = trim_sigma(weighted, ["airport", "day"], "flights")
    return kept.select(*cell, "flights").distinct()


def belt_heatmap_daily_average(heat: DataFrame, lo, hi) -> DataFrame:
    """Mean belt load per day over the days from ``lo`` to ``hi``."""
    days = F.datediff(F.lit(str(hi)).cast("date"), F.lit(str(lo)).cast("date")) + 1
    return (filter_days(heat, lo, hi).groupBy("airport", "hour", "terminal", "slot", "belt")
            .agg(round_even(F.sum("flights") / days, 0).alias("avg_flights")))


def taxi_times(flights: DataFrame, live: bool = False) -> DataFrame:
    """Per-visit taxi-in and taxi-out minutes, imputed, without remote
    terminals and trimmed at three sample deviations of taxi-out.  ``live``
    also keeps only visits whose two times both exceed one minute (after
    imputation, before trimming), as the live view does."""
    df = flights.where(F.col("on_block_time").isNotNull()).withColumns({
        "airport": F.col("operation_unit"), "day": F.to_date("on_block_time")})
    sensor = F.col("airport").isin(*SENSOR_RUNWAY_AIRPORTS)
    landing = F.when(sensor, F.col("sensor_ata")).otherwise(F.col("ata"))
    takeoff = F.when(sensor, F.col("sensor_atd")).otherwise(F.col("atd"))
    df = df.withColumns({"taxi_in": whole_minutes(landing, F.col("on_block_time")),
                         "taxi_out": whole_minutes(F.col("off_block_time"), takeoff)})
    df = impute_group_mean(df, ["airport", "day"], ["taxi_in", "taxi_out"], digits=1)
    df = df.withColumn("terminal", terminal("terminal_arrival")) \
        .where(~F.col("terminal").isin(*TAXI_EXCLUDED_TERMINALS))
    if live:
        df = df.where((F.col("taxi_in") > 1) & (F.col("taxi_out") > 1))
    df = trim_sigma(df, ["airport", "day"], "taxi_out")
    return df.select("log_id", "airport", "day", "airline", "terminal", "bay", "flight_number_arrival",
                     "flight_number_departure", "taxi_in", "taxi_out")


def taxi_by_bay(taxi: DataFrame) -> DataFrame:
    keys = ["airport", "day", "bay", "airline", "flight_number_arrival", "flight_number_departure", "terminal"]
    return taxi.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"),
                                   round_even(F.avg("taxi_in"), 1).alias("mean_taxi_in"),
                                   round_even(F.avg("taxi_out"), 1).alias("mean_taxi_out"))


def taxi_distribution(taxi: DataFrame) -> DataFrame:
    """Two-minute histograms per terminal and for ``ALL``, both directions, in one pass."""
    rows = taxi.select(
        "airport", "day", F.explode(F.array(F.col("terminal"), F.lit("ALL"))).alias("terminal"),
        F.explode(F.array(F.struct(F.lit("in").alias("direction"), F.col("taxi_in").alias("v")),
                          F.struct(F.lit("out").alias("direction"), F.col("taxi_out").alias("v")))).alias("x"))
    rows = rows.select("airport", "day", "terminal", "x.direction", "x.v")
    hist = histogram_from_min(rows, ["airport", "day", "direction", "terminal"], "v", TAXI_BIN_MIN)
    return hist.select("airport", "day", "direction", "terminal", "bin_lo", "bin_hi", "flights")


# ---------------------------------------------------------------- jobs

@scoped
def belt_sla_job(spark: SparkSession, path: str) -> DataFrame:
    return belt_sla(Tables(spark, path).flights)


@scoped
def belt_sla_by_flight_job(spark: SparkSession, path: str) -> DataFrame:
    return belt_sla_by_flight(belt_sla(Tables(spark, path).flights))


@scoped
def belt_heatmap_job(spark: SparkSession, path: str) -> DataFrame:
    return belt_heatmap(Tables(spark, path).flights)


@scoped
def belt_heatmap_daily_average_job(spark: SparkSession, path: str, lo=None, hi=None) -> DataFrame:
    """Without dates: the whole span of days that have belt data."""
    flights = Tables(spark, path).flights
    if lo is None or hi is None:  # trimming never empties a day, so the bag times tell the span
        first, last = belt_visits(flights).agg(F.to_date(F.min("belt_first_bag")), F.to_date(F.max("belt_first_bag"))).first()
        lo, hi = (first if lo is None else lo), (last if hi is None else hi)
    return belt_heatmap_daily_average(belt_heatmap(flights), lo, hi)


@scoped
def taxi_times_job(spark: SparkSession, path: str) -> DataFrame:
    return taxi_times(Tables(spark, path).flights)


@scoped
def taxi_by_bay_job(spark: SparkSession, path: str) -> DataFrame:
    return taxi_by_bay(taxi_times(Tables(spark, path).flights))


@scoped
def taxi_distribution_job(spark: SparkSession, path: str) -> DataFrame:
    return taxi_distribution(taxi_times(Tables(spark, path).flights))
