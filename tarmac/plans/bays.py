"""Stand (bay) occupancy: scheduled and actual stays, buffers, overlaps, utilisation.

A stay is the interval a visit occupies its bay, split into one row per
calendar day and clipped to that day's window d 00:00:01 - d 23:59:59.
Per-bay ordering uses windows partitioned by (airport, day, bay), so each
window holds only one stand's stays of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import (REGISTRATION_AIRPORT, clean_text_columns, day_window_end,
                                 day_window_start, minutes_between, round_even, terminal)
from ..operators.filters import repair_block_times, scoped
from ..operators.intervals import fewest_lanes, peak_overlap
from ..operators.joins import join_aircraft, join_bay_type, join_route_cities
from ..sources.tables import Tables

# A scheduled stay of this many hours or more ends at the sensor departure.
SCHEDULED_STAY_REPAIR_HOURS = 24
DAY_MINUTES = 1440
# Stays shorter than this are turnarounds, longer ones parking.
PARKING_MIN = 240

STAY_COLUMNS = ["log_id", "day", "airport", "bay", "terminal", "flight_type", "body_type",
                "stay_start", "stay_end", "stay_min"]
# What the timeline shows of a visit beside its stay.
VISIT_COLUMNS = ["airline", "flight_number_arrival", "flight_number_departure", "from_airport_iata_code",
                 "to_airport_iata_code"]


def _split_days(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per day touched by [start, end], clipped to the day window."""
    days = F.sequence(F.to_date(start), F.to_date(F.greatest(start, end)))
    df = df.withColumn("day", F.explode(days))
    ws, we = day_window_start("day"), day_window_end("day")
    df = df.withColumns({
        "stay_start": F.when(F.col(start) > ws, F.col(start)).otherwise(ws),
        "stay_end": F.when(F.col(end) < we, F.col(end)).otherwise(we),
    })
    return (df.where(F.col("stay_end") > F.col("stay_start"))
            .withColumn("stay_min", minutes_between("stay_start", "stay_end")))


def _visit_dims(df: DataFrame, aircraft: DataFrame) -> DataFrame:
    df = join_aircraft(df, aircraft).withColumnRenamed("ac_body_type", "body_type").drop("ac_aircraft_type")
    return df.withColumns({"airport": F.col("operation_unit"), "terminal": terminal("terminal_arrival")})


def bay_actual_stays(flights: DataFrame, aircraft: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stays by block times; ``keep`` names further columns of ``flights`` that stay with them."""
    df = clean_text_columns(flights).where(F.col("bay").isNotNull())
    df = repair_block_times(df, "bay", "_on", "_off")
    df = df.where(F.col("_on").isNotNull() & F.col("_off").isNotNull())
    return _split_days(_visit_dims(df, aircraft), "_on", "_off").select(*STAY_COLUMNS, *keep)


def planned_bays(flights: DataFrame, bay_plans: DataFrame) -> DataFrame:
    """Flights with ``planned_bay``: the allocated bay at the registration
    airport, else the logged plan for the rotation, else the actual bay."""
    plans = bay_plans.select("r_key", F.col("psta").alias("_psta"))
    df = flights.join(plans, "r_key", "left")
    planned = F.when(F.col("operation_unit") == REGISTRATION_AIRPORT, F.col("allocated_bay")) \
        .otherwise(F.col("_psta"))
    return df.withColumn("planned_bay", F.coalesce(planned, F.col("bay"))).drop("_psta")


def bay_scheduled_stays(flights: DataFrame, bay_plans: DataFrame, aircraft: DataFrame) -> DataFrame:
    df = planned_bays(clean_text_columns(flights), bay_plans)
    df = df.where(F.col("planned_bay").isNotNull() & F.col("sta").isNotNull() & F.col("std").isNotNull())
    long_stay = F.timestamp_diff("SECOND", F.col("sta"), F.col("std")) >= SCHEDULED_STAY_REPAIR_HOURS * 3600
    df = df.withColumn("_end", F.when(long_stay & F.col("sensor_atd").isNotNull(), F.col("sensor_atd"))
                       .otherwise(F.col("std")))
    df = _visit_dims(df, aircraft).withColumn("bay", F.col("planned_bay"))
    return _split_days(df, "sta", "_end").select(*STAY_COLUMNS)


def _bay_order():
    return Window.partitionBy("airport", "day", "bay").orderBy("stay_start", "log_id")


def bay_buffers(stays: DataFrame) -> DataFrame:
    """Idle minutes before each stay (from the previous stay's end, or the
    window start) and after the last stay; negative buffers are overlaps."""
    w = _bay_order()
    prev_end = F.lag("stay_end").over(w)
    is_last = F.lead("log_id").over(w).isNull()
    return stays.withColumns({
        "buffer_min": minutes_between(F.coalesce(prev_end, day_window_start("day")), F.col("stay_start")),
        "tail_min": F.when(is_last, minutes_between(F.col("stay_end"), day_window_end("day"))),
    })


def bay_resolved_stays(buffered: DataFrame) -> DataFrame:
    """Cut each stay at the next stay's start when they overlap."""
    nxt = F.lead("stay_start").over(_bay_order())
    df = buffered.withColumn("stay_end", F.when(nxt < F.col("stay_end"), nxt).otherwise(F.col("stay_end")))
    df = df.where(F.col("stay_end") > F.col("stay_start"))
    df = df.where(~((F.col("airport") == REGISTRATION_AIRPORT) & F.col("terminal").isin("F", "X", "Z")))
    return df.withColumn("stay_min", minutes_between("stay_start", "stay_end")).drop("buffer_min", "tail_min")


def bay_timeline(flights: DataFrame, aircraft: DataFrame, airports: DataFrame, bays: DataFrame) -> DataFrame:
    """Resolved stays with flight numbers, cities and bay type; flights are read once."""
    flights = flights.withColumn("visit", F.struct(*VISIT_COLUMNS))  # as recorded, before texts are cleaned
    resolved = bay_resolved_stays(bay_buffers(bay_actual_stays(flights, aircraft, keep=("visit",))))
    df = resolved.where(F.col("body_type").isNotNull()).select(*STAY_COLUMNS, "visit.*")
    df = join_route_cities(df, airports)
    df = join_bay_type(df, bays)
    return df.select("log_id", "day", "airport", "bay", "bay_type", "terminal", "airline",
                     "flight_number_arrival", "flight_number_departure", "body_type", "from_city",
                     "to_city", "stay_start", "stay_end")


def bay_peak_occupancy(stays: DataFrame) -> DataFrame:
    """The greatest number of aircraft on stand at once, per terminal and for the airport (``All``)."""
    rows = stays.withColumn("terminal", F.explode(F.array("terminal", F.lit("All"))))
    return peak_overlap(rows, ["airport", "day", "terminal"], "stay_start", "stay_end")


def stand_plan(flights: DataFrame) -> DataFrame:
    """A stand for every visit without double bookings, with the fewest stands that each terminal needs."""
    visits = clean_text_columns(flights).select(
        "log_id", F.col("operation_unit").alias("airport"), terminal("terminal_arrival").alias("terminal"),
        "on_block_time", "off_block_time")
    planned = fewest_lanes(visits, ["airport", "terminal"], "log_id", "on_block_time", "off_block_time")
    return planned.withColumnsRenamed({"lane": "stand", "lanes": "stands_needed"})


def bay_utilization(resolved: DataFrame, bays: DataFrame) -> DataFrame:
    keys = ["airport", "day", "bay", "bay_type", "body_type", "flight_type", "terminal"]
    return (join_bay_type(resolved, bays).groupBy(*keys)
            .agg(F.sum(round_even("stay_min", 0)).cast("long").alias("occupied_min"))
            .withColumn("util_pct", round_even(F.lit(100.0) * F.col("occupied_min") / DAY_MINUTES, 0)))


def bay_buffer_summary(buffered: DataFrame) -> DataFrame:
    total = F.coalesce(F.col("buffer_min") + F.coalesce(F.col("tail_min"), F.lit(0.0)), F.lit(0.0))
    per_terminal = (buffered.withColumn("_total", total).groupBy("airport", "day", "terminal").agg(
        round_even(F.min(F.when(F.col("_total") > 0, F.col("_total"))), 0).alias("min_buffer"),
        round_even(F.max("_total"), 0).alias("max_buffer"),
        round_even(F.lit(100.0) * F.count_if(F.col("buffer_min") < 0) / F.count(F.lit(1)), 0).alias("overlap_pct")))
    all_row = per_terminal.groupBy("airport", "day").agg(
        F.lit("All").alias("terminal"), F.min("min_buffer").alias("min_buffer"),
        F.max("max_buffer").alias("max_buffer"), F.max("overlap_pct").alias("overlap_pct"))
    return per_terminal.unionByName(all_row)


def bay_terminal_summary(resolved: DataFrame, bays: DataFrame) -> DataFrame:
    """Per terminal and for ``All``: turnaround and parking minutes, visits, and utilisation and visit share by bay type.

    The stays come divided by stand and day, so each stand's utilisation is added to its stays where they
    are, and one aggregate gives both levels.
    """
    stand = ["airport", "day", "bay"]
    alike = Window.partitionBy(*stand, "bay_type", "body_type", "flight_type", "terminal")
    once = lambda rows: F.row_number().over(rows.orderBy("stay_start", "log_id")) == 1
    share = round_even(F.lit(100.0) * F.sum(round_even("stay_min", 0)).over(alike) / DAY_MINUTES, 0)
    stays = (join_bay_type(resolved, bays).withColumn("_share", F.when(once(alike), share))
             .withColumn("_util", F.sum("_share").over(Window.partitionBy(*stand)))
             .withColumn("terminal", F.explode(F.array(F.col("terminal"), F.lit("All"))))
             .withColumn("_util", F.when(once(Window.partitionBy(*stand, "terminal")), F.col("_util"))))
    keys = ["airport", "day", "terminal"]
    connected = F.col("bay_type") == "Connected"
    remote = F.col("bay_type") == "Remote"
    minutes = lambda stay: F.coalesce(F.sum(F.when(stay, F.col("stay_min"))), F.lit(0.0))
    visits = lambda bay_type: F.count_distinct(F.when(bay_type, F.col("log_id")))
    sums = stays.groupBy(*keys).agg(
        minutes(F.col("stay_min") < PARKING_MIN).alias("turnaround_min"),
        minutes(F.col("stay_min") > PARKING_MIN).alias("parking_min"),
        F.count_distinct("log_id").alias("flights"),
        F.avg(F.when(connected, F.col("_util"))).alias("connected_util"),
        F.avg(F.when(remote, F.col("_util"))).alias("remote_util"),
        visits(connected).alias("_connected"), visits(remote).alias("_remote"))
    return sums.select(*keys, "turnaround_min", "parking_min", "flights", "connected_util", "remote_util",
                       (F.lit(100.0) * F.col("_connected") / F.col("flights")).alias("connected_share"),
                       (F.lit(100.0) * F.col("_remote") / F.col("flights")).alias("remote_share"))


def _daily_bay_util(stays: DataFrame) -> DataFrame:
    return (stays.groupBy("airport", "day", "bay").agg(F.sum(round_even("stay_min", 0)).alias("_m"))
            .withColumn("util", F.lit(100.0) * F.col("_m") / DAY_MINUTES).drop("_m"))


def bay_plan_vs_actual(scheduled: DataFrame, resolved: DataFrame) -> DataFrame:
    s = _daily_bay_util(scheduled).withColumnRenamed("util", "scheduled_util")
    a = _daily_bay_util(resolved).withColumnRenamed("util", "actual_util")
    return s.join(a, ["airport", "day", "bay"], "inner")


def bay_flight_counts(resolved: DataFrame) -> DataFrame:
    return resolved.groupBy("airport", "day", "bay").agg(F.count_distinct("log_id").alias("flights"))


# ---------------------------------------------------------------- jobs

@scoped
def stand_plan_job(spark: SparkSession, path: str) -> DataFrame:
    return stand_plan(Tables(spark, path).flights)


@scoped
def bay_peak_occupancy_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bay_peak_occupancy(bay_actual_stays(t.flights, t.aircraft))


def _resolved(t: Tables) -> DataFrame:
    return bay_resolved_stays(bay_buffers(bay_actual_stays(t.flights, t.aircraft)))


@scoped
def bay_scheduled_stays_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bay_scheduled_stays(t.flights, t.bay_plans, t.aircraft)


@scoped
def bay_actual_stays_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bay_actual_stays(t.flights, t.aircraft)


@scoped
def bay_buffers_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bay_buffers(bay_actual_stays(t.flights, t.aircraft)).select(
        "log_id", "day", "airport", "bay", "terminal", "stay_start", "stay_end", "buffer_min", "tail_min")


@scoped
def bay_resolved_stays_job(spark: SparkSession, path: str) -> DataFrame:
    return _resolved(Tables(spark, path))


@scoped
def bay_timeline_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bay_timeline(t.flights, t.aircraft, t.airports, t.bays)


@scoped
def bay_utilization_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bay_utilization(_resolved(t), t.bays)


@scoped
def bay_buffer_summary_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bay_buffer_summary(bay_buffers(bay_actual_stays(t.flights, t.aircraft)))


@scoped
def bay_terminal_summary_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bay_terminal_summary(_resolved(t), t.bays)


@scoped
def bay_plan_vs_actual_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bay_plan_vs_actual(bay_scheduled_stays(t.flights, t.bay_plans, t.aircraft), _resolved(t))


@scoped
def bay_flight_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return bay_flight_counts(_resolved(Tables(spark, path)))
