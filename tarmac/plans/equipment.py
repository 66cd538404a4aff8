"""Ground equipment usage from telemetry: flights served, trips, movements, distance.

Distinct counts are insensitive to re-sent telemetry copies, so they skip
de-duplication; sums and row counts de-duplicate on ``log_id`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import device_type, minutes_between, norm_type, round_even
from ..operators.aggregates import per_day_average
from ..operators.filters import scoped
from ..operators.intervals import HOUR_MICROS, cut_by_day, merge_overlaps, micros
from ..operators.joins import equipment_master
from ..operators.windows import running_total
from ..sources.tables import Tables
from .telemetry import ACTIVITY_SOURCE, dedupe_logs, with_activity_columns

# Device types that are sensors or data feeds rather than ground equipment.
FEED_TYPES = ("BAY", "SCHE", "ADSB")
# Baggage-tractor operations that count as trips.
TRACTOR_TRIP_OPERATIONS = ("BBF", "BBL", "FTD", "LTD", "ITD", "BBI")
# Legs at or above this length (metres) are GPS outliers.
MAX_LEG_M = 10_000
# Movements up to this many seconds are not counted.
MIN_MOVEMENT_S = 30


def served_rows(equip_logs: DataFrame, flights: DataFrame) -> DataFrame:
    """Telemetry rows that served a known flight (copies not removed)."""
    op = F.col("operation_name")
    rows = equip_logs.where((F.col("assigned") == 1) & (F.col("duration") >= 30)
                            & ~op.eqNullSafe("PCG") & (F.col("dev_id") != "BLOCK")
                            & F.col("flight_pk").isNotNull())
    known = flights.select(F.col("log_id").alias("flight_pk"))
    return with_activity_columns(rows.join(known, "flight_pk", "left_semi"))


def served_pairs(equip_logs: DataFrame, flights: DataFrame) -> DataFrame:
    """Distinct (airport, day, device type, device, flight) of the served rows."""
    return (served_rows(equip_logs, flights)
            .select("airport", "day", "device_type", "dev_id", "flight_pk").distinct())


def equipment_flights_served(equip_logs: DataFrame, flights: DataFrame, equipment: DataFrame) -> DataFrame:
    """Distinct flights per device and per device type.

    Both counts come from one set of distinct (device, flight) pairs, so the
    telemetry is scanned and joined to the flights once and the shuffle that
    builds the pairs is reused by both aggregates.
    """
    pairs = served_pairs(equip_logs, flights)
    per_dev = pairs.groupBy("airport", "day", "dev_id", "device_type").agg(
        F.count(F.lit(1)).alias("flights"))
    per_type = (pairs.select("airport", "day", "device_type", "flight_pk").distinct()
                .groupBy("airport", "day", "device_type").agg(F.count(F.lit(1)).alias("type_flights")))
    master = equipment_master(equipment).select("dev_id", "equipment")
    return (per_dev.join(per_type, ["airport", "day", "device_type"], "inner")
            .join(master, "dev_id", "left")
            .select("airport", "day", "dev_id", "device_type", "equipment", "flights", "type_flights"))


def equipment_type_flights(equip_logs: DataFrame, flights: DataFrame, per_day: bool = False) -> DataFrame:
    """Distinct flights and devices per device type and day; with
    ``per_day`` the mean per day over each airport's days."""
    daily = (served_rows(equip_logs, flights).where(~F.col("device_type").isin(*FEED_TYPES))
             .groupBy("airport", "day", "device_type")
             .agg(F.count_distinct("flight_pk").alias("flights"), F.count_distinct("dev_id").alias("devices")))
    if per_day:
        return per_day_average(daily, ["airport"], ["device_type"], ["flights", "devices"])
    return daily


def equipment_type_flights_approx(equip_logs: DataFrame, flights: DataFrame,
                                  lg_config_k: int = 14) -> DataFrame:
    """Sketch-based estimates of the distinct counts, capped at the group's row count.

    One aggregation with a fixed-size DataSketches HLL sketch per group and
    no distinct shuffle.  Small groups are counted from the sketch's exact
    coupon list; large ones have a relative standard error of about
    ``1.04 / sqrt(2 ** lg_config_k)`` (0.8 % at the default).  The sketches
    merge, so daily sketches could be stored and combined over any range.
    """
    return (served_rows(equip_logs, flights).where(~F.col("device_type").isin(*FEED_TYPES))
            .groupBy("airport", "day", "device_type")
            .agg(F.hll_sketch_agg("flight_pk", lg_config_k).alias("_f"),
                 F.hll_sketch_agg("dev_id", lg_config_k).alias("_d"), F.count(F.lit(1)).alias("_n"))
            .select("airport", "day", "device_type",
                    F.least(F.hll_sketch_estimate("_f"), "_n").cast("long").alias("flights"),
                    F.least(F.hll_sketch_estimate("_d"), "_n").cast("long").alias("devices")))


def equipment_fleet_tracked(equip_logs: DataFrame) -> DataFrame:
    """Distinct devices seen in telemetry per device type, airport and day,
    with their activity rows (one copy per ``log_id``); the ``BLOCK``
    pseudo-device is left out.  Distinct devices need no de-duplication, so
    only the row count runs over the de-duplicated rows."""
    rows = with_activity_columns(dedupe_logs(equip_logs.where(F.col("dev_id") != "BLOCK"), ACTIVITY_SOURCE))
    return rows.groupBy("airport", "day", "device_type").agg(
        F.count_distinct("dev_id").alias("devices"), F.count(F.lit(1)).alias("rows"))


def equipment_average_flights(served: DataFrame) -> DataFrame:
    return served.groupBy("airport", "day", "device_type").agg(
        F.count(F.lit(1)).alias("devices"), round_even(F.avg("flights"), 1).alias("mean_flights"))


def hourly_flight_movements(flights: DataFrame, per_day: bool = False) -> DataFrame:
    """Arrivals per on-block hour beside departures per off-block hour, per
    day; with ``per_day`` the mean per day over each airport's days."""
    arr = (flights.where(F.col("on_block_time").isNotNull())
           .groupBy(F.col("operation_unit").alias("airport"), F.to_date("on_block_time").alias("day"),
                    F.hour("on_block_time").alias("hour")).agg(F.count(F.lit(1)).alias("arrivals")))
    dep = (flights.where(F.col("off_block_time").isNotNull())
           .groupBy(F.col("operation_unit").alias("airport"), F.to_date("off_block_time").alias("day"),
                    F.hour("off_block_time").alias("hour")).agg(F.count(F.lit(1)).alias("departures")))
    daily = (arr.join(dep, ["airport", "day", "hour"], "left")
             .withColumn("departures", F.coalesce("departures", F.lit(0)).cast("long")))
    if per_day:
        return per_day_average(daily, ["airport"], ["hour"], ["arrivals", "departures"])
    return daily


def equipment_hourly_demand(equip_logs: DataFrame, flights: DataFrame) -> DataFrame:
    return (served_rows(equip_logs, flights).where(~F.col("device_type").isin("BAY", "SCHE"))
            .groupBy("airport", "day", "hour", "device_type")
            .agg(F.count_distinct("flight_pk").alias("flights"), F.count_distinct("dev_id").alias("devices")))


def equipment_cumulative_flights(equip_logs: DataFrame, flights: DataFrame) -> DataFrame:
    hourly = (served_rows(equip_logs, flights).groupBy("airport", "day", "dev_id", "hour")
              .agg(F.count_distinct("flight_pk").alias("hourly_flights")))
    return running_total(hourly, ["airport", "day", "dev_id"], "hour", "hourly_flights", "cumulative_flights")


def _starts(c, prefix):
    return F.coalesce(F.col(c).startswith(prefix), F.lit(False))


def trip_flag(dtype="device_type"):
    """Whether a telemetry row is a trip under its device type's rule."""
    one_of = lambda p: _starts("f_ref_id", p) != _starts("t_ref_id", p)
    coach = (F.col("ntype") == "movement") & (one_of("PickUp") | one_of("Drop"))
    tractor = F.coalesce(F.col("operation_name").isin(*TRACTOR_TRIP_OPERATIONS), F.lit(False))
    other = F.coalesce((F.col("assigned") == 1) & (F.col("duration") > MIN_MOVEMENT_S), F.lit(False))
    return (F.when(F.col(dtype) == "COA", coach).when(F.col(dtype) == "ETT", tractor).otherwise(other))


def equipment_trips(equip_logs: DataFrame) -> DataFrame:
    cols = (*ACTIVITY_SOURCE, "f_ref_id", "t_ref_id", "operation_name", "assigned", "duration")
    rows = with_activity_columns(dedupe_logs(equip_logs, cols))
    return (rows.groupBy("airport", "day", "hour", "device_type")
            .agg(F.count_if(trip_flag()).alias("trips")))


def movement_rows(equip_logs: DataFrame) -> DataFrame:
    rows = with_activity_columns(dedupe_logs(equip_logs, (*ACTIVITY_SOURCE, "duration")))
    return rows.where((F.col("ntype") == "movement") & (F.col("duration") > MIN_MOVEMENT_S))


def equipment_movement_heatmap(equip_logs: DataFrame) -> DataFrame:
    return (movement_rows(equip_logs).groupBy("airport", "day", "hour", "device_type")
            .agg(F.count(F.lit(1)).alias("movements")))


def equipment_cumulative_movements(equip_logs: DataFrame) -> DataFrame:
    hourly = (movement_rows(equip_logs).groupBy("airport", "day", "dev_id", "hour")
              .agg(F.count(F.lit(1)).alias("movements")))
    return running_total(hourly, ["airport", "day", "dev_id"], "hour", "movements", "cumulative_movements")


def device_metres(equip_logs: DataFrame) -> DataFrame:
    """Metres that each device moved on a day, without GPS outliers."""
    rows = with_activity_columns(dedupe_logs(equip_logs, (*ACTIVITY_SOURCE, "leg_size"))).where(
        (F.col("ntype") == "movement") & F.col("leg_size").isNotNull() & (F.col("leg_size") < MAX_LEG_M))
    return rows.groupBy("airport", "day", "dev_id", "device_type").agg(F.sum("leg_size").alias("metres"))


def equipment_distance(equip_logs: DataFrame) -> DataFrame:
    per_dev = device_metres(equip_logs).withColumn("km", F.col("metres") / 1000.0)
    # the fleet mean divides the exact integer total, so it does not depend
    # on the order rows are summed in
    fleet = per_dev.groupBy("airport", "day").agg(
        round_even(F.sum("metres") / (F.count(F.lit(1)) * 1000.0), 1).alias("fleet_mean_km"))
    return per_dev.join(fleet, ["airport", "day"], "inner").select(
        "airport", "day", "dev_id", "device_type", "km", "fleet_mean_km")


def silent_devices(equipment: DataFrame, equip_logs: DataFrame) -> DataFrame:
    """Master devices with no telemetry on a day, for every day of the telemetry span.

    The span's two end dates are the only values brought to the driver.
    """
    span = equip_logs.agg(F.min(F.to_date("f_log_date")).alias("lo"),
                          F.max(F.to_date("f_log_date")).alias("hi")).first()
    master = equipment_master(equipment)
    if span["lo"] is None:
        return master.limit(0).select(F.lit(None).cast("date").alias("day"), "dev_id",
                                      F.col("operation_unit").alias("airport"),
                                      device_type("dev_id").alias("device_type"), "equipment")
    days = F.explode(F.sequence(F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date")))
    grid = master.select("dev_id", F.col("operation_unit").alias("airport"),
                         device_type("dev_id").alias("device_type"), "equipment", days.alias("day"))
    seen = equip_logs.select("dev_id", F.to_date("f_log_date").alias("day")).distinct()
    return grid.join(seen, ["dev_id", "day"], "left_anti").select(
        "day", "dev_id", "airport", "device_type", "equipment")


def activity_intervals(equip_logs: DataFrame) -> DataFrame:
    """Services and movements of real devices (copies not removed)."""
    return equip_logs.where(norm_type("type").isin("service", "movement") & (F.col("dev_id") != "BLOCK")
                            & (F.col("t_log_date") > F.col("f_log_date")))


def equipment_busy_hours(equip_logs: DataFrame) -> DataFrame:
    """Hours each device was at work on a day, overlapping telemetry counted once.

    A spell over midnight counts on both days.  Copies of a row cover the same time, so they
    need not be removed.
    """
    rows = activity_intervals(equip_logs).select("dev_id", F.col("f_log_date").alias("start"),
                                                 F.col("t_log_date").alias("end"))
    spells = merge_overlaps(cut_by_day(rows, "start", "end"), ["day", "dev_id"], "start", "end")
    before = F.lag("end").over(Window.partitionBy("day", "dev_id").orderBy("start"))
    return (spells.withColumn("idle", minutes_between(before, F.col("start"))).groupBy("day", "dev_id")
            .agg((F.sum(micros("end") - micros("start")) / float(HOUR_MICROS)).alias("busy_hours"),
                 F.count(F.lit(1)).alias("spells"), F.max("idle").alias("longest_idle_min"))
            .select("day", "dev_id", device_type().alias("device_type"), "busy_hours", "spells", "longest_idle_min"))


# ---------------------------------------------------------------- jobs

@scoped
def equipment_busy_hours_job(spark: SparkSession, path: str) -> DataFrame:
    return equipment_busy_hours(Tables(spark, path).equip_logs)


@scoped
def equipment_flights_served_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return equipment_flights_served(t.equip_logs, t.flights, t.equipment)


@scoped
def equipment_type_flights_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return equipment_type_flights(t.equip_logs, t.flights)


@scoped
def equipment_type_flights_approx_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return equipment_type_flights_approx(t.equip_logs, t.flights)


@scoped
def equipment_average_flights_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return equipment_average_flights(equipment_flights_served(t.equip_logs, t.flights, t.equipment))


@scoped
def hourly_flight_movements_job(spark: SparkSession, path: str) -> DataFrame:
    return hourly_flight_movements(Tables(spark, path).flights)


@scoped
def equipment_hourly_demand_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return equipment_hourly_demand(t.equip_logs, t.flights)


@scoped
def equipment_cumulative_flights_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return equipment_cumulative_flights(t.equip_logs, t.flights)


@scoped
def equipment_fleet_tracked_job(spark: SparkSession, path: str) -> DataFrame:
    return equipment_fleet_tracked(Tables(spark, path).equip_logs)


@scoped
def equipment_trips_job(spark: SparkSession, path: str) -> DataFrame:
    return equipment_trips(Tables(spark, path).equip_logs)


@scoped
def equipment_movement_heatmap_job(spark: SparkSession, path: str) -> DataFrame:
    return equipment_movement_heatmap(Tables(spark, path).equip_logs)


@scoped
def equipment_cumulative_movements_job(spark: SparkSession, path: str) -> DataFrame:
    return equipment_cumulative_movements(Tables(spark, path).equip_logs)


@scoped
def equipment_distance_job(spark: SparkSession, path: str) -> DataFrame:
    return equipment_distance(Tables(spark, path).equip_logs)


@scoped
def silent_devices_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return silent_devices(t.equipment, t.equip_logs)
