"""Engine (ignition) hours of ground equipment.

Ignition-on rows carry their duration in seconds.  Hourly and daily
figures sum the seconds first and divide once, so results do not depend
on summation order.  State hours replay on/off intervals per device,
clipped to each day, with a device's open latest state running to ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (CATEGORY_LABELS, OWNERSHIP_LABELS, code_label, day_start,
                                 device_type, fuel_type, norm_type, round_even)
from ..operators.aggregates import top_k
from ..operators.filters import scoped
from ..operators.joins import bounded_broadcast, equipment_master
from ..operators.windows import running_total
from ..sources.tables import Tables
from .equipment import MAX_LEG_M
from .telemetry import ACTIVITY_SOURCE, dedupe_logs, with_activity_columns

DAY_LAST_SECOND = 86399


def ignition_rows(equip_logs: DataFrame) -> DataFrame:
    return (with_activity_columns(dedupe_logs(equip_logs, (*ACTIVITY_SOURCE, "duration")))
            .where((F.col("ntype") == "ig_on") & F.col("duration").isNotNull()))


def ignition_seconds(equip_logs: DataFrame) -> DataFrame:
    """Engine-on seconds per airport, day and device (exact integer sums)."""
    return (ignition_rows(equip_logs).groupBy("airport", "day", "dev_id")
            .agg(F.sum("duration").alias("seconds")))


def ignition_hours(equip_logs: DataFrame) -> DataFrame:
    return ignition_seconds(equip_logs).select(
        "airport", "day", "dev_id", device_type("dev_id").alias("device_type"),
        fuel_type("dev_id").alias("fuel"), (F.col("seconds") / 3600.0).alias("hours"))


def ignition_fleet_average(seconds: DataFrame) -> DataFrame:
    """Fleet mean of device hours (each first rounded to 1 decimal), also as
    hours and minutes.  A device's rounded hours is a whole number of tenths
    (seconds / 360, halves to even); summing those integers keeps the mean
    and its minutes exact."""
    tenths = round_even(F.col("seconds") / 360.0, 0).cast("long")
    per_day = seconds.groupBy("airport", "day").agg(
        F.count(F.lit(1)).alias("devices"), F.sum(tenths).alias("_tenths"))
    per_day = per_day.withColumn("mean_hours", F.col("_tenths") / (F.col("devices") * 10.0))
    total_min = round_even(F.col("_tenths") * 6 / F.col("devices"), 0).cast("long")
    return per_day.select("airport", "day", "devices", "mean_hours",
                          F.floor(total_min / 60).cast("long").alias("as_hours"),
                          F.pmod(total_min, F.lit(60)).cast("long").alias("as_minutes"))


def ignition_movement_ratio(equip_logs: DataFrame) -> DataFrame:
    rows = (with_activity_columns(dedupe_logs(equip_logs, (*ACTIVITY_SOURCE, "duration", "leg_size")))
            .where(F.col("ntype").isin("ig_on", "movement")))
    on, mv = F.col("ntype") == "ig_on", F.col("ntype") == "movement"
    agg = rows.groupBy("airport", "day", "dev_id").agg(
        F.coalesce(F.sum(F.when(on, F.col("duration"))), F.lit(0)).alias("_on_s"),
        F.coalesce(F.sum(F.when(mv, F.col("duration"))), F.lit(0)).alias("_mv_s"),
        F.coalesce(F.sum(F.when(mv & (F.col("leg_size") < MAX_LEG_M), F.col("leg_size"))), F.lit(0)).alias("_m"))
    ratio = F.try_divide(F.col("_mv_s").cast("double"), (F.col("_on_s") + F.col("_mv_s")).cast("double"))
    return agg.select("airport", "day", "dev_id", (F.col("_on_s") / 3600.0).alias("ignition_hours"),
                      (F.col("_mv_s") / 3600.0).alias("moving_hours"),
                      (round_even(F.when((F.col("_on_s") + F.col("_mv_s")) != 0, ratio), 2) * 100.0).alias("moving_pct"),
                      (F.col("_m") / 1000.0).alias("km"))


def ignition_heatmap(equip_logs: DataFrame) -> DataFrame:
    return (ignition_rows(equip_logs).groupBy("airport", "day", "hour", "device_type")
            .agg(round_even(F.sum("duration") / 3600.0, 1).alias("hours")))


def ignition_cumulative(equip_logs: DataFrame) -> DataFrame:
    hourly = ignition_rows(equip_logs).groupBy("airport", "day", "dev_id", "hour").agg(
        F.sum("duration").alias("_s"))
    run = running_total(hourly, ["airport", "day", "dev_id"], "hour", "_s", "_cum")
    return run.select("airport", "day", "dev_id", "hour", round_even(F.col("_s") / 3600.0, 1).alias("hours"),
                      round_even(F.col("_cum") / 3600.0, 1).alias("cumulative_hours"))


def default_as_of(equip_logs: DataFrame):
    """The data's present moment: the latest server receive time."""
    return equip_logs.agg(F.max("s_log_date")).first()[0]


def ignition_state_hours(equip_logs: DataFrame, equipment: DataFrame, as_of) -> DataFrame:
    """On and off hours per motorised device and day.

    The latest state row of a device (ties: highest log id) that is not
    finished runs until ``as_of``; other rows without an end count nothing.
    Intervals are split into days and clipped to 00:00:00 - 23:59:59.

    Every row first counts up to its own end.  For a device's open latest row that part is taken off
    again and the one up to ``as_of`` added, so no row has to be joined to find out whether it is the latest.
    """
    devices = (equipment_master(equipment).where(F.col("equipment_category") == 1)
               .select("dev_id", F.col("operation_unit").alias("airport")))
    cols = ["log_id", "dev_id", "type", "f_log_date", "t_log_date", "activity_completed"]
    states = (equip_logs.select(*cols).withColumn("ntype", norm_type("type")).where(F.col("ntype").isin("ig_on", "ig_off"))
              .join(bounded_broadcast(devices), "dev_id", "inner"))
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    fields = ["f_log_date", "ntype", "t_log_date"]
    latest = (states.groupBy("airport", "dev_id")
              .agg(F.max(F.struct("f_log_date", "log_id", "ntype", "t_log_date", "activity_completed")).alias("l"))
              .where("l.activity_completed = 0"))
    change = lambda end, sign: F.struct(end.alias("end"), F.lit(sign).alias("sign"))
    opened = latest.select("airport", "dev_id", *[f"l.{c}" for c in fields[:2]], F.inline(F.array(
        change(F.col("l.t_log_date"), -1), change(as_of_ts, 1))))
    rows = (states.select("log_id", "airport", "dev_id", *fields).distinct().drop("log_id")
            .withColumnRenamed("t_log_date", "end").withColumn("sign", F.lit(1)).unionByName(opened))

    last_day = F.to_date(as_of_ts)
    rows = rows.where((F.col("end") > F.col("f_log_date")) & (F.to_date("f_log_date") <= last_day))
    days = F.sequence(F.to_date("f_log_date"), F.least(F.to_date("end"), last_day))
    rows = rows.withColumn("day", F.explode(days))
    begin = day_start("day")
    start = F.greatest(F.col("f_log_date"), begin)
    stop = F.least(F.col("end"), F.timestamp_add("SECOND", F.lit(DAY_LAST_SECOND), begin))
    rows = rows.withColumn("micros", F.timestamp_diff("MICROSECOND", start, stop)).where(F.col("micros") > 0)
    hours = lambda kind: F.coalesce(F.sum(F.when(F.col("ntype") == kind, F.col("sign") * F.col("micros"))), F.lit(0)) / 3.6e9
    return (rows.groupBy("airport", "day", "dev_id")
            .agg(hours("ig_on").alias("on_hours"), hours("ig_off").alias("off_hours"), F.sum("sign").alias("_rows"))
            .where("_rows > 0").drop("_rows"))


def ignition_state_summary(state: DataFrame, equipment: DataFrame, level: str = "type",
                           min_hours: float = 0.01) -> DataFrame:
    """On/off hours by ownership and category per equipment type (with a
    device count) or per device.  A figure of ``min_hours`` or less is NULL, and
    rows without a figure are left out."""
    master = equipment_master(equipment).select(
        "dev_id", "equipment", code_label("ownership_category", OWNERSHIP_LABELS).alias("ownership"),
        code_label("equipment_category", CATEGORY_LABELS).alias("category"))
    df = state.join(bounded_broadcast(master), "dev_id", "left")
    figures = {c: F.when(F.col(c) > min_hours, F.col(c)) for c in ("on_hours", "off_hours")}
    keep = F.col("on_hours").isNotNull() | F.col("off_hours").isNotNull()
    if level == "device":
        return df.withColumns(figures).where(keep).select("airport", "day", "dev_id", "equipment", "ownership", "category",
                                     "on_hours", "off_hours")
    return (df.groupBy("airport", "day", "equipment", "ownership", "category")
            .agg(F.count(F.lit(1)).alias("devices"), F.sum("on_hours").alias("on_hours"),
                 F.sum("off_hours").alias("off_hours")).withColumns(figures).where(keep))


def ignition_top(state: DataFrame, k: int = 5, measure: str = "mean") -> DataFrame:
    """Top ``k`` device types per airport and day by engine-on hours per
    device (``measure='mean'``) or in total (``measure='sum'``, reported in
    the same columns), with the matching engine-off hours."""
    agg = F.avg if measure == "mean" else F.sum
    per_type = (state.withColumn("device_type", device_type("dev_id"))
                .groupBy("airport", "day", "device_type")
                .agg(agg("on_hours").alias("mean_on_hours"), agg("off_hours").alias("mean_off_hours")))
    return top_k(per_type, ["airport", "day"], "mean_on_hours", k, tie="device_type").select(
        "airport", "day", F.col("rank").cast("int"), "device_type", "mean_on_hours", "mean_off_hours")


# ---------------------------------------------------------------- jobs

@scoped
def ignition_hours_job(spark: SparkSession, path: str) -> DataFrame:
    return ignition_hours(Tables(spark, path).equip_logs)


@scoped
def ignition_fleet_average_job(spark: SparkSession, path: str) -> DataFrame:
    return ignition_fleet_average(ignition_seconds(Tables(spark, path).equip_logs))


@scoped
def ignition_movement_ratio_job(spark: SparkSession, path: str) -> DataFrame:
    return ignition_movement_ratio(Tables(spark, path).equip_logs)


@scoped
def ignition_heatmap_job(spark: SparkSession, path: str) -> DataFrame:
    return ignition_heatmap(Tables(spark, path).equip_logs)


@scoped
def ignition_cumulative_job(spark: SparkSession, path: str) -> DataFrame:
    return ignition_cumulative(Tables(spark, path).equip_logs)


@scoped
def ignition_state_hours_job(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    t = Tables(spark, path)
    logs = t.equip_logs
    return ignition_state_hours(logs, t.equipment, as_of if as_of is not None else default_as_of(logs))


@scoped
def ignition_state_summary_job(spark: SparkSession, path: str, level: str = "type") -> DataFrame:
    t = Tables(spark, path)
    state = ignition_state_hours(t.equip_logs, t.equipment, default_as_of(t.equip_logs))
    return ignition_state_summary(state, t.equipment, level)


@scoped
def ignition_top_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return ignition_top(ignition_state_hours(t.equip_logs, t.equipment, default_as_of(t.equip_logs)))
