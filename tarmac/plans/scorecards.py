"""Figures of several reports side by side, for one device, airline or visit of a request.

Every fact table is filtered by the request before it is shuffled, each report's figures are
computed by themselves, and one grouping puts them next to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import minutes_between
from ..operators.filters import EVERYTHING, Scope, filter_scope
from ..operators.joins import align_metrics, bounded_broadcast
from ..sources.tables import Tables
from .bays import bay_actual_stays, bay_buffers
from .belts import belt_sla, taxi_times
from .equipment import device_metres, served_pairs, served_rows
from .ignition import ignition_seconds
from .otp import block_basis
from .pts import pts_templates, schedule_visits, service_rows, service_spans, service_status
from .turnaround import faster_than_expected
from .violations import overspeed_rows


def fleet_scorecard(equip_logs: DataFrame, flights: DataFrame, violations: DataFrame,
                    scope: Scope = EVERYTHING) -> DataFrame:
    """Each device's flights served, kilometres, engine hours and speeding events per airport and day.

    The scope's flight pattern limits the flights served and nothing else.  A figure without rows
    is NULL.
    """
    keys = ["airport", "day", "dev_id"]
    logs = scope.telemetry(equip_logs)
    served = served_pairs(logs, filter_scope(flights, flight_pattern=scope.flight))
    return align_metrics([
        served.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights")),
        device_metres(logs).select(*keys, (F.col("metres") / 1000.0).alias("km")),
        ignition_seconds(logs).select(*keys, (F.col("seconds") / 3600.0).alias("engine_hours")),
        overspeed_rows(scope.events(violations)).groupBy(*keys).agg(F.count(F.lit(1)).alias("overspeed_events")),
    ], keys)


def airline_scorecard(flights: DataFrame, scope: Scope = EVERYTHING) -> DataFrame:
    """Each airline's visits, punctuality, mean ground time and bag deliveries per airport and day."""
    keys = ["airport", "day", "airline"]
    visits = scope.visits(flights).where("on_block_time is not null")
    bags = belt_sla(visits.withColumn("visit", F.struct("airline")), keep=("visit",))
    met = lambda status: F.count_if(F.col("sla_flat") == status)
    counts = align_metrics([
        block_basis(visits).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("visits"), (F.avg("a15") * 100.0).alias("a15_pct"),
            (F.avg("d15") * 100.0).alias("d15_pct"),
            F.avg(minutes_between("on_block_time", "off_block_time")).alias("ground_min")),
        bags.groupBy("airport", "day", F.col("visit.airline").alias("airline")).agg(
            met("Met").alias("bags_met"), met("Not Met").alias("bags_not_met")),
    ], keys)
    return counts.na.fill(0, ["bags_met", "bags_not_met"])


def visit_scorecard(t: Tables, scope: Scope = EVERYTHING) -> DataFrame:
    """Each visit's ground time, stand buffer, bags, taxiing, services and devices in one row.

    Buffers and taxi times depend on other visits, so those reports cover the scope's whole airport and days
    before its visits are picked; a narrower request changes no value.
    """
    visits = scope.visits(t.flights).where("on_block_time is not null")
    chosen = bounded_broadcast(visits.select("log_id").distinct())
    pick = lambda report: Scope(airport=scope.airport, lo=scope.lo, hi=scope.hi).report(report).join(
        chosen, "log_id", "left_semi")
    logs = t.equip_logs.join(chosen.withColumnRenamed("log_id", "flight_pk"), "flight_pk", "left_semi")
    services = service_status(service_spans(schedule_visits(visits, t.aircraft, t.bays), service_rows(logs),
                                            pts_templates(t.pts_config)))
    base = faster_than_expected(visits, t.aircraft).select("log_id", "airport", "day", "airline", "actual_min", "faster")
    buffers = pick(bay_buffers(bay_actual_stays(t.flights, t.aircraft))).select("log_id", "day", "buffer_min")
    figures = align_metrics([
        buffers.join(base.select("log_id", "day"), ["log_id", "day"], "left_semi").drop("day"),
        belt_sla(visits).select("log_id", "first_bag_min", "last_bag_min", "sla_by_type"),
        pick(taxi_times(t.flights)).select("log_id", "taxi_in", "taxi_out"),
        services.groupBy(F.col("flight_pk").alias("log_id")).agg(
            F.count(F.lit(1)).alias("services"), F.count_if(F.col("start_status") == "WithinPTS").alias("services_within")),
        served_rows(logs, visits).groupBy(F.col("flight_pk").alias("log_id")).agg(F.count_distinct("dev_id").alias("devices")),
    ], ["log_id"])
    return (base.join(figures, "log_id", "left").na.fill(0, ["services", "services_within", "devices"])
            .select("log_id", "airport", "day", "airline", "actual_min", "faster", "buffer_min", "services",
                    "services_within", "first_bag_min", "last_bag_min", "sla_by_type", "taxi_in", "taxi_out", "devices"))


# ---------------------------------------------------------------- jobs

def fleet_scorecard_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    t = Tables(spark, path)
    return fleet_scorecard(t.equip_logs, t.flights, t.violations, scope)


def airline_scorecard_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return airline_scorecard(Tables(spark, path).flights, scope)


def visit_scorecard_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return visit_scorecard(Tables(spark, path), scope)
