"""The three records of a ground service next to each other: telemetry, turnaround log, operator log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import minutes_between, norm_type
from ..operators.joins import align_metrics
from ..sources.tables import Tables
from .telemetry import dedupe_logs


def service_record_reconciliation(equip_logs: DataFrame, turn_activity: DataFrame, turn_operations: DataFrame,
                                  flights: DataFrame) -> DataFrame:
    """How often each record has a visit's service and how far their start times differ.

    Rows without a visit or an operation are left out.  Each record is counted per visit and operation
    before the three come together, so they meet as one row per service.
    """
    telemetry = dedupe_logs(equip_logs.where(norm_type("type") == "service"), ("flight_pk", "operation_name", "f_log_date"))
    records = {"telemetry": (telemetry, "operation_name", "f_log_date"),
               "activity": (turn_activity, "operation_name", "activity_start_time"),
               "operator": (turn_operations, "operation_code", "actual_start_time")}
    keys = ["flight_pk", "operation"]
    found = align_metrics([
        rows.select("flight_pk", F.col(operation).alias("operation"), F.col(start).alias("start")).dropna(subset=keys)
        .groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.min("start").alias(f"{name}_start"))
        for name, (rows, operation, start) in records.items()], keys)
    starts = [f"{name}_start" for name in records]
    known = sum((F.col(c).isNotNull().cast("int") for c in starts), F.lit(0))
    visits = flights.select(F.col("log_id").alias("flight_pk")).dropna().distinct().withColumn("in_schedule", F.lit(True))
    return (found.join(visits, "flight_pk", "left")
            .na.fill(0, [f"{name}_rows" for name in records]).na.fill(False, ["in_schedule"])
            .withColumn("start_spread_min", F.when(known > 1, minutes_between(F.least(*starts), F.greatest(*starts))))
            .select(*keys, "in_schedule", *[f"{name}_rows" for name in records], *starts, "start_spread_min"))


# ---------------------------------------------------------------- jobs

def service_record_reconciliation_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return service_record_reconciliation(t.equip_logs, t.turn_activity, t.turn_operations, t.flights)
