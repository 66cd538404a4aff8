"""Equipment rule violations: speeding devices and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import CATEGORY_LABELS, OWNERSHIP_LABELS, code_label, device_type, norm_type
from ..operators.aggregates import top_k
from ..operators.filters import EVERYTHING, Scope
from ..operators.intervals import points_within
from ..operators.joins import bounded_broadcast, equipment_master
from ..sources.tables import Tables


def overspeed_rows(violations: DataFrame) -> DataFrame:
    return (violations.where(norm_type("type") == "overspeed")
            .withColumns({"day": F.to_date("start_time"), "hour": F.hour("start_time")}))


def overspeed_devices(violations: DataFrame) -> DataFrame:
    """Distinct speeding devices per type and in total (``All``), in one pass."""
    rows = overspeed_rows(violations).withColumn(
        "device_type", F.explode(F.array(device_type("dev_id"), F.lit("All"))))
    return rows.groupBy("airport", "day", "device_type").agg(F.count_distinct("dev_id").alias("devices"))


def overspeed_by_hour(violations: DataFrame) -> DataFrame:
    return (overspeed_rows(violations).groupBy("airport", "day", "hour")
            .agg(F.count_distinct("dev_id").alias("devices"), F.count(F.lit(1)).alias("events")))


def device_labels(equipment: DataFrame) -> DataFrame:
    """Device type name with decoded ownership and category labels."""
    return equipment_master(equipment).select(
        "dev_id", "equipment",
        code_label("ownership_category", OWNERSHIP_LABELS).alias("ownership"),
        code_label("equipment_category", CATEGORY_LABELS).alias("category"))


def label_events(counts: DataFrame, equipment: DataFrame) -> DataFrame:
    """Attach master labels to per-device event counts (aggregated first)."""
    return (counts.join(bounded_broadcast(device_labels(equipment)), "dev_id", "left")
            .select("airport", "day", "dev_id", "equipment", "ownership", "category", "events"))


def overspeed_events(violations: DataFrame, equipment: DataFrame, level: str = "device") -> DataFrame:
    """Daily speeding events per device with master labels; ``level='type'``
    sums them per equipment type, ownership and category instead."""
    counts = overspeed_rows(violations).groupBy("airport", "day", "dev_id").agg(
        F.count(F.lit(1)).alias("events"))
    labelled = label_events(counts, equipment)
    if level == "type":
        return labelled.groupBy("airport", "day", "equipment", "ownership", "category").agg(
            F.sum("events").alias("events"))
    return labelled


def overspeed_top(events: DataFrame, k: int = 5) -> DataFrame:
    per_type = events.groupBy("airport", "day", "equipment").agg(F.sum("events").alias("events"))
    return top_k(per_type, ["airport", "day"], "events", k, tie="equipment").select(
        "airport", "day", F.col("rank").cast("int"), "equipment", "events")


def known_text(c: str):
    """A text, or NULL where it is empty or only says that there is none."""
    return F.when(~F.lower(F.col(c)).isin("", "none", "nan"), F.col(c))


def overspeed_context(violations: DataFrame, equip_logs: DataFrame) -> DataFrame:
    """What each speeding device was doing: the last service or movement begun that was not over yet.

    It fills in the flight and the operation that an event lacks.  Copies of a telemetry row don't change
    which one is the last, so they stay.
    """
    events = overspeed_rows(violations)
    activities = (equip_logs.where(norm_type("type").isin("service", "movement"))
                  .select("dev_id", "f_log_date", "t_log_date", F.struct(
                      "f_log_date", "log_id", norm_type("type").alias("type"), "flight_pk", "flight_no",
                      "operation_name").alias("activity")))
    event = ["violation_id", "dev_id", "start_time"]
    found = (points_within(events.select(*event).distinct(), activities, ["dev_id"], "start_time", "f_log_date", "t_log_date")
             .groupBy(*event).agg(F.max("activity").alias("activity")))
    return events.join(found, event, "left").select(
        "violation_id", "dev_id", "airport", "start_time",
        (F.col("actual_speed") - F.col("speed_limit")).alias("over_kmh"),
        F.col("activity.log_id").alias("activity_log_id"), F.col("activity.type").alias("activity_type"),
        "activity.flight_pk", F.coalesce(known_text("flight_no"), "activity.flight_no").alias("flight_no"),
        F.coalesce(known_text("operation_name"), "activity.operation_name").alias("operation_name"))


# ---------------------------------------------------------------- jobs

def overspeed_context_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return overspeed_context(t.violations, t.equip_logs)


def overspeed_devices_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return overspeed_devices(scope.events(Tables(spark, path).violations))


def overspeed_by_hour_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return overspeed_by_hour(scope.events(Tables(spark, path).violations))


def overspeed_events_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    t = Tables(spark, path)
    return overspeed_events(scope.events(t.violations), t.equipment)


def overspeed_top_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    t = Tables(spark, path)
    return overspeed_top(overspeed_events(scope.events(t.violations), t.equipment))
