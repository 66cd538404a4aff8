"""Time that ground devices spent out of service, by the maintenance audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import norm_type
from ..operators.filters import scoped
from ..operators.intervals import HOUR_MICROS, cut_by_day, micros
from ..operators.joins import bounded_broadcast
from ..sources.tables import Tables
from .telemetry import dedupe_logs


def outage_spells(audit: DataFrame, as_of) -> DataFrame:
    """Each device's outages before ``as_of``: (dev_id, start, end, reason).

    An outage runs from an action that takes the device out of service to the next one that puts it back,
    else to ``as_of``.  Actions that take out a device that is out already begin nothing new.
    """
    now = F.lit(str(as_of)).cast("timestamp_ntz")
    order = Window.partitionBy("dev_id").orderBy("created", "audit_id")
    reason = F.when(~F.lower(F.trim("unserviceable_for")).isin("", "none", "nan"), F.col("unserviceable_for"))
    actions = (audit.where((F.col("category") == "service") & F.col("status").isin(0, 1) & (F.col("created") < now))
               .withColumns({"before": F.lag("status", 1, 1).over(order),
                             "end": F.min(F.when(F.col("status") == 1, F.col("created"))).over(
                                 order.rowsBetween(1, Window.unboundedFollowing))}))
    return actions.where("status = 0 and before = 1").select(
        "dev_id", F.col("created").alias("start"), F.coalesce("end", now).alias("end"), reason.alias("reason"))


def equipment_outages(audit: DataFrame, equip_logs: DataFrame, as_of) -> DataFrame:
    """Hours out of service per device and day, why, and the services logged meanwhile.

    Telemetry of devices without an outage is dropped before it is shuffled.
    """
    pieces = cut_by_day(outage_spells(audit, as_of), "start", "end")
    daily = pieces.groupBy("day", "dev_id").agg(
        (F.sum(micros("end") - micros("start")) / float(HOUR_MICROS)).alias("out_hours"),
        F.count(F.lit(1)).alias("outages"), F.max_by("reason", "start").alias("reason"))
    services = equip_logs.where(norm_type("type") == "service").join(
        bounded_broadcast(pieces.select("dev_id").distinct()), "dev_id", "left_semi")
    services = dedupe_logs(services, ("dev_id", "f_log_date")).withColumn("day", F.to_date("f_log_date"))
    during = (services.join(bounded_broadcast(pieces.select("day", "dev_id", "start", "end")), ["day", "dev_id"])
              .where((F.col("start") <= F.col("f_log_date")) & (F.col("f_log_date") < F.col("end")))
              .groupBy("day", "dev_id").agg(F.count(F.lit(1)).alias("services")))
    return daily.join(during, ["day", "dev_id"], "left").na.fill(0, ["services"])


# ---------------------------------------------------------------- jobs

@scoped
def equipment_outages_job(spark: SparkSession, path: str, as_of) -> DataFrame:
    t = Tables(spark, path)
    return equipment_outages(t.equipment_audit, t.equip_logs, as_of)
