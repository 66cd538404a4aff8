"""Checks of the operational tables before reports are rebuilt from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import work_path
from ..sources.tables import Tables

# Times whose second must not lie before the first.
SPANS = {
    "flights": ("on_block_time", "off_block_time"), "equip_logs": ("f_log_date", "t_log_date"),
    "turn_activity": ("activity_start_time", "activity_end_time"),
    "turn_operations": ("actual_start_time", "actual_end_time"), "violations": ("start_time", "end_time"),
}
KEYS = {"flights": "log_id", "equip_logs": "log_id", "turn_activity": "log_id", "turn_operations": "logid",
        "violations": "violation_id", "shift_assignments": "assignment_id", "equipment_audit": "audit_id"}
VISITED = ("equip_logs", "turn_activity", "turn_operations", "shift_assignments")
DEVICES = {"equip_logs": "dev_id", "turn_activity": "dev_id", "turn_operations": "devid", "shift_assignments": "dev_id",
           "violations": "dev_id", "equipment_audit": "dev_id"}
COPIES = {"equip_logs": "log_id", "equipment": "dev_id"}
LATE_HOURS = 24


def row_checks(t: Tables, name: str) -> DataFrame:
    """Every row of a table under each rule for single rows: (rule, table_name, row_key, broken).

    ``broken`` is NULL where a column that the rule needs is.
    """
    rows, rules = getattr(t, name), {}
    if name in VISITED:
        visits = t.flights.select(F.col("log_id").alias("flight_pk")).dropna().distinct().withColumn("visit", F.lit(True))
        rows = rows.join(visits, "flight_pk", "left")
        rules["no_visit"] = F.when(F.col("flight_pk").isNotNull(), F.col("visit").isNull())
    if name in DEVICES:
        device = F.col(DEVICES[name])
        known = t.equipment.select(F.col("dev_id").alias("known_device")).dropna().distinct()
        rows = rows.join(bounded_broadcast(known), device == F.col("known_device"), "left")
        rules["no_device"] = F.when(device != "BLOCK", F.col("known_device").isNull())
    if name in SPANS:
        begin, end = SPANS[name]
        rules["reversed"] = F.col(end) < F.col(begin)
    if name == "equip_logs":
        rules["late"] = F.col("s_log_date") > F.timestamp_add("HOUR", F.lit(LATE_HOURS), F.col("f_log_date"))
    check = lambda rule, broken: F.struct(F.lit(rule).alias("rule"), broken.alias("broken"))
    checks = F.explode(F.array(*[check(rule, broken) for rule, broken in rules.items()]))
    return (rows.select(F.col(KEYS[name]).cast("string").alias("row_key"), checks.alias("c"))
            .select("c.rule", F.lit(name).alias("table_name"), "row_key", "c.broken"))


def key_counts(t: Tables, name: str) -> DataFrame:
    """How many rows each key of a table has."""
    key = F.col(COPIES[name]).cast("string").alias("row_key")
    return getattr(t, name).select(key).dropna().groupBy("row_key").agg(F.count(F.lit(1)).alias("rows"))


def offending_rows(t: Tables) -> DataFrame:
    """Table, key and broken rule of each offending row: (rule, table_name, row_key, rows).

    ``rows`` is above 1 only for keys with several copies too many.
    """
    single = [row_checks(t, name).where("broken").select("rule", "table_name", "row_key", F.lit(1).cast("long").alias("rows"))
              for name in KEYS]
    copies = [key_counts(t, name).where("rows > 1").select(
        F.lit("copy").alias("rule"), F.lit(name).alias("table_name"), "row_key", F.col("rows") - 1) for name in COPIES]
    return reduce(DataFrame.union, single + copies)


def operations_input_audit(t: Tables) -> DataFrame:
    """How many rows of each table each rule could check, and how many break it."""
    single = [row_checks(t, name).groupBy("rule", "table_name").agg(
        F.count("broken").alias("checked"), F.count_if("broken").alias("broken")) for name in KEYS]
    copies = [key_counts(t, name).select(F.lit("copy").alias("rule"), F.lit(name).alias("table_name"),
                                         F.col("rows").alias("checked"), (F.col("rows") - 1).alias("broken")) for name in COPIES]
    # An empty table has no row to name its rules; these rows do.
    named = [(rule, name) for rule, names in (("no_visit", VISITED), ("no_device", DEVICES), ("reversed", SPANS),
                                              ("late", ["equip_logs"]), ("copy", COPIES)) for name in names]
    empty = t.spark.createDataFrame([(rule, name, 0, 0) for rule, name in named],
                                    "rule string, table_name string, checked long, broken long")
    return reduce(DataFrame.union, [*single, *copies, empty]).groupBy("rule", "table_name").agg(
        F.sum("checked").alias("checked"), F.sum("broken").alias("broken"))


# ---------------------------------------------------------------- jobs

def operations_input_audit_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Count what breaks the rules, and set the offending rows' keys aside under ``out``."""
    t = Tables(spark, path)
    offending_rows(t).write.mode("overwrite").partitionBy("table_name", "rule").parquet(
        out or work_path(spark, "input-audit", unique=True))
    return operations_input_audit(t)
