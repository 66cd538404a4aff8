"""Service-schedule (PTS) compliance.

A PTS template gives, per ground service, when it should start and end,
as minute offsets from on-block (anchor ``A``) or departure (anchor ``D``).
Logged equipment intervals are collapsed into one span per visit and
service, matched to the template of the visit's profile, and judged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from ..functions.columns import (add_minutes, minutes_between, normalize_body_type,
                                 reporting_flight_type, route_class, round_even)
from ..operators.aggregates import status_share
from ..operators.filters import filter_date_range, scoped
from ..operators.joins import (active_handler_airlines, bounded_broadcast, join_aircraft,
                               join_bay_type)
from ..sources.tables import Tables
from .telemetry import dedupe_logs

# Operation codes each kind of vendor performs.
VENDOR_OPERATIONS = {
    "fuel": ("FLE", "CHO", "CHF"),
    "catering": ("CAA", "CAT", "CHO", "CHF"),
    "ramp": ("LAA", "LAP", "PCA", "PCDA", "PCD", "BFA", "BFP", "BFH", "BFU", "BBF", "BBL",
             "GPU", "ACU", "BFL", "FTD", "LTD", "WFG", "TCG", "PCG", "PCB", "PCBA", "PBT",
             "PushBack", "CHF", "CHO"),
}
# The default vendor covers every operation above plus these.
DEFAULT_EXTRA_OPERATIONS = ("PFC", "CCO", "PIL", "CLE", "LSP", "LSS", "ARS", "ACL")


def vendor_operations(vendor: str | None = None) -> tuple[str, ...]:
    if vendor in VENDOR_OPERATIONS:
        return VENDOR_OPERATIONS[vendor]
    allops = []
    for ops in (*VENDOR_OPERATIONS.values(), DEFAULT_EXTRA_OPERATIONS):
        allops.extend(o for o in ops if o not in allops)
    return tuple(allops)


# Services that are not part of the schedule check.
EXCLUDED_OPERATIONS = ("ETT", "PCA", "CAR", "PCG")
# Short services of these operations still count.
ALWAYS_COUNTED_OPERATIONS = ("CHO", "CHF")
# Aircraft group used when a handler has no template for the visit's group.
DEFAULT_AIRCRAFT_GROUP = "Boeing 777"
# Handler used when no active mapping names the visit's airline.
DEFAULT_HANDLER = 4

TEMPLATE_ENTRY = StructType([StructField("start", DoubleType()), StructField("refs", StringType()),
                             StructField("end", DoubleType()), StructField("refe", StringType())])
TEMPLATE_SCHEMA = MapType(StringType(), TEMPLATE_ENTRY)


def pts_templates(pts_config: DataFrame) -> DataFrame:
    """One row per operation of the winning (lowest log_id) template per profile key.

    An unparsable template yields no rows for its key.
    """
    winner = (pts_config.groupBy("profile_key")
              .agg(F.min_by(F.struct("log_id", "entity", "aircraft_group", "config"), "log_id").alias("w"))
              .select("profile_key", "w.*"))
    parsed = winner.withColumn("cfg", F.from_json("config", TEMPLATE_SCHEMA))
    return (parsed.select("profile_key", "log_id", "entity", "aircraft_group",
                          F.explode("cfg").alias("operation", "t"))
            .select("profile_key", "operation", "log_id", "entity", "aircraft_group",
                    F.col("t.start").alias("start_offset"), F.col("t.refs").alias("refs"),
                    F.col("t.end").alias("end_offset"), F.col("t.refe").alias("refe")))


def schedule_visits(flights: DataFrame, aircraft: DataFrame, bays: DataFrame) -> DataFrame:
    """Visits with an on-block time and the dimensions used by the PTS reports."""
    v = flights.where(F.col("on_block_time").isNotNull()).withColumn("airport", F.col("operation_unit"))
    v = join_aircraft(v, aircraft)
    v = join_bay_type(v, bays)
    body = normalize_body_type("ac_body_type")
    ftype = reporting_flight_type("airport", "flight_type")
    v = v.withColumns({
        "body_type": F.coalesce(body, F.lit("unknown")),
        "flight_type": F.coalesce(ftype, F.lit("all")),
        "destination_class": route_class("to_airport_iata_code"),
        "aircraft_group": F.substring_index("ac_aircraft_type", "-", 1),
    })
    key = F.lower(F.concat_ws("_", F.col("airport").cast("string"), F.lit("all"), F.col("body_type"),
                              F.col("flight_type"), F.col("bay_type"), F.lit("all")))
    return v.withColumn("profile_key", key).select(
        F.col("log_id").alias("flight_pk"), "airport", "airline", "flight_number_departure",
        "to_airport_iata_code", "bay", "bay_type", "flight_type", "body_type", "destination_class",
        "aircraft_group", "profile_key", "on_block_time", "etd", "off_block_time")


def service_rows(equip_logs: DataFrame) -> DataFrame:
    """Assigned, finished service logs that take part in the schedule check."""
    op = F.col("operation_name")
    cols = ("flight_pk", "operation_name", "f_log_date", "t_log_date", "assigned", "duration")
    return (dedupe_logs(equip_logs, cols)
            .where((F.col("assigned") == 1) & F.col("f_log_date").isNotNull()
                   & F.col("t_log_date").isNotNull() & F.col("flight_pk").isNotNull()
                   & ~op.isin(*EXCLUDED_OPERATIONS) & ~op.startswith("ac:")
                   & ((F.col("duration") > 30) | op.isin(*ALWAYS_COUNTED_OPERATIONS)))
            .select("log_id", "flight_pk", op.alias("operation"), "f_log_date", "t_log_date"))


def service_spans(visits: DataFrame, services: DataFrame, templates: DataFrame) -> DataFrame:
    """One span per visit and operation, with its template offsets.

    The earliest log (ties: lowest log id) gives the actual start and its own
    end; the span runs to the latest end of all the operation's logs.
    """
    tmpl = bounded_broadcast(templates.select("profile_key", "operation", "start_offset", "refs",
                                              "end_offset", "refe"))
    rows = (services.join(visits, "flight_pk", "inner")
            .join(tmpl, ["profile_key", "operation"], "left")
            .where(~((F.col("refs") == "A") & (F.col("start_offset") > 0)
                     & (F.col("f_log_date") < F.col("on_block_time"))).eqNullSafe(True)
                   & (F.col("etd").isNotNull() | F.col("off_block_time").isNotNull())))
    first = F.min_by(F.struct("f_log_date", "t_log_date"), F.struct("f_log_date", "log_id"))
    visit_cols = [c for c in visits.columns if c not in ("flight_pk",)]
    spans = rows.groupBy("flight_pk", "operation").agg(
        first.alias("_first"), F.max("t_log_date").alias("last_end"),
        *[F.any_value(c).alias(c) for c in visit_cols + ["start_offset", "refs", "end_offset", "refe"]])
    return (spans.withColumn("actual_start", F.col("_first.f_log_date"))
            .withColumn("own_end", F.col("_first.t_log_date")).drop("_first")
            .withColumn("span_min", minutes_between("actual_start", "last_end")))


def _within(expected, actual, polarity: str = "legacy"):
    """WithinPTS or Delayed.  ``legacy``: within when expected - actual <= 0,
    so a start later than expected counts as within and an earlier one as
    delayed; ``corrected``: within when actual <= expected.  NULL is
    delayed."""
    ok = (F.col(expected) <= F.col(actual)) if polarity == "legacy" else (F.col(actual) <= F.col(expected))
    return F.when(F.col(expected).isNotNull() & F.col(actual).isNotNull() & ok,
                  F.lit("WithinPTS")).otherwise(F.lit("Delayed"))


def service_status(spans: DataFrame, polarity: str = "legacy") -> DataFrame:
    """Expected start/end/duration from the template anchors, and the three statuses."""
    anchor = lambda side: (F.when(F.col(side) == "A", F.col("on_block_time"))
                           .when(F.col(side) == "D", F.coalesce("etd", "off_block_time")))
    df = spans.withColumns({
        "expected_start": add_minutes(anchor("refs"), "start_offset"),
        "expected_end": add_minutes(anchor("refe"), "end_offset"),
    })
    pair = F.concat(F.col("refs"), F.lit("-"), F.col("refe"))
    df = df.withColumn("expected_duration_min",
                       F.when(pair.isin("A-A", "A-D", "D-D"),
                              minutes_between("expected_start", "expected_end")))
    return df.withColumns({
        "start_status": _within("expected_start", "actual_start", polarity),
        "end_status": _within("expected_end", "own_end", polarity),
        "duration_status": _within("expected_duration_min", "span_min", polarity),
    })


def build_status(t: Tables, lo=None, hi=None) -> DataFrame:
    """The judged services of all visits, with their visit dimensions; with
    ``lo``/``hi`` of visits that came on block on those days (inclusive)."""
    flights, logs = filter_date_range(t.flights, ["on_block_time"], lo, hi), t.equip_logs
    if lo is not None or hi is not None:  # telemetry of other visits is dropped before any shuffle
        chosen = flights.select(F.col("log_id").alias("flight_pk")).distinct()
        logs = logs.join(bounded_broadcast(chosen), "flight_pk", "left_semi")
    spans = service_spans(schedule_visits(flights, t.aircraft, t.bays), service_rows(logs), pts_templates(t.pts_config))
    return service_status(spans)


SPAN_COLUMNS = ["flight_pk", "airport", "operation", "profile_key", "start_offset", "refs",
                "end_offset", "refe", "actual_start", "own_end", "last_end", "span_min"]
STATUS_COLUMNS = ["flight_pk", "airport", "operation", "actual_start", "own_end", "span_min",
                  "expected_start", "expected_end", "expected_duration_min", "start_status",
                  "end_status", "duration_status"]
DIMS = ["bay_type", "flight_type", "body_type", "destination_class", "operation", "bay"]


def _measures(status: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot the three statuses into (measure, status) rows."""
    return status.select(*keys, F.explode(F.array(
        F.struct(F.lit("start").alias("measure"), F.col("start_status").alias("status")),
        F.struct(F.lit("end").alias("measure"), F.col("end_status").alias("status")),
        F.struct(F.lit("duration").alias("measure"), F.col("duration_status").alias("status")),
    )).alias("m")).select(*keys, "m.measure", "m.status")


def pts_overall_share(status: DataFrame) -> DataFrame:
    df = status.withColumn("day", F.to_date("on_block_time"))
    return status_share(_measures(df, ["airport", "day"]), ["airport", "day", "measure"], "status")


def pts_operation_share(status: DataFrame) -> DataFrame:
    df = status.withColumn("day", F.to_date("on_block_time"))
    keys = ["airport", "day", *DIMS]
    return status_share(_measures(df, keys), [*keys, "measure"], "status")


TIMING_VALUES = ["actual_duration", "expected_duration", "actual_offset", "expected_offset",
                 "actual_lead", "expected_lead"]


def _timing_values(status: DataFrame) -> DataFrame:
    r = lambda e: round_even(e, 0)
    return status.withColumns({
        "day": F.to_date("on_block_time"),
        "actual_duration": r(F.col("span_min")),
        "expected_duration": r(F.col("expected_duration_min")),
        "actual_offset": r(minutes_between("on_block_time", "actual_start")),
        "expected_offset": r(minutes_between("on_block_time", "expected_start")),
        "actual_lead": r(minutes_between("own_end", "off_block_time")),
        "expected_lead": r(minutes_between("expected_end", "off_block_time")),
    })


def pts_airline_timing(status: DataFrame) -> DataFrame:
    keys = ["airport", "day", "airline", *DIMS[:4], "operation", "bay", "start_status"]
    return _timing_values(status).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("services"), *[F.avg(v).alias(v) for v in TIMING_VALUES])


def pts_flight_timing(status: DataFrame, operations=None) -> DataFrame:
    ops = tuple(operations) if operations is not None else vendor_operations()
    keys = ["airport", "day", "airline", "flight_number_departure", "to_airport_iata_code",
            "operation", "start_status"]
    return (_timing_values(status.where(F.col("operation").isin(*ops)))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("services"),
                                *[F.avg(v).alias(v) for v in TIMING_VALUES]))


def _overnight(status: DataFrame) -> DataFrame:
    return (status.where(F.to_date("off_block_time") == F.date_add(F.to_date("on_block_time"), 1))
            .withColumn("day", F.to_date("off_block_time")))


def pts_overnight_score(status: DataFrame) -> DataFrame:
    return (_overnight(status).groupBy("flight_pk").agg(
        F.any_value("airport").alias("airport"), F.any_value("day").alias("day"),
        F.any_value("airline").alias("airline"),
        F.any_value("flight_number_departure").alias("flight_number_departure"),
        F.count(F.lit(1)).alias("services"),
        F.count_if(F.col("start_status") == "WithinPTS").alias("within"))
        .withColumn("pct", F.lit(100.0) * F.col("within") / F.col("services")))


def pts_overnight_timeline(status: DataFrame) -> DataFrame:
    w = Window.partitionBy("flight_pk")
    return (_overnight(status).select(
        "flight_pk", "airport", "day", "flight_number_departure", "operation",
        F.col("actual_start"), F.col("expected_start"), "start_status",
        F.max("actual_start").over(w).alias("latest_actual_start"),
        F.max("expected_start").over(w).alias("latest_expected_start")))


def pts_rule_lookup(spans: DataFrame, templates: DataFrame, handlers: DataFrame) -> DataFrame:
    """Offsets from the flat rule for (handler, aircraft group, operation)."""
    handler_of = (active_handler_airlines(handlers)
                  .groupBy(F.col("airline_name").alias("airline"), F.col("airport_id").alias("airport"))
                  .agg(F.min("entity_id").alias("handler")))
    spans = spans.drop("start_offset", "refs", "end_offset", "refe")
    df = (spans.join(bounded_broadcast(handler_of), ["airline", "airport"], "left")
          .withColumn("handler", F.coalesce("handler", F.lit(DEFAULT_HANDLER))))
    groups = bounded_broadcast(templates.select(F.col("entity").alias("handler"),
                                                F.col("aircraft_group").alias("_grp")).distinct())
    df = (df.join(groups, (df["handler"] == groups["handler"]) & (df["aircraft_group"] == groups["_grp"]), "left")
          .drop(groups["handler"])
          .withColumn("aircraft_group", F.when(F.col("_grp").isNull(), F.lit(DEFAULT_AIRCRAFT_GROUP))
                      .otherwise(F.col("aircraft_group"))).drop("_grp"))
    rules = bounded_broadcast(
        templates.groupBy(F.col("entity").alias("handler"), "aircraft_group", "operation")
        .agg(F.min_by(F.struct("start_offset", "refs", "end_offset", "refe"), "log_id").alias("r"))
        .select("handler", "aircraft_group", "operation", "r.*"))
    return (df.join(rules, ["handler", "aircraft_group", "operation"], "left")
            .select("flight_pk", "operation", F.col("handler").cast("int"), "aircraft_group",
                    "start_offset", "refs", "end_offset", "refe"))


# ---------------------------------------------------------------- jobs

def pts_templates_job(spark: SparkSession, path: str) -> DataFrame:
    return pts_templates(Tables(spark, path).pts_config)


def pts_service_spans_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    visits = schedule_visits(t.flights, t.aircraft, t.bays)
    spans = service_spans(visits, service_rows(t.equip_logs), pts_templates(t.pts_config))
    return spans.select(*SPAN_COLUMNS)


@scoped
def pts_service_status_job(spark: SparkSession, path: str) -> DataFrame:
    return build_status(Tables(spark, path)).select(*STATUS_COLUMNS)


def pts_rule_lookup_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    visits = schedule_visits(t.flights, t.aircraft, t.bays)
    spans = service_spans(visits, service_rows(t.equip_logs), pts_templates(t.pts_config))
    return pts_rule_lookup(spans, pts_templates(t.pts_config), t.airline_handlers)


@scoped
def pts_operation_share_job(spark: SparkSession, path: str) -> DataFrame:
    return pts_operation_share(build_status(Tables(spark, path)))


@scoped
def pts_airline_timing_job(spark: SparkSession, path: str) -> DataFrame:
    return pts_airline_timing(build_status(Tables(spark, path)))


@scoped
def pts_flight_timing_job(spark: SparkSession, path: str, vendor: str | None = "fuel") -> DataFrame:
    return pts_flight_timing(build_status(Tables(spark, path)), vendor_operations(vendor))


@scoped
def pts_overnight_score_job(spark: SparkSession, path: str) -> DataFrame:
    return pts_overnight_score(build_status(Tables(spark, path)))


@scoped
def pts_overnight_timeline_job(spark: SparkSession, path: str) -> DataFrame:
    return pts_overnight_timeline(build_status(Tables(spark, path)))
