"""Operational extracts: handler flights, performed services, violations and
the equipment list, exported as JSON records.

Each extract selects a period (a year, optionally a month and a day) with a
half-open timestamp range that reaches the Parquet scan, joins the small
handler or device master, and writes one JSON object per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (CATEGORY_LABELS, OWNERSHIP_LABELS, SERVICEABILITY_LABELS,
                                 carrier, clean_text_columns, code_label, title_case_first)
from ..operators.filters import EVERYTHING, Scope, filter_date_range, filter_scope
from ..operators.joins import active_handler_airlines, bounded_broadcast, equipment_master
from ..session import work_path
from ..sources.sinks import export_json, period_filter, read_json_records
from ..sources.tables import Tables

FLIGHT_EXTRACT_COLUMNS = [
    "log_id", "airline_id", "airline", "flight_number_arrival", "flight_number_departure",
    "flight_type", "from_airport_iata_code", "to_airport_iata_code", "sta", "std",
    "on_block_time", "off_block_time", "passenger_count_arrival", "passenger_count_departure",
    "delay_code", "bay"]

OPERATION_EXTRACT_COLUMNS = [
    "logid", "flight_pk", "airport", "airline_code", "arrival_flight", "departure_flight",
    "devid", "operation_code", "operation_name", "operation_status", "operator_id",
    "operator_name", "schedule_start_time", "schedule_end_time", "actual_start_time",
    "actual_end_time", "delay_duration"]

VIOLATION_EXTRACT_COLUMNS = [
    "violation_id", "dev_id", "equipment", "violation_type", "airport", "start_time",
    "end_time", "start_location", "end_location", "speed_limit", "actual_speed",
    "operator_name", "supervisor", "flight_no", "operation_name"]

EQUIPMENT_EXTRACT_COLUMNS = [
    "dev_id", "short_dev_name", "equipment", "asset_tag_no", "operation_unit", "entity",
    "category", "ownership", "serviceability", "comments", "unserviceable_for",
    "last_maintenance_done", "next_maintenance_due"]

# Text that the violation report shows as an empty cell (compared lower-cased).
BLANKED_TEXT = ("nan", "none", "")


def flights_operated(flights: DataFrame, handlers: DataFrame, entity: int | None,
                     year: int, month: int | None = None, day: int | None = None) -> DataFrame:
    """A handler's flights in a period, one row per (flight, matched airline).

    A flight matches an active mapping of the handler at its airport either
    by airline name or by the carrier code of its flight number.  Both
    kinds of key are put in one column on each side, so the OR-match is a
    single equi-join; a flight matched both ways by one airline keeps one
    row.
    """
    f = clean_text_columns(flights.where(period_filter("sta", year, month, day)))
    code = carrier(F.coalesce("flight_number_arrival", "flight_number_departure"))
    f_keys = f.withColumn("_k", F.explode(F.array_distinct(F.array_compact(F.array(
        F.concat(F.lit("N:"), F.col("airline")), F.concat(F.lit("C:"), code))))))
    h = active_handler_airlines(handlers, entity)
    h_keys = h.select(F.col("airport_id").alias("_airport"), "airline_id",
                      F.explode(F.array(F.concat(F.lit("N:"), F.col("airline_name")),
                                        F.concat(F.lit("C:"), F.col("flight_code")))).alias("_k"))
    h_keys = bounded_broadcast(h_keys.distinct())
    joined = f_keys.join(h_keys, (f_keys["_k"] == h_keys["_k"])
                         & (f_keys["operation_unit"] == h_keys["_airport"]), "inner")
    return joined.select(*FLIGHT_EXTRACT_COLUMNS).dropDuplicates(["log_id", "airline_id"])


def operations_performed(turn_operations: DataFrame, handlers: DataFrame, entity: int | None,
                         year: int, month: int | None = None, day: int | None = None) -> DataFrame:
    """Services performed for the handler's airlines in a period."""
    ops = clean_text_columns(turn_operations.where(period_filter("schedule_start_time", year, month, day)))
    codes = bounded_broadcast(
        active_handler_airlines(handlers, entity)
        .select(F.col("airport_id").alias("airport"), F.col("flight_code").alias("airline_code"))
        .distinct())
    return (ops.join(codes, ["airport", "airline_code"], "left_semi")
            .withColumn("operation_status", title_case_first("operation_status"))
            .select(*OPERATION_EXTRACT_COLUMNS))


def _blank(c: str):
    v = F.col(c)
    return F.when(v.isNull() | F.lower(F.trim(v)).isin(*BLANKED_TEXT), F.lit("")).otherwise(v)


def violation_report(violations: DataFrame, equipment: DataFrame,
                     year: int, month: int | None = None, day: int | None = None) -> DataFrame:
    """Violation detail in a period with the device's equipment type."""
    v = violations.where(period_filter("start_time", year, month, day))
    names = bounded_broadcast(equipment_master(equipment).select("dev_id", "equipment"))
    return (v.join(names, "dev_id", "left")
            .withColumns({"violation_type": title_case_first("type"),
                          "airport": F.col("airport"),
                          "operator_name": _blank("operator_name"),
                          "flight_no": _blank("flight_no"),
                          "operation_name": _blank("operation_name")})
            .select(*VIOLATION_EXTRACT_COLUMNS))


def equipment_status_report(equipment: DataFrame) -> DataFrame:
    """Active devices (not MOBILE or OTHER ids) with decoded labels."""
    e = equipment_master(equipment).where(
        (F.col("status") == 1) & ~F.col("dev_id").contains("MOBILE") & ~F.col("dev_id").contains("OTHER"))
    e = clean_text_columns(e, ["comments", "unserviceable_for"])
    return (e.withColumns({
        "category": code_label("equipment_category", CATEGORY_LABELS),
        "ownership": code_label("ownership_category", OWNERSHIP_LABELS),
        "serviceability": code_label("serviceable", SERVICEABILITY_LABELS)})
        .select(*EQUIPMENT_EXTRACT_COLUMNS))


def _export(df: DataFrame, out: str | None, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as JSON records and return the rows read back from them."""
    folder = out or work_path(spark, "extracts", name, unique=True)
    export_json(df, folder)
    return read_json_records(spark, folder, df.schema)


# ---------------------------------------------------------------- jobs

def flights_operated_extract_job(
        spark: SparkSession, path: str, year: int, month: int | None = None, day: int | None = None,
        entity: int | None = None, out: str | None = None) -> DataFrame:
    """Export a handler's (every handler's when ``entity`` is None) flights of a period."""
    t = Tables(spark, path)
    return _export(flights_operated(t.flights, t.airline_handlers, entity, year, month, day),
                   out, spark, "flights_operated")


def operations_performed_extract_job(
        spark: SparkSession, path: str, year: int, month: int | None = None, day: int | None = None,
        entity: int | None = None, out: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return _export(operations_performed(t.turn_operations, t.airline_handlers, entity,
                                        year, month, day), out, spark, "operations_performed")


def violation_report_extract_job(spark: SparkSession, path: str, year: int,
                                 month: int | None = None, day: int | None = None,
                                 out: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return _export(violation_report(t.violations, t.equipment, year, month, day),
                   out, spark, "violations")


def equipment_status_extract_job(spark: SparkSession, path: str,
                                 out: str | None = None) -> DataFrame:
    return _export(equipment_status_report(Tables(spark, path).equipment), out, spark,
                   "equipment_status")


# ------------------------------------------------------ rosters and audits

SHIFT_COLUMNS = [
    "member_id", "shift_team_id", "airport", "entity", "day", "shift_title", "shift_start_time", "shift_end_time",
    "actual_start_time", "employee_id", "member_name", "position", "assignment_id", "flight_pk", "airline",
    "flight_number_arrival", "flight_number_departure", "from_airport_iata_code", "to_airport_iata_code", "bay",
    "sta", "std", "on_block_time", "off_block_time", "allocation_id", "allocation_mode", "dev_id", "equipment", "ownership",
    "category", "logid", "activity_name", "scheduled_start", "scheduled_end", "service_start", "service_end"]
# Over how many tasks the members of one team are dealt.
TEAM_PARTS = 16


def shift_allocation(members: DataFrame, assignments: DataFrame, flights: DataFrame,
                     services: DataFrame) -> DataFrame:
    """Each shift member with the team's flights, the devices allocated to the member and their services.

    A device allocated for one flight goes with that flight, a ``common`` one with every flight of the shift, also if it
    names a flight; each kind has a join of its own, so no device is listed twice for a flight.  Members without
    flights, flights without devices and devices without services stay, with NULLs; a team without flights still lists
    its members' common devices.  Scheduled times come from the service, else from the allocation.  A
    team's flights are copied to ``TEAM_PARTS`` parts of its members, so a very large team
    is no single task.
    """
    part = F.pmod(F.xxhash64("member_id"), F.lit(TEAM_PARTS))
    team_flights = (assignments.where("kind = 'flight'").select("shift_team_id", "assignment_id", "flight_pk")
                    .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TEAM_PARTS - 1)))))
    visits = clean_text_columns(flights).select(
        F.col("log_id").alias("flight_pk"), "airline", "flight_number_arrival", "flight_number_departure",
        "from_airport_iata_code", "to_airport_iata_code", "bay", "sta", "std", "on_block_time", "off_block_time")
    shifts = (members.withColumns({"day": F.to_date("shift_start_time"), "part": part})
              .join(team_flights, ["shift_team_id", "part"], "left").join(visits, "flight_pk", "left"))

    devices = assignments.where("kind = 'equipment'").select(
        "member_id", "team_flight_id", F.struct(
            F.col("assignment_id").alias("allocation_id"), "allocation_mode", "dev_id", "equipment",
            code_label("ownership_category", OWNERSHIP_LABELS).alias("ownership"),
            code_label("equipment_category", CATEGORY_LABELS).alias("category"),
            "equipment_sta", "equipment_std").alias("device"))
    common = F.col("device.allocation_mode").eqNullSafe("common")
    # One member's common devices are few, so they wait in a list; null stands for none of them.
    shared = devices.where(common).groupBy("member_id").agg(F.collect_list("device").alias("shared"))
    own = (devices.where(~common).groupBy("member_id", F.col("team_flight_id").alias("assignment_id"))
           .agg(F.collect_list("device").alias("own")))
    none = F.array().cast(shared.schema["shared"].dataType)
    allocated = (shifts.join(shared, "member_id", "left").join(own, ["member_id", "assignment_id"], "left")
                 .withColumn("device", F.explode_outer(F.concat(F.coalesce("own", none), F.coalesce("shared", none))))
                 .select("*", "device.*"))
    done = services.select("flight_pk", F.col("devid").alias("dev_id"), "logid", "activity_name", "schedule_start_time",
                           "schedule_end_time", F.col("actual_start_time").alias("service_start"),
                           F.col("actual_end_time").alias("service_end"))
    return (allocated.join(done, ["flight_pk", "dev_id"], "left")
            .withColumns({"scheduled_start": F.coalesce("schedule_start_time", "equipment_sta"),
                          "scheduled_end": F.coalesce("schedule_end_time", "equipment_std")}).select(*SHIFT_COLUMNS))


SERVICE_COLUMNS = [
    "audit_id", "dev_id", "airport", "short_dev_name", "iata_code", "equipment", "category", "ownership", "asset_tag_no",
    "specification", "created", "action", "reason", "comments", "last_maintenance_done", "next_maintenance_due",
    "date_of_completion", "user_id", "user_name", "role_name"]


def equipment_service_history(audit: DataFrame, equipment: DataFrame) -> DataFrame:
    """Service actions of the maintenance audit with the device's master data.

    ``action`` tells whether the device was taken out of service or put back.  Devices that the master
    lacks stay, with NULLs; repeated master rows count once.
    """
    master = bounded_broadcast(equipment_master(equipment).select(
        "dev_id", "short_dev_name", "iata_code", "equipment", "asset_tag_no", "last_maintenance_done",
        "next_maintenance_due", "date_of_completion", code_label("equipment_category", CATEGORY_LABELS).alias("category"),
        code_label("ownership_category", OWNERSHIP_LABELS).alias("ownership")))
    actions = clean_text_columns(audit.where("category = 'service'").drop("category"))
    return (actions.join(master, "dev_id", "left")
            .withColumns({"action": code_label("status", SERVICEABILITY_LABELS), "reason": F.col("unserviceable_for")})
            .select(*SERVICE_COLUMNS))


STAFF_COLUMNS = [
    "record_id", "record", "employee_id", "name", "entity", "airport", "created", "department_code", "role", "is_deleted",
    "certification_level", "attended", "valid_till", "is_active"]


def staff_certifications(records: DataFrame, entity: int | None = None, airport: int | None = None,
                         lo=None, hi=None) -> DataFrame:
    """Staff and certification records of one entity and airport, created on the days from ``lo`` to ``hi``.

    A certification shows the department and role of its employee's latest staff record,
    wherever and whenever that was created.  Unset arguments don't filter.
    """
    records = clean_text_columns(records)
    latest = (records.where("record = 'staff'").groupBy("employee_id")
              .agg(F.max(F.struct("created", "record_id", "department_code", "role", "is_deleted")).alias("staff")))
    scoped = filter_date_range(records, ["created"], lo, hi)
    for column, value in (("entity", entity), ("airport", airport)):
        if value is not None:
            scoped = scoped.where(F.col(column) == value)
    certified = F.col("record") == "certification"
    return (scoped.join(latest, "employee_id", "left")
            .withColumns({c: F.when(certified, F.col(f"staff.{c}")).otherwise(F.col(c))
                          for c in ("department_code", "role", "is_deleted")}).select(*STAFF_COLUMNS))


def shift_allocation_extract_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    """``scope`` takes an airport and the days on which shifts start."""
    t = Tables(spark, path)
    members = filter_date_range(filter_scope(t.shift_members, scope.airport), ["shift_start_time"], scope.lo, scope.hi)
    return shift_allocation(members, t.shift_assignments, t.flights, t.turn_operations)


def equipment_service_history_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    """``scope`` takes an airport, devices and the days of the actions."""
    t = Tables(spark, path)
    audit = filter_scope(t.equipment_audit, scope.airport, device_pattern=scope.device)
    return equipment_service_history(filter_date_range(audit, ["created"], scope.lo, scope.hi), t.equipment)


def staff_certification_extract_job(spark: SparkSession, path: str, entity: int | None = None, airport: int | None = None,
                                    lo=None, hi=None) -> DataFrame:
    return staff_certifications(Tables(spark, path).staff_records, entity, airport, lo, hi)
