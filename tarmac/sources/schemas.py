"""Declared schemas of the input tables.

Readers always apply these schemas instead of inferring them, so a file
whose column types drift fails loudly rather than changing results.
Times are naive local wall-clock values and use TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_TYPES = {"long": LongType(), "int": IntegerType(), "string": StringType(),
          "ts": TimestampNTZType(), "double": DoubleType()}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


FLIGHTS = _schema(
    "log_id long, r_key long, operation_unit int, airline string, "
    "flight_number_arrival string, flight_number_departure string, flight_type string, "
    "aircraft string, aircraft_registration_arrival string, from_airport_iata_code string, "
    "to_airport_iata_code string, terminal_arrival string, bay string, allocated_bay string, "
    "belt string, runway_arrival string, runway_departure string, sta ts, std ts, eta ts, "
    "etd ts, ata ts, atd ts, sensor_ata ts, sensor_atd ts, on_block_time ts, "
    "off_block_time ts, belt_first_bag ts, belt_last_bag ts, passenger_count_arrival int, "
    "passenger_count_departure int, delay_code string")

EQUIP_LOGS = _schema(
    "log_id long, dev_id string, operation_unit int, flight_pk long, flight_no string, "
    "operation_name string, type string, f_ref_id string, t_ref_id string, duration long, "
    "leg_size long, assigned int, activity_completed int, f_log_date ts, t_log_date ts, "
    "s_log_date ts")

TURN_ACTIVITY = _schema(
    "log_id long, flight_pk long, airport_code int, airline string, arrival_flight string, "
    "departure_flight string, flight_type string, bay_type string, body_type string, "
    "aircraft_type string, operation_name string, activity_name string, equipment string, "
    "dev_id string, ownership_category string, equipment_category string, start_type string, "
    "end_type string, delay_code string, mgt int, sta ts, std ts, eta ts, etd ts, "
    "on_block_time ts, off_block_time ts, sensor_ata ts, sensor_atd ts, "
    "activity_start_time ts, activity_end_time ts, expected_start_time ts, "
    "expected_end_time ts")

VIOLATIONS = _schema(
    "violation_id long, dev_id string, type string, airport int, entity int, log_date ts, "
    "start_time ts, end_time ts, start_location string, end_location string, "
    "speed_limit double, actual_speed double, operator_name string, supervisor string, "
    "flight_no string, operation_name string")

TURN_OPERATIONS = _schema(
    "logid long, flight_pk long, airport int, entity int, airline_code string, "
    "arrival_flight string, departure_flight string, devid string, operation_code string, "
    "operation_name string, activity_name string, operation_status string, "
    "operator_id string, operator_name string, schedule_start_time ts, "
    "schedule_end_time ts, actual_start_time ts, actual_end_time ts, "
    "delay_duration double, remarks string")

BAY_PLANS = _schema("r_key long, stoa string, stod string, psta string")

AIRCRAFT = _schema("hexcode string, reg_no string, body_type string, aircraft_type string")

EQUIPMENT = _schema(
    "dev_id string, short_dev_name string, equipment string, iata_code string, "
    "asset_tag_no string, operation_unit int, entity int, ownership_category int, "
    "equipment_category int, serviceable int, status int, comments string, "
    "unserviceable_for string, last_maintenance_done ts, next_maintenance_due ts, "
    "date_of_completion ts")

PTS_CONFIG = _schema(
    "log_id long, profile_key string, entity int, aircraft_group string, config string")

BAYS = _schema("bay_id long, airport_id int, name string, bay_type string")

AIRPORTS = _schema("iata_code string, city string, airport_id int")

AIRLINE_HANDLERS = _schema(
    "mapping_id long, airline_id int, airline_name string, flight_code string, "
    "entity_id int, airport_id int, status int, is_deleted int, airline_deleted int")

SHIFT_MEMBERS = _schema(
    "member_id long, shift_team_id long, airport int, entity int, shift_title string, "
    "shift_start_time ts, shift_end_time ts, actual_start_time ts, employee_id string, "
    "member_name string, position string")

SHIFT_ASSIGNMENTS = _schema(
    "assignment_id long, shift_team_id long, kind string, flight_pk long, member_id long, "
    "team_flight_id long, allocation_mode string, dev_id string, equipment string, "
    "ownership_category int, equipment_category int, equipment_sta ts, equipment_std ts")

EQUIPMENT_AUDIT = _schema(
    "audit_id long, dev_id string, airport int, category string, specification string, "
    "created ts, status int, unserviceable_for string, comments string, user_id string, "
    "user_name string, role_name string")

STAFF_RECORDS = _schema(
    "record_id long, record string, employee_id string, name string, first_name string, "
    "last_name string, department_code string, role string, entity int, airport int, "
    "is_deleted int, created ts, certification_level string, attended ts, valid_till ts, "
    "is_active int")

SCHEMAS = {
    "flights": FLIGHTS,
    "equip_logs": EQUIP_LOGS,
    "turn_activity": TURN_ACTIVITY,
    "violations": VIOLATIONS,
    "turn_operations": TURN_OPERATIONS,
    "bay_plans": BAY_PLANS,
    "aircraft": AIRCRAFT,
    "equipment": EQUIPMENT,
    "pts_config": PTS_CONFIG,
    "bays": BAYS,
    "airports": AIRPORTS,
    "airline_handlers": AIRLINE_HANDLERS,
    "shift_members": SHIFT_MEMBERS,
    "shift_assignments": SHIFT_ASSIGNMENTS,
    "equipment_audit": EQUIPMENT_AUDIT,
    "staff_records": STAFF_RECORDS,
}
