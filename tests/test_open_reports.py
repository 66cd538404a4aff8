"""Reports without fixed SQL, checked against brute-force Python on rows
built here (all made up for the tests, including odd rows: NULL keys,
repeated master rows, unknown devices)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from tarmac.plans import extracts, ignition
from tarmac.sources.schemas import SCHEMAS

T = dt.datetime


def table(spark, name, *rows):
    """Rows of a given table from a few of their columns; the others are NULL."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMAS[name].fields) for row in rows], SCHEMAS[name])


def test_shift_allocation_matches_brute_force(spark):
    members = [dict(member_id=i, shift_team_id=team, airport=4, shift_start_time=T(2024, 3, 1, 6))
               for i, team in ((1, 7), (2, 7), (3, 8), (4, None))]
    given = [dict(assignment_id=10, shift_team_id=7, kind="flight", flight_pk=100),
             dict(assignment_id=11, shift_team_id=7, kind="flight", flight_pk=101),
             dict(assignment_id=12, shift_team_id=7, kind="flight", flight_pk=None),
             dict(assignment_id=20, member_id=1, team_flight_id=10, allocation_mode="flight", kind="equipment", dev_id="A",
                  equipment_sta=T(2024, 3, 1, 7)),
             dict(assignment_id=21, member_id=1, team_flight_id=10, allocation_mode="common", kind="equipment", dev_id="B"),
             dict(assignment_id=22, member_id=2, team_flight_id=11, allocation_mode=None, kind="equipment", dev_id="A"),
             dict(assignment_id=23, member_id=3, allocation_mode="common", kind="equipment", dev_id="C"),
             dict(assignment_id=24, member_id=3, allocation_mode="common", kind="equipment", dev_id=None)]
    flights = [dict(log_id=100, airline="Q"), dict(log_id=102, airline="R")]
    done = [dict(logid=1, flight_pk=100, devid="A", schedule_start_time=T(2024, 3, 1, 8)), dict(logid=2, flight_pk=100, devid="A"),
            dict(logid=3, flight_pk=101, devid="B"), dict(logid=4, flight_pk=None, devid="C")]
    df = extracts.shift_allocation(table(spark, "shift_members", *members), table(spark, "shift_assignments", *given),
                                   table(spark, "flights", *flights), table(spark, "turn_operations", *done))
    expected = []
    for m in members:
        team = [g for g in given if g["kind"] == "flight" and g["shift_team_id"] == m["shift_team_id"]] or [{}]
        for flight in team:
            devices = [g for g in given if g["kind"] == "equipment" and g["member_id"] == m["member_id"] and (
                g["allocation_mode"] == "common" or (flight and g.get("team_flight_id") == flight["assignment_id"]))] or [{}]
            for device in devices:
                pk, dev = flight.get("flight_pk"), device.get("dev_id")
                services = [s for s in done if pk and dev and s["flight_pk"] == pk and s["devid"] == dev] or [{}]
                for s in services:
                    expected.append((m["member_id"], pk, "Q" if pk == 100 else None, device.get("assignment_id"), dev,
                                     s.get("logid"), s.get("schedule_start_time") or device.get("equipment_sta")))
    got = [tuple(r) for r in df.select("member_id", "flight_pk", "airline", "allocation_id", "dev_id", "logid",
                                       "scheduled_start").collect()]
    order = lambda x: tuple((v is None, str(v)) for v in x)
    assert sorted(got, key=order) == sorted(expected, key=order)


def test_service_history_keeps_unknown_devices(spark):
    coach = dict(dev_id="GH_AP_XCOA_0001", equipment="Coach", ownership_category=1, equipment_category=1)
    audit = [dict(audit_id=1, dev_id=coach["dev_id"], category="service", status=0, unserviceable_for="Brakes", comments="nan"),
             dict(audit_id=2, dev_id=coach["dev_id"], category="service", status=1, unserviceable_for=""),
             dict(audit_id=3, dev_id=coach["dev_id"], category="allocation", status=1),
             dict(audit_id=4, dev_id="GH_AP_XNOPE_0003", category="service", status=None)]
    df = extracts.equipment_service_history(table(spark, "equipment_audit", *audit), table(spark, "equipment", coach, coach))
    got = df.select("audit_id", "equipment", "category", "ownership", "action", "reason", "comments").collect()
    assert sorted(map(tuple, got)) == [
        (1, "Coach", "Motorized", "Own", "Unserviceable", "Brakes", None),
        (2, "Coach", "Motorized", "Own", "Serviceable", None, None), (4, None, None, None, None, None, None)]


def test_staff_certifications_scope_and_range(spark):
    rows = [dict(record_id=1, record="staff", employee_id="E1", entity=2, airport=13, created=T(2023, 10, 1), role="Loader"),
            dict(record_id=2, record="staff", employee_id="E1", entity=2, airport=4, created=T(2024, 3, 10), role="Lead"),
            dict(record_id=3, record="certification", employee_id="E1", entity=2, airport=4, created=T(2024, 3, 31, 23, 59),
                 certification_level="nan"),
            dict(record_id=4, record="certification", employee_id="E2", entity=2, airport=4, created=T(2024, 3, 1),
                 certification_level="L2"),
            dict(record_id=5, record="certification", employee_id="E2", entity=9, airport=4, created=T(2024, 3, 1)),
            dict(record_id=6, record="certification", employee_id="E1", entity=2, airport=4, created=T(2024, 4, 1))]
    records = table(spark, "staff_records", *rows)
    got = extracts.staff_certifications(records, 2, 4, "2024-03-01", "2024-03-31")
    assert sorted(map(tuple, got.select("record_id", "role", "certification_level").collect())) == [
        (2, "Lead", None), (3, "Lead", None), (4, None, "L2")]
    assert extracts.staff_certifications(records).count() == 6


EQUIPMENT_SCHEMA = ("dev_id string, short_dev_name string, equipment string, operation_unit int, entity int, "
                    "ownership_category int, equipment_category int, serviceable int, "
                    "next_maintenance_due timestamp_ntz")


def test_state_summary_matches_brute_force(spark):
    state = [(4, dt.date(2024, 3, 1), "GH_AP_XCOA_0001", 2.0, 1.0), (4, dt.date(2024, 3, 1), "GH_AP_XCOA_0002", 0.005, 0.0),
             (4, dt.date(2024, 3, 1), "GH_AP_XETT_0003", 1.5, 0.5), (4, dt.date(2024, 3, 1), "GH_AP_XZZZ_0004", 3.0, 0.0)]
    eq = [("GH_AP_XCOA_0001", "C1", "Coach", 4, 2, 1, 1, 1, None), ("GH_AP_XCOA_0002", "C2", "Coach", 4, 2, 1, 1, 1, None),
          ("GH_AP_XETT_0003", "E3", "Tractor", 4, 2, 2, 1, 1, None)]
    sdf = spark.createDataFrame(state, "airport int, day date, dev_id string, on_hours double, off_hours double")
    edf = spark.createDataFrame(eq, EQUIPMENT_SCHEMA)
    got = {(r["equipment"], r["ownership"]): (r["devices"], r["on_hours"], r["off_hours"])
           for r in ignition.ignition_state_summary(sdf, edf).collect()}
    names = {e[0]: (e[2], {1: "Own", 2: "Leased"}.get(e[5])) for e in eq}
    brute = defaultdict(lambda: [0, 0.0, 0.0])
    for _, _, dev, on, off in state:
        key = names.get(dev, (None, None))
        brute[key][0] += 1
        brute[key][1] += on
        brute[key][2] += off
    figure = lambda hours: pytest.approx(hours) if hours > 0.01 else None
    expected = {k: (v[0], figure(v[1]), figure(v[2])) for k, v in brute.items()
                if v[1] > 0.01 or v[2] > 0.01}
    assert got == expected
