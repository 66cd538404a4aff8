"""Scorecards equal the reports that they combine, and scoped reports are part of the full ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators.filters import Scope
from tarmac.plans import bays, belts, equipment, ignition, otp, pts, scorecards, violations
from tarmac.sources.tables import Tables

FLEET = Scope(airport=13, device="ett|EBT|COA", flight="^(QK|ZV) ", lo="2024-03-08", hi="2024-03-21")
DAYS = (dt.date(2024, 3, 8), dt.date(2024, 3, 21))


def in_days(df, airport):
    return df.where((F.col("airport") == airport) & F.col("day").between(*DAYS))


def test_fleet_scorecard_equals_the_reports(spark, sf):
    found = {(r["day"], r["dev_id"]): r for r in scorecards.fleet_scorecard_job(spark, sf, FLEET).collect()}
    reports = {"km": (equipment.equipment_distance_job, "km"), "engine_hours": (ignition.ignition_hours_job, "hours"),
               "overspeed_events": (violations.overspeed_events_job, "events")}
    for figure, (job, column) in reports.items():
        rows = in_days(job(spark, sf), 13).where(F.col("dev_id").rlike("ETT|EBT|COA")).collect()
        assert rows and {(r["day"], r["dev_id"]): r[column] for r in rows} == {
            k: r[figure] for k, r in found.items() if r[figure] is not None}
    t = Tables(spark, sf)
    known = {r[0] for r in t.flights.where(F.col("flight_number_arrival").rlike("^(QK|ZV) ")).select("log_id").collect()}
    served = {}
    for r in in_days(equipment.served_pairs(t.equip_logs, t.flights), 13).where(F.col("dev_id").rlike("ETT|EBT|COA")).collect():
        if r["flight_pk"] in known:
            served.setdefault((r["day"], r["dev_id"]), set()).add(r["flight_pk"])
    assert served and {k: len(v) for k, v in served.items()} == {k: r["flights"] for k, r in found.items() if r["flights"]}


def test_airline_scorecard_equals_the_reports(spark, sf):
    scope = Scope(airport=22, airlines=("Skylark Air", "Indus Wings"), lo=DAYS[0], hi=DAYS[1])
    flights = {r["log_id"]: r for r in Tables(spark, sf).flights.collect()}
    flags = {r["log_id"]: r for r in otp.otp_flags_job(spark, sf).collect()}
    bags = {r["log_id"]: r["sla_flat"] for r in belts.belt_sla_job(spark, sf).collect()}
    groups = {}
    for i, f in flights.items():
        if (f["operation_unit"] == 22 and f["airline"] in scope.airlines and f["on_block_time"]
                and DAYS[0] <= f["on_block_time"].date() <= DAYS[1]):
            groups.setdefault((22, f["on_block_time"].date(), f["airline"]), []).append(i)
    mean = lambda values: pytest.approx(sum(values) / len(values)) if values else None
    expected = {key: (len(ids), mean([100 * flags[i]["a15"] for i in ids]), mean([100 * flags[i]["d15"] for i in ids]),
                      mean([(flights[i]["off_block_time"] - flights[i]["on_block_time"]).total_seconds() / 60
                            for i in ids if flights[i]["off_block_time"]]),
                      sum(bags.get(i) == "Met" for i in ids), sum(bags.get(i) == "Not Met" for i in ids))
                for key, ids in groups.items()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in scorecards.airline_scorecard_job(spark, sf, scope).collect()}
    assert expected and found == expected


@pytest.mark.parametrize("job", [
                                 pts.pts_operation_share_job, bays.bay_utilization_job, belts.taxi_by_bay_job,
                                 equipment.equipment_trips_job, equipment.equipment_flights_served_job,
                                 ignition.ignition_hours_job])
def test_scoped_reports_are_part_of_the_full_ones(spark, sf, job):
    rows = lambda df: sorted(map(str, df.collect()))
    full = job(spark, sf)
    airport, day = full.select("airport", "day").orderBy("day", "airport").first()
    scope = Scope(airport=airport, lo=day, hi=day)
    assert rows(job(spark, sf, scope=scope)) == rows(full.where((F.col("airport") == airport) & (F.col("day") == day)))


def test_scope_that_a_report_lacks_is_an_error(spark, sf):
    with pytest.raises(ValueError, match="airline"):
        equipment.equipment_trips_job(spark, sf, scope=Scope(airlines=("A",)))


def test_requests_reach_the_scans(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", 4000)
    plan = scorecards.fleet_scorecard_job(spark, sf, FLEET)._jdf.queryExecution().executedPlan().toString()
    trips = equipment.equipment_trips_job(spark, sf, scope=Scope(airport=4))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [part.split("\n")[0] for part in plan.split("PushedFilters: [")[1:]]
    assert sum("EqualTo(operation_unit,13)" in s and "f_log_date,2024-03-08" in s for s in scans) == 3
    assert "EqualTo(operation_unit,4)" in trips.split("PushedFilters: [")[1].split("\n")[0]
