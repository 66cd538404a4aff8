"""A report on one scope holds the same rows as the full report, and reads only its scope."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators.filters import Scope
from tarmac.plans import otp, violations


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("job", [otp.otp_by_airline_job, otp.otp_by_body_type_job, otp.otp_by_route_class_job,
                                 otp.otp_by_route_pair_job, otp.otp_by_block_hour_job, otp.otp_delay_detail_job,
                                 otp.otp_airport_average_job, violations.overspeed_devices_job,
                                 violations.overspeed_by_hour_job, violations.overspeed_events_job,
                                 violations.overspeed_top_job])
def test_scoped_report_is_part_of_the_full_one(spark, sf, job):
    full = job(spark, sf)
    airport, day = full.where("day is not null").select("airport", "day").orderBy("day", "airport").first()
    expected = rows(full.where((F.col("airport") == airport) & (F.col("day") == day)))
    assert expected and rows(job(spark, sf, scope=Scope(airport=airport, lo=day, hi=day))) == expected


@pytest.mark.parametrize("job", [otp.otp_by_airline_job, otp.otp_by_movement_hour_job, otp.otp_by_flight_job])
def test_scope_of_airlines(spark, sf, job):
    full = job(spark, sf)
    names = [r[0] for r in full.where("airline is not null").select("airline").distinct().orderBy("airline").take(2)]
    assert rows(job(spark, sf, scope=Scope(airlines=tuple(names)))) == rows(full.where(F.col("airline").isin(names)))


def test_landing_day_and_patterns(spark, sf):
    daily = otp.otp_flight_daily_job(spark, sf)
    day, flight = daily.where("flight_number_arrival is not null").select("day", "flight_number_arrival").first()
    scope = Scope(flight=f"^{flight}$", lo=day, hi=day)
    found = otp.otp_by_flight_job(spark, sf, scope=scope).agg(F.sum("flights")).first()[0]
    assert found == daily.where((F.col("day") == day) & (F.col("flight_number_arrival") == flight)).agg(
        F.sum("flights")).first()[0]
    events = violations.overspeed_events_job(spark, sf)
    device = events.select("dev_id").where("dev_id is not null").first()[0]
    assert rows(violations.overspeed_events_job(spark, sf, scope=Scope(device=f"^{device}$"))) == rows(
        events.where(F.col("dev_id") == device))


def test_scope_reaches_the_scan(spark, sf):
    scope = Scope(airport=4, airlines=("A",), lo="2024-03-01", hi="2024-03-02")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = otp.otp_by_airline_job(spark, sf, scope=scope)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("\n")[0]
    assert "EqualTo(operation_unit,4)" in pushed and "on_block_time,2024-03-01" in pushed
