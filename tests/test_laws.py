"""Laws the query results must satisfy on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.plans import bays, belts, equipment, otp
from tarmac.sources.tables import Tables


def test_otp_flags_margin_is_monotone(spark, sf):
    df = otp.otp_flags_job(spark, sf)
    bad = df.where((F.col("a0") > F.col("a15")) | (F.col("d0") > F.col("d15"))
                   | (F.col("r_a0") > F.col("r_a15")) | (F.col("r_d0") > F.col("r_d15")))
    assert bad.count() == 0
    assert df.count() == Tables(spark, sf).flights.count()


def test_block_hours_add_up_to_airline_day(spark, sf):
    hours = otp.otp_by_block_hour_job(spark, sf).groupBy("airport", "day", "airline", "terminal") \
        .agg(F.sum("flights").alias("h"))
    daily = otp.otp_by_airline_job(spark, sf)
    joined = daily.join(hours, ["airport", "day", "airline", "terminal"], "full")
    assert joined.where(F.col("h").isNull() | F.col("flights").isNull() | (F.col("h") != F.col("flights"))).count() == 0


def test_resolved_stays_never_overlap(spark, sf):
    from pyspark.sql import Window
    df = bays.bay_resolved_stays_job(spark, sf)
    w = Window.partitionBy("airport", "day", "bay").orderBy("stay_start", "log_id")
    overlaps = df.withColumn("nxt", F.lead("stay_start").over(w)).where(F.col("nxt") < F.col("stay_end"))
    assert overlaps.count() == 0
    assert df.where(F.col("stay_end") <= F.col("stay_start")).count() == 0


def test_histogram_counts_sum_to_values(spark, sf):
    taxi = belts.taxi_times_job(spark, sf)
    hist = belts.taxi_distribution_job(spark, sf)
    per_terminal = hist.where(F.col("terminal") != "ALL").groupBy("direction").agg(F.sum("flights")).collect()
    sums = {r[0]: r[1] for r in per_terminal}
    assert sums["in"] == taxi.where(F.col("taxi_in").isNotNull()).count()
    assert sums["out"] == taxi.where(F.col("taxi_out").isNotNull()).count()


def test_device_flights_within_type_flights(spark, sf):
    df = equipment.equipment_flights_served_job(spark, sf)
    assert df.where(F.col("flights") > F.col("type_flights")).count() == 0


def test_approximate_counts_within_five_percent(spark, sf):
    exact = equipment.equipment_type_flights_job(spark, sf)
    approx = equipment.equipment_type_flights_approx_job(spark, sf).withColumnsRenamed(
        {"flights": "af", "devices": "ad"})
    keys = ["airport", "day", "device_type"]
    joined = exact.join(approx, keys, "full")
    assert joined.where(F.col("af").isNull() | F.col("flights").isNull()).count() == 0
    off = joined.where((F.abs(F.col("af") - F.col("flights")) > 0.05 * F.col("flights"))
                       | (F.abs(F.col("ad") - F.col("devices")) > 0.05 * F.col("devices")))
    assert off.count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf):
    t = Tables(spark, sf)
    a = sorted(map(tuple, otp.otp_by_airline(t.flights).collect()))
    b = sorted(map(tuple, otp.otp_by_airline(t.flights.repartition(7, "log_id")).collect()))
    assert a == b
