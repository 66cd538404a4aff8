"""Interval operators on hand-computed rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from tarmac.operators import intervals
from tarmac.plans import bays, equipment, violations

LOGS = ("log_id long, dev_id string, flight_pk long, flight_no string, operation_name string, type string, "
        "f_log_date timestamp_ntz, t_log_date timestamp_ntz")


def at(text: str) -> dt.datetime:
    day, time = text.split() if " " in text else ("1", text)
    return dt.datetime.fromisoformat(f"2024-03-{int(day):02d} {time}:00")


def stretch(spark, *pairs):
    return spark.createDataFrame([("k", at(a), at(b)) for a, b in pairs], "k string, s timestamp_ntz, e timestamp_ntz")


def logs(spark, *rows):
    return spark.createDataFrame([(i, dev, i * 10, f"F{i}", None, kind, at(a), at(b) if b else None)
                                  for i, dev, kind, a, b in rows], LOGS)


def test_a_long_interval_covers_later_ones(spark):
    rows = stretch(spark, ("10:00", "11:00"), ("10:10", "10:20"), ("10:50", "12:00"), ("13:00", "13:30"), ("13:30", "13:40"),
                   ("15:00", "15:00"), ("20:00", "2 03:30"))
    found = sorted(map(tuple, intervals.merge_overlaps(rows, ["k"], "s", "e").collect()))
    assert found == [("k", at("10:00"), at("12:00")), ("k", at("13:00"), at("13:40")), ("k", at("20:00"), at("2 03:30"))]


def test_peak_ignores_a_departure_at_the_arrival(spark):
    rows = stretch(spark, ("10:00", "11:00"), ("10:30", "12:00"), ("11:00", "11:30"))
    assert [tuple(r) for r in intervals.peak_overlap(rows, ["k"], "s", "e").collect()] == [("k", 2, at("10:30"), 60.0)]
    assert intervals.peak_overlap(rows.limit(0), ["k"], "s", "e").count() == 0


def test_points_meet_intervals_of_any_length(spark):
    held = stretch(spark, ("10:00", "10:01"), ("1 00:00", "9 00:00"), ("10:00", "18:00"), ("10:30", "10:30"), ("11:00", "12:00"))
    points = spark.createDataFrame([("k", at("10:00")), ("k", at("11:59")), ("k", at("12:00")), ("x", at("10:00"))],
                                   "k string, p timestamp_ntz")
    found = intervals.points_within(points, held, ["k"], "p", "s", "e").collect()
    assert sorted((r["p"], r["e"]) for r in found) == [
        (at("10:00"), at("10:01")), (at("10:00"), at("18:00")), (at("10:00"), at("9 00:00")), (at("11:59"), at("12:00")),
        (at("11:59"), at("18:00")), (at("11:59"), at("9 00:00")), (at("12:00"), at("18:00")), (at("12:00"), at("9 00:00"))]


def test_busy_hours_over_midnight(spark):
    rows = logs(spark, (1, "GH_AP_XEBT_1", "Service ", "10:00", "11:00"), (2, "GH_AP_XEBT_1", "movement", "10:50", "12:00"),
                (3, "GH_AP_XEBT_1", "movement", "22:00", "2 01:00"), (4, "GH_AP_XEBT_1", "ig_on", "01:00", "02:00"),
                (5, "BLOCK", "service", "01:00", "02:00"), (6, "GH_AP_XEBT_1", "service", "05:00", None))
    found = {tuple(r) for r in equipment.equipment_busy_hours(rows.union(rows)).collect()}
    assert found == {(dt.date(2024, 3, 1), "GH_AP_XEBT_1", "EBT", 4.0, 2, 600.0),
                     (dt.date(2024, 3, 2), "GH_AP_XEBT_1", "EBT", 1.0, 1, None)}


def test_context_is_the_last_activity_begun(spark):
    rows = logs(spark, (1, "a", "service", "08:00", "18:00"), (2, "a", "Movement", "10:00", "10:30"),
                (3, "a", "service", "10:00", "10:20"), (4, "b", "service", "10:00", "10:20"), (5, "a", "ig_on", "10:05", "10:20"))
    events = spark.createDataFrame(
        [(1, "a", " Overspeed", 4, at("10:10"), 20.0, 31.5, "nan", "X"), (2, "a", "overspeed", 4, at("10:25"), 20.0, None, "Q 1", None),
         (3, "a", "overspeed", 4, at("19:00"), 20.0, 21.0, "None", ""), (4, "a", "idle", 4, at("10:10"), 20.0, 21.0, None, None)],
        "violation_id long, dev_id string, type string, airport int, start_time timestamp_ntz, speed_limit double, "
        "actual_speed double, flight_no string, operation_name string")
    found = violations.overspeed_context(events, rows.union(rows)).collect()
    assert sorted(map(tuple, found)) == [
        (1, "a", 4, at("10:10"), 11.5, 3, "service", 30, "F3", "X"), (2, "a", 4, at("10:25"), None, 2, "movement", 20, "Q 1", None),
        (3, "a", 4, at("19:00"), 1.0, None, None, None, None, None)]


def test_stand_plan_needs_no_more_than_the_peak(spark):
    flights = lambda *rows: spark.createDataFrame(
        [(i, 4, t, at(a), at(b) if b else None) for i, t, a, b in rows],
        "log_id long, operation_unit int, terminal_arrival string, on_block_time timestamp_ntz, off_block_time timestamp_ntz")
    found = bays.stand_plan(flights((1, "1C", "10:00", "11:00"), (2, "T1", "10:30", "12:00"), (3, "1D", "11:00", "11:30"),
                                    (4, "T2", "10:00", "10:20"), (5, "T2", "10:00", None), (6, None, "10:00", "2 10:00")))
    assert sorted(map(tuple, found.select("log_id", "terminal", "stand", "stands_needed").collect())) == [
        (1, "T1", 1, 2), (2, "T1", 2, 2), (3, "T1", 1, 2), (4, "T2", 1, 1), (6, "DISABLED", 1, 1)]


def test_stand_plan_has_no_double_bookings(spark, sf):
    stands = {}
    rows = bays.stand_plan_job(spark, sf).collect()
    for r in rows:
        stands.setdefault((r["airport"], r["terminal"]), {}).setdefault(r["stand"], []).append(
            (r["on_block_time"], r["off_block_time"]))
    for r in rows:
        assert sorted(stands[r["airport"], r["terminal"]]) == list(range(1, r["stands_needed"] + 1))
    for times in (sorted(t) for own in stands.values() for t in own.values()):
        assert all(a[1] <= b[0] for a, b in zip(times, times[1:]))


def test_lanes_are_as_few_as_the_peak(spark):
    """Many intervals of a few lengths, some over several days, with starts and ends that fall together."""
    draw = random.Random(11)
    first = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(600):
        start = first + dt.timedelta(minutes=30 * draw.randrange(400))
        rows.append((i, i % 7 == 0, start, start + dt.timedelta(minutes=30 * draw.choice([0, 1, 2, 3, 150]))))
    found = intervals.fewest_lanes(spark.createDataFrame(rows, "id long, g boolean, a timestamp_ntz, b timestamp_ntz"),
                                   ["g"], "id", "a", "b").collect()
    assert sorted(r["id"] for r in found) == [i for i, _, a, b in rows if b > a]
    for group in (True, False):
        own = [r for r in found if r["g"] == group]
        peak = max(sum(r["a"] <= at["a"] < r["b"] for r in own) for at in own)
        assert {r["lanes"] for r in own} == {peak} and {r["lane"] for r in own} == set(range(1, peak + 1))
        for lane in range(1, peak + 1):
            times = sorted((r["a"], r["b"]) for r in own if r["lane"] == lane)
            assert all(x[1] <= y[0] for x, y in zip(times, times[1:]))
