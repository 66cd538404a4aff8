"""Hand-computed cases for thresholds and tie rules, on rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from tarmac.operators.aggregates import adjacent_pair_vote
from tarmac.operators.stats import histogram_from_min
from tarmac.plans import activity, bays, pts
from tarmac.sources.schemas import TURN_ACTIVITY


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.mark.parametrize("statuses,vote", [
    (["Ontime"], "Delay"), (["Ontime", "Ontime"], "Ontime"), (["Ontime", "Delay", "Ontime"], "Delay"),
    (["Delay", "Ontime", "Ontime", "Delay"], "Ontime"), (["Delay", "Delay", "Ontime", "Ontime"], "Delay"),
])
def test_adjacent_pair_vote(spark, statuses, vote):
    rows = [Row(g=1, k=i, status=s) for i, s in enumerate(statuses)]
    out = adjacent_pair_vote(spark.createDataFrame(rows), ["g"], ["k"], "status", "vote").collect()
    assert out[0]["vote"] == vote


def test_histogram_example(spark):
    df = spark.createDataFrame([Row(g=1, v=float(x)) for x in (2, 3, 4, 5, 8, 9, 10)])
    got = {(r["bin_lo"], r["bin_hi"]): r["flights"] for r in histogram_from_min(df, ["g"], "v", 2).collect()}
    assert got == {(2.0, 4.0): 3, (4.0, 6.0): 1, (6.0, 8.0): 1, (8.0, 10.0): 2}


def _ta_row(**kw):
    base = {f.name: None for f in TURN_ACTIVITY.fields}
    base.update(log_id=1, flight_pk=10, airport_code=4, airline="Test Air", activity_name="x",
                operation_name="FLE", mgt=239)
    base.update(kw)
    return base


def test_night_halt_threshold(spark):
    rows = [_ta_row(log_id=1, flight_pk=10, sta=ts("2024-03-01 23:00"), std=ts("2024-03-02 03:00"), mgt=239),
            _ta_row(log_id=2, flight_pk=11, sta=ts("2024-03-01 23:00"), std=ts("2024-03-02 03:00"), mgt=240)]
    df = spark.createDataFrame(rows, TURN_ACTIVITY)
    got = {r["flight_pk"]: r["night_halt_sched"] for r in activity.night_halt_visits(df).collect()}
    assert got == {10: True, 11: False}


def test_endpoint_filling_by_side(spark):
    rows = [_ta_row(log_id=1, end_type="A", activity_end_time=ts("2024-03-01 10:00"), sta=ts("2024-03-01 09:00"),
                    std=ts("2024-03-01 11:00")),
            _ta_row(log_id=2, flight_pk=11, end_type="D", activity_end_time=ts("2024-03-01 10:00"),
                    sta=ts("2024-03-01 09:00"), std=ts("2024-03-01 11:00"))]
    out = {r["log_id"]: r["actual_start"] for r in
           activity.activity_deadline_status(spark.createDataFrame(rows, TURN_ACTIVITY)).collect()}
    assert out == {1: ts("2024-03-01 10:01"), 2: ts("2024-03-01 09:59")}


def test_bay_buffer_and_resolution_example(spark):
    day = dt.date(2024, 3, 1)
    stays = spark.createDataFrame([
        Row(log_id=1, day=day, airport=4, bay="51", terminal="T1", flight_type="Domestic", body_type="Narrow",
            stay_start=ts("2024-03-01 10:00"), stay_end=ts("2024-03-01 11:00"), stay_min=60.0),
        Row(log_id=2, day=day, airport=4, bay="51", terminal="T1", flight_type="Domestic", body_type="Narrow",
            stay_start=ts("2024-03-01 10:45"), stay_end=ts("2024-03-01 12:00"), stay_min=75.0)])
    buffered = bays.bay_buffers(stays)
    buf = {r["log_id"]: r["buffer_min"] for r in buffered.collect()}
    assert buf[2] == pytest.approx(-15.0)
    resolved = {r["log_id"]: r["stay_min"] for r in bays.bay_resolved_stays(buffered).collect()}
    assert resolved == {1: pytest.approx(45.0), 2: pytest.approx(75.0)}


def test_expected_times_and_status_polarity(spark):
    span = Row(flight_pk=1, airport=4, operation="FLE", refs="A", start_offset=5.0, refe="D", end_offset=-10.0,
               on_block_time=ts("2024-03-01 10:00"), etd=ts("2024-03-01 11:00"), off_block_time=None,
               actual_start=ts("2024-03-01 10:04"), own_end=ts("2024-03-01 10:50"), span_min=45.0)
    schema = ("flight_pk long, airport int, operation string, refs string, start_offset double, refe string, "
              "end_offset double, on_block_time timestamp_ntz, etd timestamp_ntz, off_block_time timestamp_ntz, "
              "actual_start timestamp_ntz, own_end timestamp_ntz, span_min double")
    out = pts.service_status(spark.createDataFrame([span], schema)).collect()[0]
    assert out["expected_start"] == ts("2024-03-01 10:05")
    assert out["expected_end"] == ts("2024-03-01 10:50")
    assert out["expected_duration_min"] == pytest.approx(45.0)
    assert out["start_status"] == "Delayed"          # expected 10:05, actual 10:04
    assert out["end_status"] == "WithinPTS"
    assert out["duration_status"] == "WithinPTS"
