"""Both settings of the polarity, missing-time and coarse-rounding options,
on rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.plans import activity, otp, pts
from tarmac.sources.schemas import FLIGHTS, TURN_ACTIVITY

T = dt.datetime


def test_pts_status_polarity(spark):
    schema = ("flight_pk long, airport int, operation string, refs string, start_offset double, refe string, "
              "end_offset double, on_block_time timestamp_ntz, etd timestamp_ntz, off_block_time timestamp_ntz, "
              "actual_start timestamp_ntz, own_end timestamp_ntz, span_min double")
    rows = [(1, 4, "FLE", "A", 5.0, "D", -10.0, T(2024, 3, 1, 10), T(2024, 3, 1, 11), None,
             T(2024, 3, 1, 10, 4), T(2024, 3, 1, 10, 50), 46.0),
            (2, 4, "FLE", "A", 5.0, "D", -10.0, T(2024, 3, 1, 10), T(2024, 3, 1, 11), None,
             T(2024, 3, 1, 10, 6), None, None)]
    df = spark.createDataFrame(rows, schema)
    legacy = {r["flight_pk"]: (r["start_status"], r["end_status"], r["duration_status"])
              for r in pts.service_status(df).collect()}
    fixed = {r["flight_pk"]: (r["start_status"], r["end_status"], r["duration_status"])
             for r in pts.service_status(df, "corrected").collect()}
    assert legacy == {1: ("Delayed", "WithinPTS", "WithinPTS"), 2: ("WithinPTS", "Delayed", "Delayed")}
    assert fixed == {1: ("WithinPTS", "WithinPTS", "Delayed"), 2: ("Delayed", "Delayed", "Delayed")}


def _ta(**kw):
    base = {f.name: None for f in TURN_ACTIVITY.fields}
    base.update(log_id=1, flight_pk=1, airport_code=4, airline="Test Air", activity_name="x",
                operation_name="FLE", mgt=240, sta=T(2024, 3, 1, 10), std=T(2024, 3, 1, 12))
    base.update(kw)
    return base


def test_endpoint_and_departure_polarity(spark):
    rows = [_ta(log_id=1, expected_start_time=T(2024, 3, 1, 10, 5), activity_start_time=T(2024, 3, 1, 10, 0),
                expected_end_time=T(2024, 3, 1, 10, 30), activity_end_time=T(2024, 3, 1, 10, 40),
                off_block_time=T(2024, 3, 1, 11, 50), etd=T(2024, 3, 1, 12))]
    df = spark.createDataFrame(rows, TURN_ACTIVITY)
    get = lambda out: {(r["endpoint"], r["status"]) for r in out.collect()}
    assert get(activity.activity_endpoint_status(df)) == {("start", "Delay"), ("end", "Ontime")}
    assert get(activity.activity_endpoint_status(df, "corrected")) == {("start", "Ontime"), ("end", "Delay")}
    dep = lambda out: [r["status"] for r in out.collect() if r["side"] == "D"]
    assert dep(activity.flight_delay_card(df)) == ["Delay"]          # left 10 min before its estimate
    assert dep(activity.flight_delay_card(df, "corrected")) == ["Ontime"]
    with pytest.raises(ValueError):
        activity.activity_endpoint_status(df, "sideways")


def _flight(log_id, **kw):
    base = {f.name: None for f in FLIGHTS.fields}
    base.update(log_id=log_id, operation_unit=4, airline="Test Air", sta=T(2024, 3, 1, 10), std=T(2024, 3, 1, 12),
                on_block_time=T(2024, 3, 1, 10))
    base.update(kw)
    return base


def test_missing_times_and_coarse_rounding(spark):
    rows = [_flight(1, off_block_time=T(2024, 3, 1, 12, 30)), _flight(2, off_block_time=None),
            _flight(3, off_block_time=T(2024, 3, 1, 11)),
            _flight(4, on_block_time=T(2024, 3, 1, 10, 20), off_block_time=T(2024, 3, 1, 11))]
    df = spark.createDataFrame(rows, FLIGHTS)
    on_time = otp.otp_by_airline(df).collect()[0]
    excluded = otp.otp_by_airline(df, missing="exclude").collect()[0]
    assert on_time["d0_pct"] == pytest.approx(75.0)        # the missing departure counts as on time
    assert excluded["d0_pct"] == pytest.approx(200.0 / 3)  # it is left out
    assert on_time["a0_pct"] == pytest.approx(75.0)
    coarse = otp.otp_by_airline(df.where("log_id != 4"), coarse=True, missing="exclude").collect()[0]
    assert coarse["d0_pct"] == pytest.approx(50.0)         # 1 of 2 is 0.5, already one decimal
    fine = otp.otp_by_airline(df, missing="exclude").collect()[0]
    assert otp.otp_by_airline(df, coarse=True, missing="exclude").collect()[0]["d0_pct"] == \
        pytest.approx(70.0) and fine["d0_pct"] != pytest.approx(70.0)


def test_status_card_vote_modes(spark):
    import os

    from pyspark.sql import functions as F

    from tarmac.sources.tables import Tables
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    rows = activity.turn_status_card(t.turn_activity, vote="rows")
    voted = activity.turn_status_card(t.turn_activity)
    selected = activity.activity_deadline_status(t.turn_activity).join(
        activity.turnaround_visits(t.turn_activity).select("flight_pk"), "flight_pk", "left_semi")
    assert rows.agg(F.sum("visits")).first()[0] == selected.count()
    visits_sides = selected.select("airport", "day", "flight_pk", "side").distinct().count()
    assert voted.agg(F.sum("visits")).first()[0] == visits_sides


def test_stored_flight_timings_listed(spark, tmp_path):
    import os

    from tarmac.plans import marts
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    mart = str(tmp_path / "pts")
    marts.pts_daily_marts_job(spark, sf, mart)
    listed = marts.mart_pts_timing_range(spark, mart, 4, None, None, "FLE", level="flight")
    stored = spark.read.parquet(mart + "/flight_timing").where("airport = 4 AND operation = 'FLE'")
    assert listed.count() == stored.count() > 0
