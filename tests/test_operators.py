"""Reusable transforms against brute-force Python on rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import Row

from tarmac.operators import aggregates, joins, windows

ROWS = [Row(k="a", g="x", s="Met", v=1), Row(k="a", g="y", s="Not Met", v=4), Row(k="a", g=None, s="Met", v=5),
        Row(k="b", g="x", s="Met", v=2), Row(k=None, g="x", s="Met", v=7)]


def test_group_metrics_and_total_row(spark):
    df = spark.createDataFrame(ROWS)
    got = {(r["k"]): (r["n"], r["total"], r["mean"]) for r in
           aggregates.group_metrics(df, ["k"], {"n": ("count", "*"), "total": ("sum", "v"), "mean": ("mean", "v")})
           .collect()}
    brute = defaultdict(list)
    for r in ROWS:
        brute[r.k].append(r.v)
    assert got == {k: (len(v), sum(v), pytest.approx(sum(v) / len(v))) for k, v in brute.items()}
    tot = {(r["k"], r["g"]): r["n"] for r in
           aggregates.with_total_row(df, ["k"], "g", {"n": ("count", "*")}).collect()}
    assert tot[("a", "All")] == 3 and tot[("a", "x")] == 1 and ("a", None) not in tot


def test_wide_counts_distinct_and_values(spark):
    df = spark.createDataFrame(ROWS)
    wide = {r["k"]: (r["Met"], r["Not Met"]) for r in
            aggregates.status_counts_wide(df, ["k"], "s", ["Met", "Not Met"]).collect()}
    assert wide == {"a": (2, 1), "b": (1, 0), None: (1, 0)}
    assert {r["k"]: r["n"] for r in aggregates.count_distinct_by(df, ["k"], "g").collect()} == {"a": 2, "b": 1, None: 1}
    assert sorted(r["g"] for r in aggregates.distinct_values(df, ["g"]).collect()) == ["x", "y"]


def test_partition_metrics_and_alignment(spark):
    df = spark.createDataFrame(ROWS)
    got = sorted((r["v"], r["m"], r["d"]) for r in
                 windows.partition_distinct(windows.partition_metric(df, ["k"], "v", "max", "m"), ["k"], "g", "d")
                 .collect())
    assert got == [(1, 5, 2), (2, 2, 1), (4, 5, 2), (5, 5, 2), (7, 7, 1)]
    left = spark.createDataFrame([Row(k="a", l=1), Row(k="b", l=2)])
    right = spark.createDataFrame([Row(k="b", r=3), Row(k="c", r=4)])
    third = spark.createDataFrame([(None, 5), ("a", None)], "k string, t int")
    assert sorted(map(tuple, joins.align_metrics([left, right, third], ["k"]).collect()), key=str) == [
        ("a", 1, None, None), ("b", 2, 3, None), ("c", None, 4, None), (None, None, None, 5)]


def test_interval_gaps(spark):
    t = dt.datetime
    df = spark.createDataFrame([Row(bay="1", id=1, s=t(2024, 3, 1, 10), e=t(2024, 3, 1, 11)),
                                Row(bay="1", id=2, s=t(2024, 3, 1, 10, 45), e=t(2024, 3, 1, 12)),
                                Row(bay="2", id=3, s=t(2024, 3, 1, 9), e=t(2024, 3, 1, 9, 30))],
                               "bay string, id int, s timestamp_ntz, e timestamp_ntz")
    got = {r["id"]: (r["gap_min"], r["next_start"]) for r in windows.interval_gaps(df, ["bay"], "s", "e", "id").collect()}
    assert got == {1: (None, t(2024, 3, 1, 10, 45)), 2: (pytest.approx(-15.0), None), 3: (None, None)}


def test_classify_flights(spark):
    # made-up visits and stands
    flights = spark.createDataFrame(
        [Row(operation_unit=4, airline="One Air", from_airport_iata_code="DEL", to_airport_iata_code="QQQ",
             terminal_arrival="1C", bay="51", flight_type="International"),
         Row(operation_unit=22, airline="Other", from_airport_iata_code=None, to_airport_iata_code="BOM",
             terminal_arrival=None, bay="R9", flight_type="International")])
    bays = spark.createDataFrame([Row(bay_id=1, airport_id=4, name="51", bay_type="Connected")])
    out = {r["airport"]: r for r in joins.classify_flights(flights, bays, "One Air").collect()}
    a, b = out[4], out[22]
    assert (a["origin_class"], a["destination_class"], a["terminal"], a["bay_type"], a["flight_type"], a["handler"]) \
        == ("Metro", "Non-Metro", "T1", "Connected", "Domestic", 2)
    assert (b["origin_class"], b["destination_class"], b["terminal"], b["bay_type"], b["flight_type"], b["handler"]) \
        == ("Non-Metro", "Metro", "DISABLED", "Remote", "International", 4)
