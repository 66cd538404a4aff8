"""Shared filters and column helpers, on rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Row

from tarmac.functions.columns import handler_id
from tarmac.operators import filters, joins


def test_filter_scope_and_patterns(spark):
    df = spark.createDataFrame([Row(airport=4, airline="A", flight_number_arrival="QK 1", dev_id="GH_AP_XCOA_0001"),
                                Row(airport=4, airline="B", flight_number_arrival="ZV 2", dev_id="GH_AP_XETT_0002"),
                                Row(airport=13, airline="A", flight_number_arrival="QK 3", dev_id="GH_AP_XCOA_0003")])
    assert filters.filter_scope(df).count() == 3
    assert filters.filter_scope(df, airport=4, airlines=["A"]).count() == 1
    assert filters.filter_scope(df, flight_pattern="QK", device_pattern="COA").count() == 2


def test_date_range_any_and_all(spark):
    t = dt.datetime
    df = spark.createDataFrame([Row(a=t(2024, 3, 1, 23), b=t(2024, 3, 2, 1)), Row(a=t(2024, 3, 3, 1), b=None)],
                               "a timestamp_ntz, b timestamp_ntz")
    assert filters.filter_date_range(df, ["a", "b"], "2024-03-02", "2024-03-02").count() == 1
    assert filters.filter_date_range(df, ["a", "b"], "2024-03-01", "2024-03-02", mode="all").count() == 1
    assert filters.filter_operating_day(df, ["a"], "2024-03-03 10:00:00", days_back=1).count() == 1


def test_service_presets(spark):
    rows = [Row(assigned=1, operation_name=op, duration=d) for op, d in
            [("FLE", 31), ("FLE", 20), ("CHO", 5), ("PCG", 100), ("ETT", 100), ("ac:tow", 100)]]
    rows.append(Row(assigned=0, operation_name="FLE", duration=100))
    df = spark.createDataFrame(rows)
    count = lambda p: filters.filter_service_activity(df, p).count()
    assert (count("assigned"), count("pts"), count("served"), count("served_strict")) == (6, 2, 3, 1)


def test_normalize_and_clean(spark):
    df = spark.createDataFrame([Row(LogId=1, Bay="None"), Row(LogId=2, Bay="51")])
    out = filters.normalize_columns(df, {"LogId": "log_id", "Bay": "bay"}, {"source": "live"})
    assert out.columns == ["log_id", "bay", "source"]
    cleaned = filters.clean_missing(out, required=["bay"])
    assert [r["log_id"] for r in cleaned.collect()] == [2]


def test_handler_id(spark):
    df = spark.createDataFrame([Row(airline=x) for x in ("One Air", "Two Air", "Other")])
    got = [r[0] for r in df.select(handler_id("airline", "One Air", ("Two Air",))).collect()]
    assert got == [2, 9, 4]


def test_sizing_conf_scales_with_input():
    from tarmac.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2, 8)
    big = sizing_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)


def test_repair_block_times_presets(spark):
    import datetime as dt

    t = dt.datetime
    schema = ("on_block_time timestamp_ntz, off_block_time timestamp_ntz, ata timestamp_ntz, atd timestamp_ntz, "
              "sensor_ata timestamp_ntz, sensor_atd timestamp_ntz, sta timestamp_ntz, std timestamp_ntz")
    # made-up visits: a three-day stay with a sensor departure, and one with no off-block time
    rows = [(t(2024, 3, 1, 10), t(2024, 3, 4, 10), None, t(2024, 3, 1, 12), None, t(2024, 3, 1, 11), None, None),
            (t(2024, 3, 1, 10), None, None, t(2024, 3, 1, 12), None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    bay = [r["block_off"] for r in filters.repair_block_times(df, "bay").collect()]
    turn = [r["block_off"] for r in filters.repair_block_times(df, "turnaround").collect()]
    sensor = [r["block_off"] for r in filters.repair_block_times(df, "sensor").collect()]
    assert bay == [t(2024, 3, 1, 11), t(2024, 3, 1, 12)]
    assert turn == [t(2024, 3, 4, 10), t(2024, 3, 1, 11, 55)]
    assert sensor == [t(2024, 3, 4, 10), None]


def test_scan_partitions_padded_or_not(spark, tmp_path):
    from tarmac.sources.tables import scan_partitions
    # made-up rows in folders written with padded and unpadded month numbers
    base = str(tmp_path / "archive")
    spark.createDataFrame([Row(log_id=1), Row(log_id=2)]).write.parquet(base + "/year=2024/month=03/day=1")
    spark.createDataFrame([Row(log_id=3)]).write.parquet(base + "/year=2024/month=3/day=02")
    spark.createDataFrame([Row(log_id=4)]).write.parquet(base + "/year=2024/month=04/day=01")
    ids = lambda df: sorted(r["log_id"] for r in df.collect())
    assert ids(scan_partitions(spark, base, 2024, "03")) == [1, 2, 3]
    assert ids(scan_partitions(spark, base, "2024", 3, "2")) == [3]
    assert ids(scan_partitions(spark, base, 2024)) == [1, 2, 3, 4]


def test_grown_dimension_is_no_longer_broadcast(spark, tmp_path, capsys):
    file = str(tmp_path / "dimension.parquet")

    def hinted(rows, **bounds):
        pd.DataFrame({"code": range(rows), "name": "x" * 50}).to_parquet(file)
        joins.bounded_broadcast(spark.read.parquet(file), **bounds).explain(True)
        return "strategy=broadcast" in capsys.readouterr().out
    assert hinted(5, max_rows=10)
    assert not hinted(1000, max_rows=10)
    assert not hinted(1000, max_bytes=50_000)
    assert hinted(0)
