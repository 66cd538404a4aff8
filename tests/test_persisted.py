"""Marts, ingest, extracts and streams: reruns, day ranges, restarts and round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tarmac.plans import activity, extracts, ignition, marts, violations
from tarmac.sources import text_archive
from tarmac.sources.schemas import EQUIP_LOGS
from tarmac.sources.sinks import replace_partitions
from tarmac.sources.tables import Tables, read_table
from tarmac.streaming import telemetry as st


def rows_of(df):
    return sorted(map(str, df.collect()))


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_turnaround_mart_rerun_and_backfill(spark, sf):
    out = scratch() + "/mart"
    t = Tables(spark, sf)
    first = rows_of(marts.turnaround_daily_marts(t.flights, t.aircraft, t.bays, out))
    again = rows_of(marts.turnaround_daily_marts(t.flights, t.aircraft, t.bays, out))
    assert first == again
    stored = rows_of(spark.read.parquet(out + "/visits").select(*marts.ta_plans.TURNAROUND_COLUMNS))
    assert stored == first
    # a backfill of two days from a table without those days' visits empties exactly them
    lo, hi = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
    thinned = t.flights.where(~F.to_date("on_block_time").between(lo, hi)
                              & ~F.to_date("off_block_time").between(lo, hi))
    marts.mart_backfill(thinned, t.aircraft, t.bays, out, lo, hi)
    after = spark.read.parquet(out + "/visits")
    assert after.where(F.col("day").between(lo, hi)).count() == 0
    outside = rows_of(after.where(~F.col("day").between(lo, hi)).select(*marts.ta_plans.TURNAROUND_COLUMNS))
    assert outside == [r for r in first if "2024, 3, 5)" not in r and "2024, 3, 6)" not in r]
    # restoring the days brings the table back to the full build
    marts.mart_backfill(t.flights, t.aircraft, t.bays, out, lo, hi)
    assert rows_of(spark.read.parquet(out + "/visits").select(*marts.ta_plans.TURNAROUND_COLUMNS)) == first


def test_otp_mart_replaces_only_its_days(spark, sf):
    out = scratch() + "/otp"
    flights = Tables(spark, sf).flights
    full = rows_of(marts.otp_daily_mart(flights, out))
    marts.otp_daily_mart(flights, out, "2024-03-10", "2024-03-10")
    assert rows_of(spark.read.parquet(out).select(*marts.OTP_COLUMNS)) == full


def test_json_extract_round_trip(spark, sf):
    t = Tables(spark, sf)
    direct = extracts.violation_report(t.violations, t.equipment, 2024)
    exported = extracts.violation_report_extract_job(spark, sf, 2024, out=scratch() + "/v")
    assert rows_of(direct) == rows_of(exported)


def _write_feed(df, folder, parts):
    """Write ``df`` as ``parts`` files of a feed folder, oldest arrival first."""
    os.makedirs(folder, exist_ok=True)
    secs = F.unix_micros(F.col("s_log_date").cast("timestamp"))
    edges = df.select(secs.alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *edges, None]
    written = []
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond &= secs > lo
        if hi is not None:
            cond &= secs <= hi
        tmp = scratch()
        df.where(cond).coalesce(1).write.parquet(tmp + "/s")
        (src,) = [f for f in os.listdir(tmp + "/s") if f.endswith(".parquet")]
        dst = os.path.join(folder, f"slice-{i:03d}.parquet")
        os.rename(os.path.join(tmp, "s", src), dst)
        written.append(dst)
    return written


def test_stream_restart_neither_loses_nor_repeats(spark, sf):
    logs = read_table(spark, sf, "equip_logs")
    folder = scratch()
    feed = folder + "/feed"
    staged = folder + "/all"
    files = _write_feed(logs, staged, 4)
    os.makedirs(feed)
    for f in files[:2]:
        os.rename(f, os.path.join(feed, os.path.basename(f)))
    st.ignition_hours_stream(spark, feed, folder + "/hours", folder + "/ckpt", max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(f, os.path.join(feed, os.path.basename(f)))
    st.ignition_hours_stream(spark, feed, folder + "/hours", folder + "/ckpt", max_files_per_trigger=1)
    got = st.read_ignition_hours(spark, folder + "/hours")
    assert rows_of(got) == rows_of(ignition.ignition_hours(logs).select(*got.columns))


def test_stream_counts_each_violation_once(spark, sf):
    v = read_table(spark, sf, "violations")
    folder = scratch()
    arrival = v.withColumnRenamed("log_date", "s_log_date")
    first, second = _write_feed(arrival, folder + "/stage", 2)
    feed = folder + "/feed"
    os.makedirs(feed)
    # the first half is delivered twice, in consecutive files
    copy = folder + "/copy.parquet"
    with open(first, "rb") as src, open(copy, "wb") as dst:
        dst.write(src.read())
    for i, f in enumerate([first, copy, second]):
        renamed = folder + f"/renamed-{i}.parquet"
        spark.read.parquet(f).withColumnRenamed("s_log_date", "log_date").coalesce(1) \
            .write.parquet(renamed)
        (part,) = [x for x in os.listdir(renamed) if x.endswith(".parquet")]
        os.rename(os.path.join(renamed, part), os.path.join(feed, f"slice-{i:03d}.parquet"))
    eq = read_table(spark, sf, "equipment")
    st.overspeed_counts_stream(spark, feed, folder + "/counts", folder + "/ckpt", max_files_per_trigger=1)
    got = st.read_overspeed_counts(spark, folder + "/counts", eq)
    assert rows_of(got) == rows_of(violations.overspeed_events(v, eq).select(*got.columns))


def test_late_first_delivery_is_kept_and_late_copy_counts_once(spark):
    # made-up telemetry: row 2 first arrives days behind row 1, whose copy comes last
    base = {f.name: None for f in EQUIP_LOGS.fields}
    def row(log_id, day, arrived):
        return dict(base, log_id=log_id, dev_id="GH_AP_XBFL_0001", operation_unit=4, type="Ig_ON ", duration=3600,
                    f_log_date=dt.datetime(2024, 3, day, 8), s_log_date=dt.datetime(2024, 3, arrived, 9),
                    assigned=0, activity_completed=1)
    folder = scratch()
    for rows in ([row(1, 5, 5)], [row(2, 2, 2)], [row(1, 5, 5), row(3, 5, 9)]):
        spark.createDataFrame(rows, EQUIP_LOGS).write.mode("append").parquet(folder + "/feed")
        st.ignition_hours_stream(spark, folder + "/feed", folder + "/hours", folder + "/ckpt")
    got = {(r["day"].day, r["hours"]) for r in st.read_ignition_hours(spark, folder + "/hours").collect()}
    assert got == {(2, 1.0), (5, 2.0)}


def telemetry_row(log_id, begun, arrived, kind="service", **values):
    """A made-up telemetry row of the device GH_AP_XBFL_0001, begun and received at hours of one day."""
    at = lambda hour: dt.datetime(2024, 3, 5, hour)
    return {**{f.name: None for f in EQUIP_LOGS.fields}, "log_id": log_id, "dev_id": "GH_AP_XBFL_0001", "operation_unit": 4,
            "type": kind, "duration": 3600, "f_log_date": at(begun), "s_log_date": at(arrived), "activity_completed": 1, **values}


def test_engine_hours_keep_only_the_rows_that_count(spark):
    # made-up telemetry: copies in one batch and in two, missing values, and a batch without engine rows
    on, no_place = telemetry_row(1, 8, 9, " Ig_ON"), telemetry_row(2, 9, 10, "ig_on", dev_id=None, operation_unit=None)
    other = [telemetry_row(3, 9, 10), telemetry_row(4, 9, 10, None), telemetry_row(5, 9, 10, "ig_on", duration=None)]
    folder = scratch()
    for rows in (other, [on, on, *other], [on, no_place]):
        spark.createDataFrame(rows, EQUIP_LOGS).write.mode("append").parquet(folder + "/feed")
        st.ignition_hours_stream(spark, folder + "/feed", folder + "/hours", folder + "/ckpt")
    got = {(r["airport"], r["dev_id"], r["hours"]) for r in st.read_ignition_hours(spark, folder + "/hours").collect()}
    assert got == {(4, "GH_AP_XBFL_0001", 1.0), (None, None, 1.0)}
    kept = spark.read.parquet(st.clean_rows(folder + "/hours"))
    assert sorted(r["log_id"] for r in kept.collect()) == [1, 2]
    assert set(kept.columns) == {"log_id", "operation_unit", "dev_id", "duration", "day", "batch"}


def test_replayed_batches_add_nothing(spark):
    table = lambda *rows: st.normalize_telemetry(spark.createDataFrame(list(rows), EQUIP_LOGS))
    out = scratch()
    first, second = table(telemetry_row(1, 8, 9, "ig_on")), table(telemetry_row(1, 8, 9, "ig_on"), telemetry_row(2, 9, 10, "ig_on"))
    for batch, rows in ((0, first), (1, second), (1, second)):
        new = st.append_new(rows, batch, out + "/rows", "log_id")
        assert [r["log_id"] for r in new.collect()] == [batch + 1]
        st.add_sums(new.select(F.lit(4).alias("airport"), "day", "dev_id", F.col("duration").alias("seconds")), batch, out)
    hours = lambda: [r["hours"] for r in st.read_ignition_hours(spark, out).collect()]
    assert hours() == [2.0]
    st.fold_sums(spark, out, "seconds")
    st.add_sums(spark.createDataFrame([(4, dt.date(2024, 3, 5), "GH_AP_XBFL_0001", 1800)],
                                      "airport int, day date, dev_id string, seconds long"), 2, out)
    assert hours() == [2.5]


def test_first_batch_joins_and_merges_nothing(spark):
    rows = spark.range(3).withColumnRenamed("id", "log_id")
    missing = st.stored_rows(spark, scratch() + "/none", "log_id long")
    for first in (rows.join(missing, "log_id", "left_anti"), rows.unionByName(missing)):
        plan = first._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Union" not in plan and "ExistingRDD" not in plan and "LogicalRDD" not in plan
        assert first.count() == 3
    assert missing.schema.simpleString() == "struct<log_id:bigint>" and missing.count() == 0


def test_device_board_in_any_order_of_arrival(spark):
    rows = [telemetry_row(1, 8, 9, " Ig_ON"), telemetry_row(2, 10, 11, "Movement", t_ref_id=" Drop2 ", activity_completed=0),
            telemetry_row(3, 7, 12, "ig_off"), telemetry_row(4, 9, 13, "movement", t_ref_id="Apron"),
            telemetry_row(5, 10, 10, "service", operation_name="FLE", flight_pk=7, activity_completed=0),
            telemetry_row(6, 12, 12, dev_id="BLOCK")]
    boards = []
    for order in ([0, 1, 2, 3, 4, 5], [4, 3, 2, 5, 1, 0, 4]):
        folder = scratch()
        for i in order:
            spark.createDataFrame([rows[i]], EQUIP_LOGS).write.mode("append").parquet(folder + "/feed")
            if i % 2:  # the stream stops and starts again from its checkpoint
                st.device_state_stream(spark, folder + "/feed", folder + "/board", folder + "/ckpt", max_files_per_trigger=1)
        st.device_state_stream(spark, folder + "/feed", folder + "/board", folder + "/ckpt", max_files_per_trigger=1)
        boards.append([tuple(r) for r in st.read_device_board(spark, folder + "/board").collect()])
    hour = lambda h: dt.datetime(2024, 3, 5, h)
    assert boards[0] == boards[1] == [("GH_AP_XBFL_0001", 5, "service", "FLE", 7, hour(10), True, "on", "Drop2", hour(13))]


def test_device_board_reads_only_its_columns(spark, capsys):
    # made-up telemetry: missing values, copies, and a last batch that tells nothing of any device
    rows = [telemetry_row(1, 8, 9, None), telemetry_row(2, 9, 10, "movement", t_ref_id="None"), telemetry_row(3, 11, 12, dev_id=None)]
    folder = scratch()
    for batch in (rows, [rows[1], rows[1]], [telemetry_row(4, 12, 13, dev_id="BLOCK")]):
        spark.createDataFrame(batch, EQUIP_LOGS).write.mode("append").parquet(folder + "/feed")
        query = st.device_state_stream(spark, folder + "/feed", folder + "/board", folder + "/ckpt")
    query.explain()
    plan = capsys.readouterr().out
    assert "s_log_date" in plan and "leg_size" not in plan and "flight_no" not in plan
    board = st.read_device_board(spark, folder + "/board").collect()
    assert [(r["dev_id"], r["log_id"], r["engine"], r["zone"], r["last_heard"].hour) for r in board] == [
        ("GH_AP_XBFL_0001", 2, None, None, 10)]


def test_text_archive_gives_back_every_value(spark, tmp_path):
    texts = [None, "", " a ", '"q", \\', "\\n\n\r\n", "\\\\N", "\\N", "\\E", "nan", "None", "é 日本", "#x", "\t", "a\\"]
    rows = [(i, t, dt.datetime(2024, 3, 1 + i % 3, 9, 0, 0, 123456 * (i % 2))) for i, t in enumerate(texts)]
    rows += [(99, "other month", dt.datetime(2024, 4, 1)), (None, "no time", None)]
    table, path = spark.createDataFrame(rows, "log_id long, note string, sta timestamp_ntz").coalesce(1), str(tmp_path / "archive")
    for _ in range(2):
        text_archive.write_text_archive(table, path, "sta")
    read = lambda *period: sorted(map(tuple, text_archive.read_text_archive(spark, path, table.schema, *period).collect()))
    assert read(2024, "03") == sorted(rows[:len(texts)])
    assert read("2024", 3, "01") == sorted(r for r in rows[:len(texts)] if r[2].day == 1)
    text_archive.write_text_archive(table.where("log_id = 99"), path, "sta")
    assert len(read(2024)) == len(texts) + 1
    period = text_archive.read_text_archive(spark, path, table.schema, 2024, 4)
    assert period._jdf.queryExecution().executedPlan().toString().count("PartitionFilters: [isnotnull(year") == 1


def test_full_rebuild_empties_days_that_lost_their_rows(spark):
    out = scratch() + "/table"
    rows = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 9))], "v int, day date")
    replace_partitions(rows, out, ["day"])
    assert [r["v"] for r in replace_partitions(rows.where("v = 1"), out, ["day"]).collect()] == [1]


def test_full_mart_rebuilds_empty_the_first_and_last_day(spark, sf):
    t, out = Tables(spark, sf), scratch()
    status = marts.pts_plans.build_status(t).withColumn("day", F.to_date("on_block_time"))
    visits = marts.ta_plans.turnaround_visits_daily(t.flights, t.aircraft, t.bays)
    days = [r["day"] for r in visits.select("day").distinct().orderBy("day").collect()]
    served = [r["day"] for r in status.where("day is not null").select("day").distinct().orderBy("day").collect()]
    inner = lambda name, ends: ~F.coalesce(F.to_date(name).isin(ends[0], ends[-1]), F.lit(False))
    flights = t.flights.where(inner("on_block_time", days) & inner("off_block_time", days))
    for some in (t.flights, flights):
        marts.turnaround_daily_marts(some, t.aircraft, t.bays, out + "/turnaround")
    for some in (status, status.where(inner("on_block_time", served))):
        marts.pts_daily_marts(some.drop("day"), out + "/pts")
    tables = {"turnaround": (days, ["visits", "body_flight", "by_body_type", "by_flight"]),
              "pts": (served, ["overall_share", "operation_share", "airline_timing", "flight_timing"])}
    for mart, (ends, names) in tables.items():
        for name in names:
            rows = spark.read.parquet(f"{out}/{mart}/{name}")
            assert rows.count() and rows.where(F.col("day").isin(ends[0], ends[-1])).count() == 0, name


def test_every_visit_side_votes_once(spark):
    ta = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).turn_activity
    rows = activity.activity_deadline_status(ta).join(activity.turnaround_visits(ta), "flight_pk", "left_semi")
    votes = activity.turn_status_card(ta).agg(F.sum("visits")).first()[0]
    assert votes == rows.select("flight_pk", "side").distinct().count()


def test_day_rebuilds_read_only_their_days(spark, sf, capsys):
    t, lo, hi = Tables(spark, sf), "2024-03-05", "2024-03-06"
    turnaround = marts.ta_plans.turnaround_visits_daily
    cases = [(turnaround(t.flights, t.aircraft, t.bays, lo, hi), turnaround(t.flights, t.aircraft, t.bays), "day"),
             (marts.pts_plans.build_status(t, lo, hi), marts.pts_plans.build_status(t), "on_block_time")]
    for some, everything, day in cases:
        expected = rows_of(everything.where(F.to_date(day).between(lo, hi)))
        assert expected and rows_of(some) == expected
        some.explain("formatted")
        assert "GreaterThanOrEqual(on_block_time,2024-03-05" in capsys.readouterr().out
