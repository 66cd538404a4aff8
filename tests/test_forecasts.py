"""Forecasts beat the schedule and the usual number, and know nothing of what happens later."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tarmac.plans import equipment, forecasts, input_audit
from tarmac.sources.tables import Tables

SPLIT = "2024-03-22"


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


def test_off_block_forecast(spark, tables, tmp_path):
    found = forecasts.off_block_forecast_job(spark, tables.path, SPLIT, out=str(tmp_path)).collect()
    errors = spark.read.json(str(tmp_path / "errors")).first()
    assert errors["visits"] == len(found) >= 1000 and errors["forecast"] < 0.9 * errors["schedule"]
    assert all(r["predicted_off_block"] > r["on_block_time"] for r in found)

    # other departures of the visits that are forecast, made up for the test
    later = F.col("on_block_time") >= F.lit(SPLIT).cast("timestamp_ntz")
    changed = tables.flights.withColumns(
        {c: F.when(later, F.timestamp_add("HOUR", F.lit(7), F.coalesce(c, "on_block_time"))).otherwise(F.col(c))
         for c in ("off_block_time", "etd", "atd", "sensor_atd", "belt_first_bag", "belt_last_bag")}
        | {"delay_code": F.when(later, "x").otherwise(F.col("delay_code"))})
    visits = forecasts.off_block_features(changed, tables.aircraft)
    again = forecasts.forecast_off_block(visits, PipelineModel.load(str(tmp_path / "model")), SPLIT)
    again = {r["log_id"]: r["predicted_off_block"] for r in again.collect()}
    assert all(again[r["log_id"]] == r["predicted_off_block"] for r in found)


def test_demand_forecast(spark, tables, tmp_path):
    found = forecasts.equipment_demand_forecast_job(spark, tables.path, SPLIT, "2024-03-31", out=str(tmp_path))
    demand = equipment.equipment_hourly_demand(tables.equip_logs, tables.flights)
    before = F.col("day") < F.lit(SPLIT).cast("date")
    assert found.count() == 240 * demand.where(before).select("airport", "device_type").distinct().count()
    assert found.where("forecast is null or forecast < 0").count() == 0
    used = found.join(demand.select("airport", "day", "hour", "device_type", F.col("devices").alias("seen")),
                      ["airport", "day", "hour", "device_type"], "left")
    assert used.where("devices != coalesce(seen, 0)").count() == 0
    errors = spark.read.json(str(tmp_path / "errors")).first()
    assert errors["forecast"] < 0.95 * errors["usual"]

    schedule = forecasts.hourly_schedule(tables.flights)
    blind = forecasts.demand_features(demand.where(before), schedule, SPLIT, "2024-03-31")
    blind = forecasts.forecast_demand(blind, PipelineModel.load(str(tmp_path / "model")), SPLIT)
    key = lambda r: (r["airport"], r["day"], r["hour"], r["device_type"])
    assert {key(r): r["forecast"] for r in blind.collect()} == {key(r): r["forecast"] for r in found.collect()}


def test_no_history_gives_no_forecast(spark, tables):
    none = equipment.equipment_hourly_demand(tables.equip_logs, tables.flights).limit(0)
    assert forecasts.demand_features(none, forecasts.hourly_schedule(tables.flights), SPLIT, "2024-03-31").count() == 0


def test_offending_rows_add_up_to_the_audit(spark):
    tables = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    counts = {(r["rule"], r["table_name"]): r["broken"] for r in input_audit.operations_input_audit(tables).collect()}
    rows = input_audit.offending_rows(tables).groupBy("rule", "table_name").agg(F.sum("rows")).collect()
    assert rows and {tuple(r)[:2]: r[2] for r in rows} == {k: n for k, n in counts.items() if n}
