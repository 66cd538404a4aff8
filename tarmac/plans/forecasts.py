"""Forecasts learned from past operations: when an aircraft leaves its stand, and how many devices an hour needs.

A model is a Spark ML pipeline, fitted on what was over before a split time, saved, and loaded
again for later visits.  Its features are known when the forecast is made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import minutes_between
from ..operators.joins import join_aircraft
from ..session import work_path
from ..sources.tables import Tables
from .equipment import equipment_hourly_demand

# Minutes left until the scheduled departure below which a visit runs ever later: a turnaround takes its time.
TIGHT_MIN = (0, 15, 30, 45, 60, 90)
# Minutes of delay beyond which a visit teaches nothing about usual ground time.
USUAL_DELAY_MIN = 240
GROUPS = ["airport", "airline", "body_type", "flight_type"]


def off_block_features(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """What is known of a visit when it arrives: its schedule, its own delay and who it is.

    Visits without a scheduled departure, an on-block time or a later off-block time are left out.
    """
    rows = flights.where(F.col("std").isNotNull() & (F.col("off_block_time") > F.col("on_block_time")))
    left = minutes_between("on_block_time", "std")
    late = F.coalesce(minutes_between("sta", "on_block_time"), F.lit(0.0))
    known = lambda c: F.concat(F.lit("is "), F.coalesce(F.col(c).cast("string"), F.lit("unknown")))
    return (join_aircraft(rows, aircraft).withColumns({
        "airport": F.col("operation_unit"), "body_type": F.col("ac_body_type")})
        .select("log_id", "airport", "airline", "std", "on_block_time", "off_block_time",
                minutes_between("std", "off_block_time").alias("delay"),
                *[F.greatest(F.lit(0.0), m - left).alias(f"tight_{m}") for m in TIGHT_MIN],
                F.greatest(F.lit(0.0), F.least(late, F.lit(180.0))).alias("late"),
                *[known(c).alias(f"{c}_name") for c in GROUPS]))


def fit_off_block(visits: DataFrame, split) -> PipelineModel:
    """Learn the delay of departures from the visits that had left before ``split``."""
    past = visits.where((F.col("off_block_time") < F.lit(str(split)).cast("timestamp_ntz"))
                        & (F.abs("delay") <= USUAL_DELAY_MIN))
    names, codes = [f"{c}_name" for c in GROUPS], [f"{c}_code" for c in GROUPS]
    figures = [f"tight_{m}" for m in TIGHT_MIN] + ["late"]
    return Pipeline(stages=[
        StringIndexer(inputCols=names, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=[f"{c}_flags" for c in GROUPS], handleInvalid="keep"),
        VectorAssembler(inputCols=figures + [f"{c}_flags" for c in GROUPS], outputCol="features"),
        LinearRegression(labelCol="delay", featuresCol="features", regParam=10.0, elasticNetParam=0.0),
    ]).fit(past)


def forecast_off_block(visits: DataFrame, model: PipelineModel, split) -> DataFrame:
    """Forecast departures of the visits that arrived at ``split`` or later, at least a minute after arrival."""
    later = visits.where(F.col("on_block_time") >= F.lit(str(split)).cast("timestamp_ntz"))
    seconds = F.round(F.col("prediction") * 60).cast("long")
    forecast = F.greatest(F.timestamp_add("SECOND", seconds, F.col("std")),
                          F.timestamp_add("MINUTE", F.lit(1), F.col("on_block_time")))
    return model.transform(later).select("log_id", "airport", "airline", "std", "on_block_time", "off_block_time",
                                         forecast.alias("predicted_off_block"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean square error in minutes of the forecast beside that of the schedule: (visits, forecast, schedule)."""
    rms = lambda c: F.sqrt(F.avg(F.pow(minutes_between("off_block_time", c), F.lit(2))))
    return forecasts.agg(F.count(F.lit(1)).alias("visits"), rms("predicted_off_block").alias("forecast"),
                         rms("std").alias("schedule"))


# Hours before and after an hour whose scheduled arrivals and departures tell its demand.
NEARBY_HOURS = (-2, -1, 0, 1, 2)


def hourly_schedule(flights: DataFrame) -> DataFrame:
    """Scheduled arrivals and departures near each hour: (airport, day, hour, and one column for each of them)."""
    moves = F.explode(F.array(F.struct(F.lit("arr").alias("kind"), F.col("sta").alias("at")),
                              F.struct(F.lit("dep").alias("kind"), F.col("std").alias("at"))))
    counts = (flights.select(F.col("operation_unit").alias("airport"), moves.alias("m")).where("m.at is not null")
              .groupBy("airport", F.date_trunc("hour", "m.at").alias("at"), "m.kind").agg(F.count(F.lit(1)).alias("n")))
    near = (counts.withColumn("step", F.explode(F.array(*[F.lit(h) for h in NEARBY_HOURS])))
            .withColumn("at", F.timestamp_add("HOUR", -F.col("step"), F.col("at"))))
    figures = [F.coalesce(F.sum(F.when((F.col("kind") == kind) & (F.col("step") == step), F.col("n"))), F.lit(0))
               .alias(f"{kind}_{i}") for kind in ("arr", "dep") for i, step in enumerate(NEARBY_HOURS)]
    return near.groupBy("airport", F.to_date("at").alias("day"), F.hour("at").alias("hour")).agg(*figures)


SCHEDULE_FIGURES = [f"{kind}_{i}" for kind in ("arr", "dep") for i in range(len(NEARBY_HOURS))]


def demand_features(demand: DataFrame, schedule: DataFrame, first, last) -> DataFrame:
    """Every hour from the first day of ``demand`` to ``last``, for each airport and device type seen before ``first``.

    ``usual`` is the mean number of devices at that hour before ``first``.  Each schedule figure is scaled by how many
    devices of the type went with one such movement before ``first``.  Only ``devices``, the number
    in use, comes from telemetry of later days.
    """
    day = lambda d: F.lit(str(d)[:10]).cast("date")
    before = demand.where(F.col("day") < day(first))
    begin = before.agg(F.min("day")).first()[0] or first
    days = (dt.date.fromisoformat(str(first)[:10]) - dt.date.fromisoformat(str(begin)[:10])).days
    totals = before.groupBy("airport", "device_type").agg(F.sum("devices").alias("in_all"))
    usual = before.groupBy("airport", "device_type", "hour").agg(F.sum("devices").alias("at_hour"))
    grid = (totals.withColumn("day", F.explode(F.sequence(day(begin), day(last))))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).join(usual, ["airport", "device_type", "hour"], "left")
            .join(schedule, ["airport", "day", "hour"], "left").na.fill(0, ["at_hour", *SCHEDULE_FIGURES]))
    moves = (schedule.where(F.col("day") < day(first)).groupBy("airport")
             .agg(*[F.sum(c).alias(f"all_{c}") for c in SCHEDULE_FIGURES]))
    scaled = [F.coalesce(F.col(c) * F.col("in_all") / F.nullif(F.col(f"all_{c}"), F.lit(0)), F.lit(0.0)).alias(c)
              for c in SCHEDULE_FIGURES]
    return (grid.join(moves, "airport", "left")
            .join(demand.select("airport", "day", "hour", "device_type", "devices"),
                  ["airport", "day", "hour", "device_type"], "left")
            .select("airport", "day", "hour", "device_type", F.coalesce("devices", F.lit(0)).alias("devices"),
                    (F.col("at_hour") / F.lit(float(max(days, 1)))).alias("usual"), *scaled))


def fit_demand(hours: DataFrame, first) -> PipelineModel:
    """Learn how demand follows the schedule from the hours before the day ``first``."""
    past = hours.where(F.col("day") < F.lit(str(first)[:10]).cast("date"))
    return Pipeline(stages=[
        VectorAssembler(inputCols=["usual", *SCHEDULE_FIGURES], outputCol="features"),
        LinearRegression(labelCol="devices", featuresCol="features", regParam=0.01, elasticNetParam=0.0),
    ]).fit(past)


def forecast_demand(hours: DataFrame, model: PipelineModel, first) -> DataFrame:
    """The number of devices that each hour from the day ``first`` on is expected to need."""
    later = hours.where(F.col("day") >= F.lit(str(first)[:10]).cast("date"))
    return model.transform(later).select("airport", "day", F.col("hour").cast("int").alias("hour"), "device_type", "devices",
                                         F.greatest("prediction", F.lit(0.0)).alias("forecast"), "usual")


def demand_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean square error of the forecast beside that of the usual number: (hours, forecast, usual)."""
    rms = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("devices"), F.lit(2))))
    return forecasts.agg(F.count(F.lit(1)).alias("hours"), rms("forecast").alias("forecast"), rms("usual").alias("usual"))


# ---------------------------------------------------------------- jobs

def equipment_demand_forecast_job(spark: SparkSession, path: str, first, last, out: str | None = None) -> DataFrame:
    """Fit on the days before ``first``, save model and errors under ``out``, and forecast the days up to ``last``."""
    t, out = Tables(spark, path), out or work_path(spark, "forecasts", "demand", unique=True)
    hours = demand_features(equipment_hourly_demand(t.equip_logs, t.flights), hourly_schedule(t.flights), first, last)
    hours.write.mode("overwrite").parquet(f"{out}/hours")
    hours = spark.read.schema(hours.schema).parquet(f"{out}/hours")
    fit_demand(hours, first).write().overwrite().save(f"{out}/model")
    forecasts = forecast_demand(hours, PipelineModel.load(f"{out}/model"), first)
    demand_errors(forecasts).write.mode("overwrite").json(f"{out}/errors")
    return forecasts.drop("usual")


def off_block_forecast_job(spark: SparkSession, path: str, split, out: str | None = None) -> DataFrame:
    """Fit on the visits before ``split``, save model and errors under ``out``, and forecast the later visits."""
    t, out = Tables(spark, path), out or work_path(spark, "forecasts", "off_block", unique=True)
    visits = off_block_features(t.flights, t.aircraft)
    fit_off_block(visits, split).write().overwrite().save(f"{out}/model")
    forecasts = forecast_off_block(visits, PipelineModel.load(f"{out}/model"), split)
    forecast_errors(forecasts).write.mode("overwrite").json(f"{out}/errors")
    return forecasts
