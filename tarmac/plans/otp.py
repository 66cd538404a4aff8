"""On-time performance (OTP): punctuality flags and their aggregates.

A flag is 1 (on time) unless the actual time is later than the scheduled
time plus a margin of 0 or 15 minutes; a missing actual or scheduled time
counts as on time.  The block basis uses on/off-block times, the runway
basis landing and take-off times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (carrier, clean_text_columns, normalize_body_type,
                                 route_class, round_even, terminal)
from ..operators.filters import EVERYTHING, Scope
from ..operators.joins import join_aircraft
from ..sources.tables import Tables

FLAGS = ("a0", "a15", "d0", "d15")


# How a missing actual or scheduled time is counted: as on time (the
# reported figures), or left out of the means.
MISSING_POLICIES = ("on_time", "exclude")


def late_flag(actual, scheduled, margin_min: int, missing: str = "on_time"):
    """0 if ``actual`` is later than ``scheduled`` + margin, else 1.

    A NULL actual or scheduled time gives 1 with ``missing='on_time'`` and
    NULL (left out of averages) with ``missing='exclude'``."""
    limit = F.timestamp_add("MINUTE", F.lit(margin_min), F.col(scheduled)) if margin_min else F.col(scheduled)
    flag = F.when(F.col(actual) > limit, F.lit(0)).otherwise(F.lit(1))
    if missing == "exclude":
        return F.when(F.col(actual).isNotNull() & F.col(scheduled).isNotNull(), flag)
    return flag


def with_flags(df: DataFrame, arr: str, dep: str, prefix: str = "", missing: str = "on_time") -> DataFrame:
    return df.withColumns({
        f"{prefix}a0": late_flag(arr, "sta", 0, missing),
        f"{prefix}a15": late_flag(arr, "sta", 15, missing),
        f"{prefix}d0": late_flag(dep, "std", 0, missing),
        f"{prefix}d15": late_flag(dep, "std", 15, missing),
    })


def with_runway_times(df: DataFrame) -> DataFrame:
    return df.withColumns({"arr": F.coalesce("ata", "sensor_ata"),
                           "dep": F.coalesce("atd", "sensor_atd")})


def otp_flags(flights: DataFrame, missing: str = "on_time") -> DataFrame:
    """Both flag sets per visit."""
    df = with_flags(flights, "on_block_time", "off_block_time", missing=missing)
    df = with_flags(with_runway_times(df), "arr", "dep", prefix="r_", missing=missing)
    return df.select("log_id", F.col("operation_unit").alias("airport"),
                     *FLAGS, *[f"r_{f}" for f in FLAGS])


def block_basis(flights: DataFrame, missing: str = "on_time") -> DataFrame:
    """Visits with an on-block time, with day, terminal and block-basis flags."""
    df = flights.where(F.col("on_block_time").isNotNull())
    df = with_flags(df, "on_block_time", "off_block_time", missing=missing)
    return df.withColumns({"airport": F.col("operation_unit"),
                           "day": F.to_date("on_block_time"),
                           "terminal": terminal("terminal_arrival")})


def runway_basis(flights: DataFrame) -> DataFrame:
    """Visits with landing, take-off and STA, with runway-basis flags."""
    df = with_runway_times(flights).where(
        F.col("arr").isNotNull() & F.col("dep").isNotNull() & F.col("sta").isNotNull())
    df = with_flags(df, "arr", "dep")
    return df.withColumns({"airport": F.col("operation_unit"),
                           "terminal": terminal("terminal_arrival")})


def _pct_aggs(flags=FLAGS, coarse: bool = False):
    """100 times the mean flag; ``coarse`` first rounds the fraction to one
    decimal (half to even), giving steps of 10 as on live dashboards."""
    if coarse:
        return [(round_even(F.avg(f), 1) * F.lit(100.0)).alias(f"{f}_pct") for f in flags]
    return [(F.avg(f) * F.lit(100.0)).alias(f"{f}_pct") for f in flags]


def otp_by_airline(flights: DataFrame, coarse: bool = False, missing: str = "on_time") -> DataFrame:
    keys = ["airport", "day", "airline", "terminal"]
    return block_basis(flights, missing).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"), *_pct_aggs(coarse=coarse))


def otp_airport_average(flights: DataFrame) -> DataFrame:
    """Per terminal, the unweighted mean of airline scores, one row per metric."""
    by_airline = otp_by_airline(flights)
    means = by_airline.groupBy("airport", "day", "terminal").agg(
        *[F.avg(f"{f}_pct").alias(f) for f in FLAGS])
    return means.unpivot(["airport", "day", "terminal"], list(FLAGS), "metric", "score")


def body_type_of_visits(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add ``body_type`` (normalised) and ``aircraft_type`` from the airframe master."""
    df = join_aircraft(flights, aircraft)
    return (df.withColumn("body_type", normalize_body_type("ac_body_type"))
            .withColumn("aircraft_type", F.col("ac_aircraft_type"))
            .drop("ac_body_type", "ac_aircraft_type"))


def otp_by_body_type(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    df = block_basis(body_type_of_visits(flights, aircraft)).where(F.col("body_type").isNotNull())
    per_airline = df.groupBy("airport", "day", "terminal", "body_type", "airline").agg(*_pct_aggs())
    return per_airline.groupBy("airport", "day", "terminal", "body_type").agg(
        F.count(F.lit(1)).alias("airlines"),
        *[F.avg(f"{f}_pct").alias(f"{f}_pct") for f in FLAGS])


def otp_by_route_class(flights: DataFrame) -> DataFrame:
    """Arrival scores by origin class beside departure scores by destination class.

    Both sides are computed in one pass: each visit is unpivoted into its
    arrival (origin class) and departure (destination class) contributions,
    then a single aggregation with conditional counts pairs them on airline
    and class without a join.
    """
    df = block_basis(flights)
    sides = df.select(
        "airport", "day", "airline", "terminal",
        F.explode(F.array(
            F.struct(F.lit("A").alias("side"), route_class("from_airport_iata_code").alias("route_class"),
                     F.col("a0").alias("f0"), F.col("a15").alias("f15")),
            F.struct(F.lit("D").alias("side"), route_class("to_airport_iata_code").alias("route_class"),
                     F.col("d0").alias("f0"), F.col("d15").alias("f15")))).alias("s"))
    s = lambda n: F.col(f"s.{n}")
    is_a, is_d = s("side") == "A", s("side") == "D"
    return (sides.groupBy("airport", "day", "airline", "terminal", s("route_class").alias("route_class"))
            .agg(F.count_if(is_a).alias("arrivals"),
                 (F.avg(F.when(is_a, s("f0"))) * 100.0).alias("a0_pct"),
                 (F.avg(F.when(is_a, s("f15"))) * 100.0).alias("a15_pct"),
                 F.count_if(is_d).alias("departures"),
                 (F.avg(F.when(is_d, s("f0"))) * 100.0).alias("d0_pct"),
                 (F.avg(F.when(is_d, s("f15"))) * 100.0).alias("d15_pct")))


def otp_by_route_pair(flights: DataFrame) -> DataFrame:
    """Daily on-time percentages per airline and terminal, grouped by origin
    and destination class together (Metro to Non-Metro and so on)."""
    df = block_basis(flights).withColumns({
        "origin_class": route_class("from_airport_iata_code"),
        "destination_class": route_class("to_airport_iata_code")})
    keys = ["airport", "day", "airline", "terminal", "origin_class", "destination_class"]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), *_pct_aggs())


def otp_by_block_hour(flights: DataFrame) -> DataFrame:
    df = block_basis(flights).withColumn("hour", F.hour("on_block_time"))
    return df.groupBy("airport", "day", "airline", "terminal", "hour").agg(
        F.count(F.lit(1)).alias("flights"), *_pct_aggs())


def otp_by_movement_hour(flights: DataFrame) -> DataFrame:
    df = runway_basis(flights)
    sides = df.select("airport", "airline", "terminal", F.explode(F.array(
        F.struct(F.lit("A").alias("side"), F.hour("arr").alias("hour"),
                 F.col("a0").alias("f0"), F.col("a15").alias("f15")),
        F.struct(F.lit("D").alias("side"), F.hour("dep").alias("hour"),
                 F.col("d0").alias("f0"), F.col("d15").alias("f15")))).alias("s"))
    return (sides.groupBy("airport", "airline", "terminal",
                          F.col("s.side").alias("side"), F.col("s.hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.avg("s.f0").cast("double").alias("on_time_0"),
                 F.avg("s.f15").cast("double").alias("on_time_15")))


def otp_by_flight(flights: DataFrame, carrier_prefix: str | None = None) -> DataFrame:
    df = (runway_basis(flights).where(~F.col("terminal").isin("X", "Z"))
          .withColumn("carrier", carrier("flight_number_arrival")))
    if carrier_prefix:
        df = df.where(F.col("carrier").startswith(carrier_prefix))
    keys = ["airport", "airline", "carrier", "flight_number_arrival", "flight_number_departure",
            "terminal", "from_airport_iata_code", "to_airport_iata_code"]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), *_pct_aggs())


def otp_flight_daily(flights: DataFrame, airline: str, lo, hi) -> DataFrame:
    """One airline's per-day, per-flight-pair runway-basis history over [lo, hi]."""
    df = (runway_basis(flights.where(F.col("airline") == airline))
          .withColumn("day", F.to_date("arr"))
          .where(F.col("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
                 & ~F.col("terminal").isin("X", "Z")))
    keys = ["airport", "day", "flight_number_arrival", "flight_number_departure", "terminal"]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("flights"), *_pct_aggs())


def otp_delay_detail(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    df = body_type_of_visits(flights.where(F.col("on_block_time").isNotNull()), aircraft)
    minutes = lambda a, b: round_even(
        F.timestamp_diff("MICROSECOND", F.col(a), F.col(b)) / F.lit(60_000_000.0)).cast("long")
    return df.select(
        "log_id", F.col("operation_unit").alias("airport"), F.to_date("on_block_time").alias("day"),
        "airline", "flight_number_arrival", "flight_number_departure",
        terminal("terminal_arrival").alias("terminal"),
        route_class("from_airport_iata_code").alias("origin_class"),
        route_class("to_airport_iata_code").alias("destination_class"),
        "body_type",
        minutes("sta", "on_block_time").alias("arrival_delay_min"),
        minutes("std", "off_block_time").alias("departure_delay_min"))


def otp_stage(flights: DataFrame) -> DataFrame:
    """Per-visit OTP fact row: block-basis flags, classes, body guess, calendar parts."""
    df = block_basis(clean_text_columns(flights))
    return df.select(
        "airport", "day", "log_id", "airline", "flight_number_arrival", "flight_number_departure",
        "terminal",
        route_class("from_airport_iata_code").alias("origin_class"),
        route_class("to_airport_iata_code").alias("destination_class"),
        F.when(F.length("flight_number_arrival") == 6, F.lit("Narrow"))
        .otherwise(F.lit("TurboProp")).alias("body_guess"),
        *FLAGS,
        F.hour("on_block_time").alias("arr_hour"),
        F.hour("off_block_time").alias("dep_hour"),
        F.weekofyear("day").alias("iso_week"),
        F.month("day").alias("month"))


# ---------------------------------------------------------------- jobs

def otp_flags_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return otp_flags(scope.visits(Tables(spark, path).flights))


def otp_by_airline_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return otp_by_airline(scope.visits(Tables(spark, path).flights))


def otp_airport_average_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return otp_airport_average(scope.visits(Tables(spark, path).flights))


def otp_by_body_type_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    t = Tables(spark, path)
    return otp_by_body_type(scope.visits(t.flights), t.aircraft)


def otp_by_route_class_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return otp_by_route_class(scope.visits(Tables(spark, path).flights))


def otp_by_route_pair_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return otp_by_route_pair(scope.visits(Tables(spark, path).flights))


def otp_by_block_hour_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return otp_by_block_hour(scope.visits(Tables(spark, path).flights))


def otp_by_movement_hour_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    return otp_by_movement_hour(scope.visits(with_runway_times(Tables(spark, path).flights), "arr"))


def otp_by_flight_job(spark: SparkSession, path: str, carrier_prefix: str | None = None,
                      scope: Scope = EVERYTHING) -> DataFrame:
    return otp_by_flight(scope.visits(with_runway_times(Tables(spark, path).flights), "arr"), carrier_prefix)


def otp_flight_daily_job(spark: SparkSession, path: str, airline: str | None = None,
                         lo=None, hi=None) -> DataFrame:
    """Without parameters: the airline with most visits over the whole period."""
    flights = Tables(spark, path).flights
    if airline is None or lo is None or hi is None:
        rw = with_runway_times(flights).where("arr is not null")
        if airline is None:
            top = (rw.groupBy("airline").count()
                   .orderBy(F.desc("count"), F.asc("airline")).limit(1).collect())
            airline = top[0]["airline"] if top else ""
        bounds = rw.agg(F.min(F.to_date("arr")).alias("lo"), F.max(F.to_date("arr")).alias("hi")).first()
        lo = lo if lo is not None else bounds["lo"]
        hi = hi if hi is not None else bounds["hi"]
    return otp_flight_daily(flights, airline, lo, hi)


def otp_delay_detail_job(spark: SparkSession, path: str, scope: Scope = EVERYTHING) -> DataFrame:
    t = Tables(spark, path)
    return otp_delay_detail(scope.visits(t.flights), t.aircraft)
