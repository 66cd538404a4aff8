"""Daily reporting marts: persisted per airport and day, rebuildable per day.

Each mart is a set of Parquet tables partitioned by ``airport`` and
``day``.  A build writes through :func:`replace_partitions`, so rebuilding
a day (or a range of days) replaces exactly those partitions and never
appends duplicates.  One job covers every airport and day: the date is a
key of the data, not a loop on the driver.  Range readers filter on the
partition columns, so only the stored days in range are read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import round_even
from ..session import work_path
from ..sources.sinks import export_jdbc, replace_partitions
from ..sources.tables import Tables
from . import otp as otp_plans
from . import pts as pts_plans
from . import turnaround as ta_plans

PARTITIONS = ["airport", "day"]

OTP_COLUMNS = ["airport", "day", "log_id", "airline", "flight_number_arrival",
               "flight_number_departure", "terminal", "origin_class", "destination_class",
               "body_guess", "a0", "a15", "d0", "d15", "arr_hour", "dep_hour", "iso_week", "month"]

def _day_range(df: DataFrame, lo, hi) -> DataFrame:
    if lo is not None:
        df = df.where(F.col("day") >= F.lit(str(lo)).cast("date"))
    if hi is not None:
        df = df.where(F.col("day") <= F.lit(str(hi)).cast("date"))
    return df


def _ints(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({n: F.col(n).cast("int") for n in names})


# ---------------------------------------------------------------- OTP mart

def otp_daily_mart(flights: DataFrame, out: str, lo=None, hi=None,
                   jdbc_url: str | None = None, jdbc_table: str | None = None,
                   jdbc_properties: dict | None = None) -> DataFrame:
    """Stage one OTP fact row per visit and persist it per airport and day.

    ``lo``/``hi`` limit the rebuild to a day range; the days in range are
    replaced, the others stay.  With ``jdbc_url`` the published rows are
    also appended to a reporting database table.
    """
    staged = otp_plans.otp_stage(flights)
    staged = _ints(staged, "a0", "a15", "d0", "d15", "arr_hour", "dep_hour", "iso_week", "month")
    staged = _day_range(staged.select(*OTP_COLUMNS), lo, hi)
    published = replace_partitions(staged, out, PARTITIONS, lo, hi)
    if jdbc_url:
        export_jdbc(published, jdbc_url, jdbc_table or "otp_daily", jdbc_properties)
    return published


# ---------------------------------------------------------- turnaround marts

def turnaround_daily_marts(flights: DataFrame, aircraft: DataFrame, bays: DataFrame,
                           out: str, lo=None, hi=None) -> DataFrame:
    """Persist the four turnaround tables (sub-folders ``visits``,
    ``body_flight``, ``by_body_type`` and ``by_flight`` of ``out``); returns
    the per-visit rows of the rebuilt days.

    The per-visit table is written first and read back, and the three
    aggregates (count and mean per body type and flight type, the body-type
    summary with its all-flights row, and the per-flight means) are derived
    from the stored copy, so the flights scan and joins run once.
    """
    visits = ta_plans.turnaround_visits_daily(flights, aircraft, bays, lo, hi)
    stored = replace_partitions(visits, f"{out}/visits", PARTITIONS, lo, hi)
    replace_partitions(ta_plans.turnaround_body_flight(stored), f"{out}/body_flight",
                       PARTITIONS, lo, hi)
    replace_partitions(ta_plans.turnaround_by_body_type(stored), f"{out}/by_body_type",
                       PARTITIONS, lo, hi)
    replace_partitions(ta_plans.turnaround_by_flight(stored), f"{out}/by_flight",
                       PARTITIONS, lo, hi)
    return stored.select(*ta_plans.TURNAROUND_COLUMNS)


def mart_backfill(flights: DataFrame, aircraft: DataFrame, bays: DataFrame,
                  out: str, lo, hi) -> DataFrame:
    """Rebuild the turnaround marts for the inclusive day range ``[lo, hi]``.

    The whole flights table is the input, so a visit on a day in range can
    use block times from neighbouring days; only the range's partitions
    are replaced.
    """
    return turnaround_daily_marts(flights, aircraft, bays, out, lo, hi)


def mart_turnaround_range(spark: SparkSession, mart: str, airport: int | None, lo, hi) -> DataFrame:
    """Stored per-visit turnaround rows of one airport over ``[lo, hi]``."""
    df = spark.read.parquet(f"{mart}/visits")
    if airport is not None:
        df = df.where(F.col("airport") == F.lit(int(airport)))
    return _day_range(df, lo, hi).select(*ta_plans.TURNAROUND_COLUMNS)


# ------------------------------------------------------ service-schedule marts

def pts_daily_marts(status: DataFrame, out: str, lo=None, hi=None) -> DataFrame:
    """Persist the four service-schedule tables (sub-folders ``overall_share``,
    ``operation_share``, ``airline_timing`` and ``flight_timing`` of ``out``);
    returns the overall shares.

    The judged services are persisted once and every report is derived
    from that copy.
    """
    spark = status.sparkSession
    judged = status.withColumn("day", F.to_date("on_block_time"))
    judged = _day_range(judged, lo, hi)
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    overall = replace_partitions(pts_plans.pts_overall_share(judged), f"{out}/overall_share",
                                 PARTITIONS, lo, hi)
    replace_partitions(pts_plans.pts_operation_share(judged), f"{out}/operation_share",
                       PARTITIONS, lo, hi)
    replace_partitions(pts_plans.pts_airline_timing(judged), f"{out}/airline_timing",
                       PARTITIONS, lo, hi)
    replace_partitions(pts_plans.pts_flight_timing(judged), f"{out}/flight_timing",
                       PARTITIONS, lo, hi)
    judged.unpersist()
    return overall.select("airport", "day", "measure", "status", "n", "total", "pct")


def mart_pts_share_range(spark: SparkSession, mart: str, airport: int, lo, hi,
                         operations=None) -> DataFrame:
    """Mean stored daily service shares over ``[lo, hi]`` and over bays."""
    df = spark.read.parquet(f"{mart}/operation_share").where(F.col("airport") == F.lit(int(airport)))
    df = _day_range(df, lo, hi)
    if operations is not None:
        df = df.where(F.col("operation").isin(*operations))
    keys = ["bay_type", "flight_type", "body_type", "destination_class", "operation",
            "measure", "status"]
    return df.groupBy(*keys).agg(round_even(F.avg("n"), 1).alias("mean_n"),
                                 round_even(F.avg("pct"), 1).alias("mean_pct"))


def mart_pts_timing_range(spark: SparkSession, mart: str, airport: int, lo, hi,
                          operation: str, level: str = "airline") -> DataFrame:
    """One operation's stored daily timings over ``[lo, hi]``, averaged per
    airline; ``level='flight'`` lists the stored per-flight rows instead."""
    if level == "flight":
        df = (spark.read.parquet(f"{mart}/flight_timing")
              .where((F.col("airport") == F.lit(int(airport))) & (F.col("operation") == F.lit(operation))))
        return _day_range(df, lo, hi).select(
            "day", "airline", "flight_number_departure", "to_airport_iata_code", "start_status", "services",
            *pts_plans.TIMING_VALUES)
    df = (spark.read.parquet(f"{mart}/airline_timing")
          .where((F.col("airport") == F.lit(int(airport))) & (F.col("operation") == F.lit(operation))))
    df = _day_range(df, lo, hi)
    return df.groupBy("airline", "start_status").agg(
        F.sum("services").cast("long").alias("services"),
        *[round_even(F.avg(v), 1).alias(v) for v in pts_plans.TIMING_VALUES])


# ---------------------------------------------------------------- jobs

def _mart_dir(spark: SparkSession, name: str, out: str | None) -> str:
    return out or work_path(spark, "marts", name, unique=True)


def otp_daily_mart_job(spark: SparkSession, path: str, out: str | None = None,
                       lo=None, hi=None) -> DataFrame:
    """Build the OTP mart from the tables under ``path`` (all days by default)."""
    return otp_daily_mart(Tables(spark, path).flights, _mart_dir(spark, "otp", out), lo, hi)


def turnaround_daily_marts_job(spark: SparkSession, path: str, out: str | None = None,
                               lo=None, hi=None) -> DataFrame:
    t = Tables(spark, path)
    return turnaround_daily_marts(t.flights, t.aircraft, t.bays,
                                  _mart_dir(spark, "turnaround", out), lo, hi)


def mart_backfill_job(spark: SparkSession, path: str, lo, hi, out: str | None = None) -> DataFrame:
    """Backfill the turnaround marts for the days from ``lo`` to ``hi``."""
    t = Tables(spark, path)
    return mart_backfill(t.flights, t.aircraft, t.bays, _mart_dir(spark, "turnaround", out), lo, hi)


def pts_daily_marts_job(spark: SparkSession, path: str, out: str | None = None,
                        lo=None, hi=None) -> DataFrame:
    status = pts_plans.build_status(Tables(spark, path), lo, hi)
    return pts_daily_marts(status, _mart_dir(spark, "pts", out), lo, hi)


def mart_turnaround_range_job(spark: SparkSession, path: str, airport: int | None = None,
                              lo=None, hi=None, mart: str | None = None) -> DataFrame:
    """Build the turnaround mart from ``path`` (unless ``mart`` is given) and
    read the stored rows of ``airport`` (all when None) over ``[lo, hi]``."""
    if mart is None:
        mart = _mart_dir(spark, "turnaround", None)
        turnaround_daily_marts_job(spark, path, mart)
    return mart_turnaround_range(spark, mart, airport, lo, hi)


def mart_pts_share_range_job(spark: SparkSession, path: str, airport: int = 4,
                             lo=None, hi=None, operations=None,
                             mart: str | None = None) -> DataFrame:
    if mart is None:
        mart = _mart_dir(spark, "pts", None)
        pts_daily_marts_job(spark, path, mart)
    return mart_pts_share_range(spark, mart, airport, lo, hi, operations)


def mart_pts_timing_range_job(spark: SparkSession, path: str, airport: int = 4,
                              lo=None, hi=None, operation: str = "FLE",
                              mart: str | None = None) -> DataFrame:
    if mart is None:
        mart = _mart_dir(spark, "pts", None)
        pts_daily_marts_job(spark, path, mart)
    return mart_pts_timing_range(spark, mart, airport, lo, hi, operation)
