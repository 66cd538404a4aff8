"""Operators on time intervals: unions, points within them, and how many hold at once.

All of them split a key's rows by time, so a device or stand with a large share of all
rows is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import day_start
from ..session import shared_dir
from .joins import bounded_broadcast

HOUR_MICROS = 3_600_000_000
# Lengths of time buckets: each level's is four times the one before, up to about thirty years.
LEVELS = 11
SHORTEST_BUCKET_S = 900


def micros(ts: Column | str) -> Column:
    """A wall-clock time as whole microseconds."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col(ts) if isinstance(ts, str) else ts)


def cut_by_day(rows: DataFrame, start: str, end: str) -> DataFrame:
    """One row for each ``day`` that [start, end) has time on, with the interval cut to it."""
    days = F.sequence(F.to_date(start), F.to_date(end))
    cut = rows.where(F.col(end) > F.col(start)).withColumn("day", F.explode(days))
    opens, closes = day_start("day"), day_start(F.date_add("day", 1))
    return (cut.withColumns({start: F.greatest(F.col(start), opens), end: F.least(F.col(end), closes)})
            .where(F.col(end) > F.col(start)))


def _joined(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The union of each group's intervals, found in order of their starts."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = rows.withColumn("_opens", F.coalesce((F.col(start) > reached).cast("int"), F.lit(1)))
    numbered = opened.withColumn("_spell", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_spell").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_spell")


def merge_overlaps(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """The union of each group's intervals: (keys, start, end), one row for each spell.

    Intervals that overlap or touch belong to one spell.  They are first cut and merged
    by the hour, so a group of very many rows spreads over tasks; then only the merged pieces
    come together.  Intervals without length or with a null end are left out.
    """
    hour = lambda ts: F.floor(micros(ts) / HOUR_MICROS)
    edge = lambda n: F.timestamp_add("HOUR", n, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    pieces = (rows.where(F.col(end) > F.col(start)).select(*keys, start, end)
              .withColumn("_hour", F.explode(F.sequence(hour(start), hour(end))))
              .withColumns({start: F.greatest(F.col(start), edge(F.col("_hour"))),
                            end: F.least(F.col(end), edge(F.col("_hour") + 1))})
              .where(F.col(end) > F.col(start)))
    return _joined(_joined(pieces, [*keys, "_hour"], start, end).drop("_hour"), keys, start, end)


def _bucket(ts: str, level: Column) -> Column:
    return F.floor(micros(ts) / (F.lit(SHORTEST_BUCKET_S * 1_000_000) * F.pow(F.lit(4), level)))


def points_within(points: DataFrame, intervals: DataFrame, keys: list[str], point: str,
                  start: str, end: str) -> DataFrame:
    """Pairs of a point and an interval of the same ``keys`` with start <= point < end.

    An interval lies in the one or two buckets of the shortest length that is no shorter than itself, and a
    point looks into its bucket of each length.  So rows of one key meet only near each other in time.
    Other column names of the two tables must differ.
    """
    length = F.greatest(F.timestamp_diff("SECOND", start, end), F.lit(1)) / F.lit(float(SHORTEST_BUCKET_S))
    level = F.least(F.greatest(F.ceil(F.log(length) / F.log(F.lit(4.0))), F.lit(0)), F.lit(LEVELS - 1)).cast("int")
    held = (intervals.where(F.col(end) > F.col(start)).withColumn("_level", level)
            .withColumn("_bucket", F.explode(F.sequence(_bucket(start, F.col("_level")), _bucket(end, F.col("_level"))))))
    asked = (points.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
             .withColumn("_bucket", _bucket(point, F.col("_level"))))
    return (asked.join(held, [*keys, "_level", "_bucket"])
            .where((F.col(start) <= F.col(point)) & (F.col(point) < F.col(end))).drop("_level", "_bucket"))


def peak_overlap(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """How many of a group's intervals hold at once at most: (keys, peak, peak_start, peak_min).

    An interval holds from its start up to but not including its end.  ``peak_start`` is the first moment with
    that number and ``peak_min`` the minutes spent at it in all.  Starts and ends
    at one moment are added up before they are put in order.
    """
    ends = F.explode(F.array(F.struct(F.col(start).alias("_at"), F.lit(1).alias("_change")),
                             F.struct(F.col(end).alias("_at"), F.lit(-1).alias("_change"))))
    steps = (rows.where(F.col(end) > F.col(start)).select(*keys, ends.alias("_e")).select(*keys, "_e.*")
             .groupBy(*keys, "_at").agg(F.sum("_change").alias("_change")))
    order = Window.partitionBy(*keys).orderBy("_at")
    levels = steps.select(*keys, "_at", F.sum("_change").over(order).alias("_level"),
                          (micros(F.lead("_at").over(order)) - micros("_at")).alias("_micros"))
    return (levels.where("_level > 0").groupBy(*keys, "_level")
            .agg(F.min("_at").alias("_at"), F.sum("_micros").alias("_micros"))
            .groupBy(*keys).agg(F.max(F.struct("_level", "_at", "_micros")).alias("_top"))
            .select(*keys, F.col("_top._level").alias("peak"), F.col("_top._at").alias("peak_start"),
                    (F.col("_top._micros") / 60_000_000.0).alias("peak_min")))


def _numbered(rows: DataFrame, keys: list[str], time: str, key: str, name: str) -> DataFrame:
    """Number each group's rows from 1 by ``time``: within days first, then over the days' counts."""
    rows = rows.withColumn("_day", F.to_date(time))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("_n"))
               .select(*keys, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier")))
    within = F.row_number().over(Window.partitionBy(*keys, "_day").orderBy(time, key))
    return (rows.withColumn(name, within).join(bounded_broadcast(earlier), [*keys, "_day"])
            .withColumn(name, F.col(name) + F.col("_earlier")).drop("_day", "_earlier"))


def fewest_lanes(rows: DataFrame, keys: list[str], key: str, start: str, end: str) -> DataFrame:
    """Deal each group's intervals to as few lanes as can hold them: adds ``lane`` (from 1) and ``lanes``.

    If at most n intervals hold at once, the k-th to end is over before the (k + n)-th begins and hands its lane
    to it.  So two numberings and a join find every handover, and each interval looks up where its lane began in
    steps that double in length.  No task sees a whole group.  ``keys`` and ``key`` must not be null and ``key`` not repeat;
    intervals without length or with a null end are left out.
    """
    shared_dir(rows.sparkSession)  # names the folder for checkpoints
    rows = rows.where(F.col(end) > F.col(start))
    lanes = (peak_overlap(cut_by_day(rows.select(*keys, start, end), start, end), [*keys, "day"], start, end)
             .groupBy(*keys).agg(F.max("peak").alias("lanes")))
    held = _numbered(_numbered(rows, keys, start, key, "_begun"), keys, end, key, "_ended")
    held = held.join(bounded_broadcast(lanes), keys).checkpoint()
    handed = held.select(*keys, (F.col("_ended") + F.col("lanes")).alias("_begun"), F.col("_begun").alias("_from"))
    links = (held.select(*keys, "_begun", "lanes").join(handed, [*keys, "_begun"], "left")
             .withColumn("_from", F.coalesce("_from", "_begun")).checkpoint())
    while not links.where("_from > lanes").isEmpty():
        further = links.select(*keys, F.col("_begun").alias("_from"), F.col("_from").alias("_further"))
        links = links.join(further, [*keys, "_from"]).drop("_from").withColumnRenamed("_further", "_from").checkpoint()
    return (held.join(links.select(*keys, "_begun", F.col("_from").alias("lane")), [*keys, "_begun"])
            .select(*rows.columns, F.col("lane").cast("long").alias("lane"), "lanes"))
