"""Turnaround service activity: deadlines, votes, night halts and delays.

Input is ``turn_activity``: one logged ground service on a visit with its
actual and expected times.  Each row is normalised to a side (arrival ``A``
or departure ``D``), judged against the latest expected time of its visit
and side, and the judgements are rolled up per visit, flight and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import minutes_between, whole_minutes
from ..operators.aggregates import adjacent_pair_vote, status_share, top_k
from ..operators.filters import scoped
from ..sources.tables import Tables

DIMS = ["flight_type", "bay_type", "body_type", "aircraft_type"]
VISIT_TIMES = ["sta", "std", "eta", "etd", "on_block_time", "off_block_time",
               "sensor_ata", "sensor_atd", "mgt"]


def activity_day():
    return F.to_date(F.coalesce("on_block_time", "sta"))


def visits_of(ta: DataFrame) -> DataFrame:
    """One row per visit (flight_pk) with any non-NULL value of its attributes."""
    return ta.groupBy("flight_pk").agg(
        F.any_value("airport_code", True).alias("airport"),
        F.any_value("airline", True).alias("airline"),
        *[F.any_value(c, True).alias(c) for c in VISIT_TIMES])


def activity_deadline_status(ta: DataFrame) -> DataFrame:
    """Normalise each row to side, flight and filled times; Ontime or Delay
    against the latest expected time of its visit and side."""
    side = F.coalesce(F.col("end_type"), F.lit("A"))
    step = F.when(F.col("side") == "D", F.lit(-1)).otherwise(F.lit(1))
    fill = lambda c, other: F.coalesce(F.col(c), F.timestamp_add("MINUTE", step, F.col(other)))
    df = ta.withColumn("side", side).withColumns({
        "airport": F.col("airport_code"),
        "day": activity_day(),
        "flight": F.when(F.col("side") == "A", F.col("arrival_flight"))
        .when(F.col("side") == "D", F.col("departure_flight")),
        "actual_effective": F.coalesce("activity_end_time", "activity_start_time"),
        "_expected_effective": F.coalesce("expected_end_time", "expected_start_time"),
        "actual_start": fill("activity_start_time", "activity_end_time"),
        "actual_end": fill("activity_end_time", "activity_start_time"),
        "expected_start": fill("expected_start_time", "expected_end_time"),
        "expected_end": fill("expected_end_time", "expected_start_time"),
    })
    # The deadline is an aggregate joined back rather than a window, so a
    # visit with very many rows is combined map-side and the join can be
    # split by adaptive skew handling instead of landing in one task.
    deadlines = df.groupBy("flight_pk", "side").agg(F.max("_expected_effective").alias("deadline"))
    df = df.join(deadlines, ["flight_pk", "side"], "left")
    return df.withColumn("status", F.when(F.col("actual_effective") <= F.col("deadline"), F.lit("Ontime"))
                         .otherwise(F.lit("Delay"))).drop("_expected_effective")


DEADLINE_COLUMNS = ["log_id", "flight_pk", "airport", "day", "airline", "side", "flight",
                    "operation_name", "activity_name", "actual_start", "actual_end",
                    "expected_start", "expected_end", "actual_effective", "deadline", "status"]


TIMELINE_COLUMNS = ["log_id", "flight_pk", "airport", "day", "airline", "side", "flight", "operation_name",
                    "activity_name", "actual_start", "actual_end", "expected_start", "expected_end", "status"]


def activity_timeline(status: DataFrame) -> DataFrame:
    """Gantt rows: each service's actual and expected interval with its status."""
    return status.select(*TIMELINE_COLUMNS)


def activity_latest(status: DataFrame) -> DataFrame:
    """One row per visit, operation and side: latest start/end and the status
    of the first row (earliest effective time, NULL last, then log id)."""
    order = F.struct(F.col("actual_effective").isNull(), F.col("actual_effective"), F.col("log_id"))
    first = F.min_by(F.struct("status", "airport", "day", "airline", "flight", "activity_name", *DIMS), order)
    return (status.groupBy("flight_pk", "operation_name", "side")
            .agg(F.max("actual_start").alias("latest_start"), F.max("actual_end").alias("latest_end"),
                 first.alias("_f"), F.count(F.lit(1)).alias("row_count"))
            .select("flight_pk", "operation_name", "side", "_f.airport", "_f.day", "_f.airline",
                    "_f.flight", "_f.activity_name", "latest_start", "latest_end", "_f.status",
                    "row_count", *[F.col(f"_f.{d}").alias(d) for d in DIMS]))


def activity_status_breakdown(latest: DataFrame, level: str = "activity") -> DataFrame:
    """Ontime/Delay share of activities.  ``level``: ``activity`` (per
    activity name, aircraft dimensions and side), ``overall`` (per side) or
    ``flight`` (per activity name, dimensions and side, by airline and flight)."""
    keys = {"activity": ["airport", "day", "activity_name", *DIMS, "side"],
            "overall": ["airport", "day", "side"],
            "flight": ["airport", "day", "airline", "flight", "activity_name", *DIMS, "side"]}[level]
    return status_share(latest, keys, "status", count_name="activities")


def night_halt_visits(ta: DataFrame) -> DataFrame:
    v = visits_of(ta)
    sched = whole_minutes("sta", "std")
    actual = whole_minutes("on_block_time", "off_block_time")
    next_day = lambda a, b: F.to_date(b) == F.date_add(F.to_date(a), 1)
    return v.select(
        "flight_pk", "airport", "airline", sched.alias("ground_sched_min"),
        actual.alias("ground_actual_min"), "mgt",
        F.coalesce(next_day("sta", "std") & (sched > F.col("mgt")), F.lit(False)).alias("night_halt_sched"),
        F.coalesce(next_day("on_block_time", "off_block_time") & (actual > F.col("mgt")),
                   F.lit(False)).alias("night_halt_actual"))


def turnaround_visits(ta: DataFrame) -> DataFrame:
    v = visits_of(ta)
    same_day = (F.col("on_block_time").isNotNull() & F.col("off_block_time").isNotNull()
                & (F.to_date("on_block_time") == F.to_date("off_block_time")))
    overnight = ((F.to_date("std") == F.date_add(F.to_date("sta"), 1))
                 & (whole_minutes("sta", "std") <= F.col("mgt")))
    reason = (F.when(same_day, F.lit("same_day"))
              .when(F.coalesce(overnight, F.lit(False)), F.lit("overnight")))
    return (v.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("flight_pk", "airport", activity_day().alias("day"), "airline", "reason"))


def selected_visits(ta: DataFrame, visit_set: str) -> DataFrame:
    if visit_set == "turnaround":
        return turnaround_visits(ta).select("flight_pk")
    if visit_set == "night_halt":
        return night_halt_visits(ta).where("night_halt_sched").select("flight_pk")
    raise ValueError(f"unknown visit set {visit_set!r}")


def vote_order() -> list:
    """Row order of the adjacent-pair vote: effective time, operation, row id."""
    return [F.col("actual_effective").asc_nulls_last(), F.col("operation_name").asc_nulls_first(),
            F.col("log_id")]


def turn_status_card(ta: DataFrame, visit_set: str = "turnaround", vote: str = "consecutive") -> DataFrame:
    """Daily Ontime/Delay share per side of the selected visits.

    ``vote='consecutive'`` gives each visit and side one vote by the
    adjacent-pair rule and counts visits; ``vote='rows'`` counts the
    activity rows by their own status instead."""
    rows = activity_deadline_status(ta).join(selected_visits(ta, visit_set), "flight_pk", "left_semi")
    if vote == "rows":
        return status_share(rows, ["airport", "day", "side"], "status", count_name="visits")
    # A visit votes once, on the earliest airport and day among its rows of that side.
    votes = adjacent_pair_vote(rows, ["flight_pk", "side"], vote_order(), "status", "status")
    place = (rows.groupBy("flight_pk", "side").agg(F.min(F.struct("day", "airport")).alias("_place"))
             .select("flight_pk", "side", "_place.day", "_place.airport"))
    return status_share(votes.join(place, ["flight_pk", "side"]), ["airport", "day", "side"], "status",
                        count_name="visits")


def turn_status_breakdown(ta: DataFrame, visit_set: str = "turnaround", level: str = "airline") -> DataFrame:
    """Ontime/Delay share of flights, one vote per flight number.  ``level``:
    ``airline`` shares per airline, dimensions and side; ``flight`` per
    flight number, dimensions and side."""
    rows = activity_deadline_status(ta).join(selected_visits(ta, visit_set), "flight_pk", "left_semi")
    group = {"airline": ["airline"], "flight": ["flight"]}[level]
    keys = ["airport", "day", *group, *DIMS, "side"]
    voters = [*keys, "flight"] if level == "airline" else keys
    votes = adjacent_pair_vote(rows, voters, vote_order(), "status", "status")
    return status_share(votes, keys, "status", count_name="flights")


# Status polarity: ``legacy`` counts a service as on time when
# expected - actual <= 0 (so late is on time), as the reported figures do;
# ``corrected`` counts it on time when actual <= expected.  NULL is Delay.
POLARITIES = ("legacy", "corrected")


def on_time(expected, actual, polarity: str = "legacy"):
    """Ontime/Delay of ``actual`` against ``expected`` under a polarity."""
    if polarity not in POLARITIES:
        raise ValueError(f"unknown polarity {polarity!r}")
    ok = (F.col(expected) <= F.col(actual)) if polarity == "legacy" else (F.col(actual) <= F.col(expected))
    return F.when(ok, F.lit("Ontime")).otherwise(F.lit("Delay"))


def activity_endpoint_status(ta: DataFrame, polarity: str = "legacy") -> DataFrame:
    judge = lambda exp, act: on_time(exp, act, polarity)
    df = ta.select(F.col("airport_code").alias("airport"), activity_day().alias("day"), "operation_name",
                   F.explode(F.array(
                       F.struct(F.lit("start").alias("endpoint"),
                                judge("expected_start_time", "activity_start_time").alias("status")),
                       F.struct(F.lit("end").alias("endpoint"),
                                judge("expected_end_time", "activity_end_time").alias("status")))).alias("e"))
    df = df.select("airport", "day", "operation_name", "e.endpoint", "e.status")
    return status_share(df, ["airport", "day", "operation_name", "endpoint"], "status")


def activity_duration_totals(ta: DataFrame) -> DataFrame:
    keys = ["airport", "day", "airline", "arrival_flight", "departure_flight", "bay_type",
            "flight_type", "body_type", "operation_name"]
    return (ta.withColumns({"airport": F.col("airport_code"), "day": activity_day()})
            .groupBy(*keys).agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum(minutes_between("activity_start_time", "activity_end_time")).alias("total_actual_min"),
                F.sum(minutes_between("expected_start_time", "expected_end_time")).alias("total_expected_min")))


def flight_delay_card(ta: DataFrame, polarity: str = "legacy") -> DataFrame:
    """Distinct visits on time or delayed per side.  The arrival side tests
    actual <= target; the departure side follows ``polarity``."""
    v = visits_of(ta)
    arr_actual = F.coalesce("on_block_time", "sensor_ata")
    arr_target = F.coalesce("eta", "sta")
    dep_actual = F.coalesce("off_block_time", "sensor_atd")
    dep_target = F.coalesce("etd", "std")
    ontime = lambda ok: F.when(ok, F.lit("Ontime")).otherwise(F.lit("Delay"))
    df = v.select("flight_pk", "airport", activity_day().alias("day"), F.explode(F.array(
        F.struct(F.lit("A").alias("side"), ontime(arr_actual <= arr_target).alias("status")),
        F.struct(F.lit("D").alias("side"),
                 ontime((dep_target <= dep_actual) if polarity == "legacy" else (dep_actual <= dep_target))
                 .alias("status")))).alias("s"))
    return (df.groupBy("airport", "day", F.col("s.side").alias("side"), F.col("s.status").alias("status"))
            .agg(F.count_distinct("flight_pk").alias("visits")))


def split_delay_code(c="delay_code"):
    """``'74-Pax boarding'`` gives code ``74`` and reason ``Pax boarding``."""
    dc = F.col(c)
    pos = F.instr(dc, "-")
    code = F.trim(F.when(pos > 0, F.substring(dc, 1, pos - 1)).otherwise(dc))
    reason = F.when(pos > 0, F.trim(F.expr(f"substring({c}, instr({c}, '-') + 1)")))
    return code, reason


def delay_reason_breakdown(ta: DataFrame, level: str = "airline") -> DataFrame:
    """Distinct delayed arrival flights per delay code and reason, airline
    and dimensions; ``level='flight'`` also splits by arrival flight."""
    code, reason = split_delay_code()
    keys = ["airport", "day", "airline", *DIMS, "code", "reason"]
    if level == "flight":
        keys.insert(3, "arrival_flight")
    return (ta.where(F.col("delay_code").isNotNull())
            .withColumns({"airport": F.col("airport_code"), "day": activity_day(),
                          "code": code, "reason": reason})
            .groupBy(*keys).agg(F.count_distinct("arrival_flight").alias("flights")))


def delay_code_activity_counts(ta: DataFrame) -> DataFrame:
    # deadlines are taken over all rows of a visit and side, then the rows
    # with a delay code and an anchor side are kept
    rows = activity_deadline_status(ta).where(F.col("delay_code").isNotNull() & F.col("end_type").isNotNull())
    keys = ["airport", "day", "delay_code", "flight", "side", "status", *DIMS]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("activities"))


def delay_code_list(flights: DataFrame, ta: DataFrame) -> DataFrame:
    code, reason = split_delay_code()
    both = (flights.select("delay_code", F.lit(True).alias("_flight"))
            .unionByName(ta.select("delay_code", F.lit(False).alias("_flight")))
            .where(F.col("delay_code").isNotNull()))
    return (both.withColumns({"code": code, "reason": reason}).groupBy("code", "reason")
            .agg(F.count_if("_flight").alias("flights"), F.count_if(~F.col("_flight")).alias("service_rows")))


def equipment_usage_breakdown(ta: DataFrame, level: str = "type") -> DataFrame:
    """Distinct visits served per equipment and visit dimensions.  ``level``:
    ``type`` (per equipment, airline, body type, bay type, ownership and
    category, with distinct devices), ``device`` (per device as well) or
    ``detail`` (one row per service row with its equipment name)."""
    equipment = F.trim("equipment")
    keys = ["airport", "day", "equipment", "airline", "body_type", "bay_type",
            "ownership_category", "equipment_category"]
    rows = ta.withColumns({
        "airport": F.col("airport_code"), "day": activity_day(),
        "equipment": F.when(equipment.isNull() | (equipment == ""), F.col("operation_name")).otherwise(equipment)})
    if level == "detail":
        return rows.select("log_id", "flight_pk", *keys, "dev_id", "operation_name",
                           "activity_start_time", "activity_end_time")
    if level == "device":
        keys = [*keys, "dev_id"]
    return rows.groupBy(*keys).agg(F.count_distinct("flight_pk").alias("visits"),
                                   F.count_distinct("dev_id").alias("devices"))


def equipment_usage_top(breakdown: DataFrame, k: int = 5) -> DataFrame:
    usage = breakdown.groupBy("airport", "day", "equipment").agg(F.sum("visits").alias("usage"))
    return top_k(usage, ["airport", "day"], "usage", k, tie="equipment").select(
        "airport", "day", F.col("rank").cast("int"), "equipment", "usage")


# ---------------------------------------------------------------- jobs

def _ta(spark, path):
    return Tables(spark, path).turn_activity


@scoped
def activity_deadline_status_job(spark: SparkSession, path: str) -> DataFrame:
    return activity_deadline_status(_ta(spark, path)).select(*DEADLINE_COLUMNS)


@scoped
def activity_timeline_job(spark: SparkSession, path: str) -> DataFrame:
    return activity_timeline(activity_deadline_status(_ta(spark, path)))


@scoped
def activity_latest_job(spark: SparkSession, path: str) -> DataFrame:
    return activity_latest(activity_deadline_status(_ta(spark, path))).drop(*DIMS)


@scoped
def activity_status_breakdown_job(spark: SparkSession, path: str) -> DataFrame:
    return activity_status_breakdown(activity_latest(activity_deadline_status(_ta(spark, path))))


@scoped
def night_halt_visits_job(spark: SparkSession, path: str) -> DataFrame:
    return night_halt_visits(_ta(spark, path))


@scoped
def turnaround_visits_job(spark: SparkSession, path: str) -> DataFrame:
    return turnaround_visits(_ta(spark, path))


@scoped
def turn_status_card_job(spark: SparkSession, path: str, visit_set: str = "turnaround") -> DataFrame:
    return turn_status_card(_ta(spark, path), visit_set)


@scoped
def turn_status_breakdown_job(spark: SparkSession, path: str, visit_set: str = "turnaround") -> DataFrame:
    return turn_status_breakdown(_ta(spark, path), visit_set)


@scoped
def activity_endpoint_status_job(spark: SparkSession, path: str) -> DataFrame:
    return activity_endpoint_status(_ta(spark, path))


@scoped
def activity_duration_totals_job(spark: SparkSession, path: str) -> DataFrame:
    return activity_duration_totals(_ta(spark, path))


@scoped
def flight_delay_card_job(spark: SparkSession, path: str) -> DataFrame:
    return flight_delay_card(_ta(spark, path))


@scoped
def delay_reason_breakdown_job(spark: SparkSession, path: str) -> DataFrame:
    return delay_reason_breakdown(_ta(spark, path))


@scoped
def delay_code_activity_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return delay_code_activity_counts(_ta(spark, path))


def delay_code_list_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return delay_code_list(t.flights, t.turn_activity)


@scoped
def equipment_usage_breakdown_job(spark: SparkSession, path: str) -> DataFrame:
    return equipment_usage_breakdown(_ta(spark, path))


@scoped
def equipment_usage_top_job(spark: SparkSession, path: str) -> DataFrame:
    return equipment_usage_top(equipment_usage_breakdown(_ta(spark, path)))
