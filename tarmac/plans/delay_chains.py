"""Late arrivals traced back through an aircraft's earlier visits to where the delay began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import minutes_between
from ..operators.filters import scoped
from ..sources.tables import Tables

# Minutes behind schedule from which a visit counts as late.
LATE_MIN = 15
# Longest time between two visits that a delay is carried over, minutes.
CARRY_MIN = 24 * 60


def delay_chains(flights: DataFrame) -> DataFrame:
    """Each visit's place in a chain of late arrivals that follow an earlier late departure.

    A visit is carried if it comes late and the aircraft left its previous stand late, at most a day before.  A
    chain is a visit that isn't carried and the carried visits directly after it.  Visits of unknown aircraft are chains
    of their own, dealt by their ids, as they are many and have nothing to do with each other.
    """
    name = F.lower(F.trim("aircraft"))
    visits = flights.where("on_block_time is not null").select(
        "log_id", F.col("operation_unit").alias("airport"), "on_block_time", "off_block_time", "std",
        minutes_between("sta", "on_block_time").alias("late"),
        F.when(~name.isin("", "none", "nan"), name).alias("tail"))
    visits = visits.withColumn("tail", F.coalesce(F.concat(F.lit("aircraft "), "tail"),
                                                  F.concat(F.lit("visit "), F.col("log_id").cast("string"))))
    order = Window.partitionBy("tail").orderBy("on_block_time", "log_id")
    left_late = F.lag(minutes_between("std", "off_block_time")).over(order)
    between = minutes_between(F.lag("off_block_time").over(order), F.col("on_block_time"))
    known = F.col("tail").startswith("aircraft")
    carried = F.coalesce(known & (F.col("late") > LATE_MIN) & (left_late > LATE_MIN) & between.between(0, CARRY_MIN), F.lit(False))
    rows = visits.withColumns({"carried": carried, "left_late": left_late})
    rows = rows.withColumn("chain", F.sum((~F.col("carried")).cast("long")).over(order))
    chain = Window.partitionBy("tail", "chain").orderBy("on_block_time", "log_id")
    whole = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select(
        "log_id", "airport", "on_block_time", "carried",
        F.when(F.col("carried"), F.least("late", "left_late")).otherwise(0.0).alias("carried_min"),
        F.first("log_id").over(whole).alias("root_log_id"), F.first("airport").over(whole).alias("root_airport"),
        F.row_number().over(chain).cast("long").alias("position"), F.count(F.lit(1)).over(whole).alias("chain_visits"))


# ---------------------------------------------------------------- jobs

@scoped
def delay_chains_job(spark: SparkSession, path: str) -> DataFrame:
    return delay_chains(Tables(spark, path).flights)
