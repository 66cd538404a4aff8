"""Lookups against dimension tables.

Dimensions are broadcast only after their size has been checked
against bounds; a dimension above them is joined with an ordinary
shuffle join (and AQE may still convert it at run time).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import REGISTRATION_AIRPORT, col

# Largest dimension we are willing to ship to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it is within both bounds.

    Rows and the lengths of their values are added up in one parallel pass each time, so a
    dimension that has grown since the last call is noticed.  Larger ones stay
    shuffle-joined.
    """
    length = {"string": F.octet_length, "binary": F.octet_length}
    nested = ("array", "map", "struct")
    sizes = [length.get(f.dataType.typeName(), (lambda c: F.octet_length(F.to_json(F.struct(c))))
                        if f.dataType.typeName() in nested else lambda c: F.lit(8))(F.col(f"`{f.name}`")) for f in df.schema]
    size = F.sum(sum((F.coalesce(s, F.lit(0)) for s in sizes), F.lit(0)).cast("long"))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def aircraft_keys(aircraft: DataFrame) -> DataFrame:
    """One row per lookup key of the airframe master.

    Each airframe is reachable by ``H:<hexcode>`` and by ``R:<registration
    without dashes>``; when several airframes share a key the lowest hex
    code wins, so a lookup never multiplies rows.
    """
    attrs = F.struct("body_type", "aircraft_type")
    by_hex = aircraft.select(F.concat(F.lit("H:"), "hexcode").alias("ac_key"),
                             "hexcode", attrs.alias("a"))
    by_reg = aircraft.select(
        F.concat(F.lit("R:"), F.replace("reg_no", F.lit("-"), F.lit(""))).alias("ac_key"),
        "hexcode", attrs.alias("a"))
    return (by_hex.unionByName(by_reg).where(F.col("ac_key").isNotNull())
            .groupBy("ac_key").agg(F.min_by("a", "hexcode").alias("a"))
            .select("ac_key", F.col("a.body_type").alias("ac_body_type"),
                    F.col("a.aircraft_type").alias("ac_aircraft_type")))


def flight_aircraft_key(airport="operation_unit", hexcode="aircraft",
                        registration="aircraft_registration_arrival"):
    """Key into :func:`aircraft_keys` for a visit: registration at the
    registration airport, hex code elsewhere."""
    return (F.when(col(airport) == REGISTRATION_AIRPORT,
                   F.concat(F.lit("R:"), F.replace(col(registration), F.lit("-"), F.lit(""))))
            .otherwise(F.concat(F.lit("H:"), col(hexcode))))


def join_aircraft(flights: DataFrame, aircraft: DataFrame, airport="operation_unit") -> DataFrame:
    """Left lookup adding ``ac_body_type`` and ``ac_aircraft_type`` (raw values)."""
    keys = bounded_broadcast(aircraft_keys(aircraft))
    return (flights.withColumn("ac_key", flight_aircraft_key(airport))
            .join(keys, "ac_key", "left").drop("ac_key"))


def join_bay_type(df: DataFrame, bays: DataFrame, airport="airport", bay="bay",
                  out="bay_type") -> DataFrame:
    """Add the stand's bay type for (airport, bay); unknown stands are Remote."""
    dim = bounded_broadcast(bays.select(F.col("airport_id").alias("_bt_airport"),
                                        F.col("name").alias("_bt_bay"),
                                        F.col("bay_type").alias("_bt_type")))
    cond = (col(airport) == F.col("_bt_airport")) & (col(bay) == F.col("_bt_bay"))
    return (df.join(dim, cond, "left")
            .withColumn(out, F.coalesce(F.col("_bt_type"), F.lit("Remote")))
            .drop("_bt_airport", "_bt_bay", "_bt_type"))


def equipment_master(equipment: DataFrame) -> DataFrame:
    """Device master with identical repeated rows counted once."""
    return equipment.dropDuplicates(["dev_id"])


def active_handler_airlines(handlers: DataFrame, entity=None) -> DataFrame:
    """Active, undeleted airline mappings, optionally of one handler."""
    h = handlers.where((F.col("status") == 1) & (F.col("is_deleted") == 0)
                       & (F.col("airline_deleted") == 0))
    if entity is not None:
        h = h.where(F.col("entity_id") == entity)
    return h


def align_metrics(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Put several aggregates side by side on their keys; a figure that one lacks is NULL.

    Each frame has one row per key and figures of its own.  They are stacked and grouped once,
    instead of one outer join after the other; NULL keys meet each other.
    """
    figures = [c for frame in frames for c in frame.columns if c not in keys]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in figures])


def join_route_cities(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``from_city`` and ``to_city`` for the origin and destination codes.

    Both lookups are inner, so a visit whose code is NULL or unknown is
    dropped; the airport list is broadcast after its size check."""
    cities = bounded_broadcast(airports.select("iata_code", "city"))
    frm = cities.select(F.col("iata_code").alias("from_airport_iata_code"), F.col("city").alias("from_city"))
    to = cities.select(F.col("iata_code").alias("to_airport_iata_code"), F.col("city").alias("to_city"))
    return df.join(frm, "from_airport_iata_code", "inner").join(to, "to_airport_iata_code", "inner")


def classify_flights(flights: DataFrame, bays: DataFrame, handler_two_airline: str | None = None,
                     handler_nine_airlines: tuple[str, ...] = ()) -> DataFrame:
    """Add the classes the reports group by: ``airport``, Metro/Non-Metro
    ``origin_class`` and ``destination_class``, ``terminal`` (1C/1D as T1,
    NULL as DISABLED), stand ``bay_type`` (else Remote), the reported
    ``flight_type`` (Domestic at the domestic-only airports) and the ground
    ``handler`` of the airline."""
    from ..functions.columns import handler_id, reporting_flight_type, route_class, terminal
    df = flights.withColumn("airport", F.col("operation_unit"))
    df = join_bay_type(df, bays)
    return df.withColumns({
        "origin_class": route_class("from_airport_iata_code"),
        "destination_class": route_class("to_airport_iata_code"),
        "terminal": terminal("terminal_arrival"),
        "flight_type": reporting_flight_type("airport", "flight_type"),
        "handler": handler_id("airline", handler_two_airline, handler_nine_airlines),
    })
