"""Row selection and column shaping shared by the reports.

Every filter is a column predicate, so Catalyst pushes what it can into the
Parquet scan; empty or missing arguments leave a filter out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_columns(df: DataFrame, mapping: dict[str, str] | None = None,
                      constants: dict | None = None) -> DataFrame:
    """Select and rename columns (``{source: target}``; all columns when no
    mapping), lower-case the names and add constant columns."""
    cols = ([F.col(src).alias(dst.lower()) for src, dst in mapping.items()] if mapping
            else [F.col(c).alias(c.lower()) for c in df.columns])
    cols += [F.lit(v).alias(k.lower()) for k, v in (constants or {}).items()]
    return df.select(*cols)


def clean_missing(df: DataFrame, required: list[str] | None = None,
                  defaults: dict | None = None, markers=("", "None", "nan", "NaT")) -> DataFrame:
    """Missing-value text becomes NULL, rows missing a required value are
    dropped, and the remaining NULLs of the given columns take defaults."""
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    out = df.withColumns({c: F.when(F.col(c).isin(*markers), F.lit(None).cast("string"))
                          .otherwise(F.col(c)) for c in text})
    if required:
        out = out.na.drop(subset=list(required))
    if defaults:
        out = out.na.fill(defaults)
    return out


def filter_scope(df: DataFrame, airport: int | None = None, airport_col: str = "airport",
                 airlines: list[str] | None = None, airline_col: str = "airline",
                 flight_pattern: str | None = None, flight_col: str = "flight_number_arrival",
                 device_pattern: str | None = None, device_col: str = "dev_id") -> DataFrame:
    """Optional airport and airline-list filters, and patterns found anywhere in the text, in any case."""
    if airport is not None:
        df = df.where(F.col(airport_col) == F.lit(airport))
    if airlines:
        df = df.where(F.col(airline_col).isin(*airlines))
    if flight_pattern:
        df = df.where(F.col(flight_col).rlike(f"(?i){flight_pattern}"))
    if device_pattern:
        df = df.where(F.col(device_col).rlike(f"(?i){device_pattern}"))
    return df


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def in_range(name: str, lo, hi) -> Column:
    """The column lies in the half-open range ``[lo, hi)``; a None bound is open.
    NULL for a missing time."""
    above = F.col(name) >= _ts(lo) if lo is not None else F.col(name).isNotNull()
    return above & (F.col(name) < _ts(hi)) if hi is not None else above


def any_in_range(cols: list[str], lo, hi) -> Column:
    """Any of ``cols`` lies in the half-open range ``[lo, hi)``.  Made of plain
    comparisons, which reach the file scan."""
    return reduce(Column.__or__, [in_range(c, lo, hi) for c in cols])


def all_in_range(cols: list[str], lo, hi) -> Column:
    """All of ``cols`` lie in the half-open range ``[lo, hi)``."""
    return reduce(Column.__and__, [in_range(c, lo, hi) for c in cols])


def filter_date_range(df: DataFrame, cols: list[str], lo, hi, mode: str = "any") -> DataFrame:
    """Rows with any (or all) listed timestamps within the inclusive days ``[lo, hi]``.

    A None bound is open; without bounds every row stays.
    """
    if lo is None and hi is None:
        return df
    lo_d = None if lo is None else dt.date.fromisoformat(str(lo))
    hi_d = None if hi is None else dt.date.fromisoformat(str(hi)) + dt.timedelta(days=1)
    test = any_in_range if mode == "any" else all_in_range
    return df.where(test(cols, lo_d, hi_d))


def filter_days(df: DataFrame, lo=None, hi=None) -> DataFrame:
    """Rows whose ``day`` lies between two days, both included; an unset one is open."""
    edge = lambda day: F.lit(str(day)).cast("date")
    df = df if lo is None else df.where(F.col("day") >= edge(lo))
    return df if hi is None else df.where(F.col("day") <= edge(hi))


def filter_operating_day(df: DataFrame, cols: list[str], as_of, days_back: int = 0) -> DataFrame:
    """Rows with any listed timestamp on the day of ``as_of`` or up to
    ``days_back`` days before it.  ``as_of`` is an argument, never the clock."""
    day = (as_of.date() if isinstance(as_of, dt.datetime) else dt.date.fromisoformat(str(as_of)[:10]))
    return df.where(any_in_range(cols, day - dt.timedelta(days=days_back), day + dt.timedelta(days=1)))


@dataclass(frozen=True)
class Scope:
    """What a report covers: one airport, some airlines, flights and devices whose names
    match a regular expression, and the days from ``lo`` to ``hi``.  Unset parts cover all."""

    airport: int | None = None
    airlines: tuple[str, ...] = ()
    flight: str | None = None
    device: str | None = None
    lo: str | dt.date | None = None
    hi: str | dt.date | None = None

    def visits(self, flights: DataFrame, time: str = "on_block_time") -> DataFrame:
        """The visits in scope; ``time`` tells their day.  Devices play no part."""
        rows = filter_scope(flights, self.airport, "operation_unit", list(self.airlines), flight_pattern=self.flight)
        return filter_date_range(rows, [time], self.lo, self.hi)

    def telemetry(self, equip_logs: DataFrame) -> DataFrame:
        """The telemetry in scope, by its activity's start.  Airlines and flights play no part."""
        rows = filter_scope(equip_logs, self.airport, "operation_unit", device_pattern=self.device)
        return filter_date_range(rows, ["f_log_date"], self.lo, self.hi)

    def report(self, rows: DataFrame) -> DataFrame:
        """The rows in scope of a finished report, by its own columns.

        Figures stay those of the whole report.  Where the report is grouped by a column, Spark moves the
        condition below the grouping, down to the scan.
        """
        given = {"airport": self.airport, "airline": self.airlines, "flight_number_arrival": self.flight,
                 "dev_id": self.device, "day": self.lo or self.hi}
        lacking = [c for c, value in given.items() if value and c not in rows.columns]
        if lacking:
            raise ValueError(f"this report can't be scoped by {', '.join(lacking)}")
        rows = filter_scope(rows, self.airport, airlines=list(self.airlines), flight_pattern=self.flight,
                            device_pattern=self.device)
        return filter_days(rows, self.lo, self.hi)

    def events(self, violations: DataFrame) -> DataFrame:
        """The device events in scope, by their start.  Airlines and flights play no part."""
        rows = filter_scope(violations, self.airport, device_pattern=self.device)
        return filter_date_range(rows, ["start_time"], self.lo, self.hi)


EVERYTHING = Scope()


def scoped(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a report's job take a ``scope``; it then returns the report's rows in scope."""
    @wraps(job)
    def run(*args, scope: Scope = EVERYTHING, **kwargs) -> DataFrame:
        return scope.report(job(*args, **kwargs))
    return run


# Activity selections used by the equipment and service-schedule reports.
SERVICE_PRESETS = ("pts", "served", "served_strict", "assigned")


def filter_service_activity(equip_logs: DataFrame, preset: str = "assigned") -> DataFrame:
    """Assigned telemetry rows under a named selection.

    ``pts``: not ETT/PCA/CAR/PCG nor ``ac:`` operations, and longer than 30 s
    or a CHO/CHF service; ``served``: at least 30 s and not PCG;
    ``served_strict``: also not ETT nor ``ac:``; ``assigned``: nothing more.
    """
    if preset not in SERVICE_PRESETS:
        raise ValueError(f"unknown preset {preset!r}")
    op = F.col("operation_name")
    df = equip_logs.where(F.col("assigned") == 1)
    if preset == "pts":
        return df.where(~op.isin("ETT", "PCA", "CAR", "PCG") & ~op.startswith("ac:")
                        & ((F.col("duration") > 30) | op.isin("CHO", "CHF")))
    if preset in ("served", "served_strict"):
        df = df.where((F.col("duration") >= 30) & ~op.eqNullSafe("PCG"))
    if preset == "served_strict":
        df = df.where(~op.eqNullSafe("ETT") & ~F.coalesce(op.startswith("ac:"), F.lit(False)))
    return df


# Ways of filling in missing or implausible block times.
BLOCK_TIME_PRESETS = ("bay", "turnaround", "sensor")
# A stand stay of at least this many hours is taken as a bad off-block time.
BAY_REPAIR_HOURS = 48


def repair_block_times(df: DataFrame, preset: str, on: str = "block_on", off: str = "block_off") -> DataFrame:
    """Add repaired on- and off-block times ``on`` and ``off``.

    ``bay``: on = on-block, else ATA, sensor ATA, STA; off = off-block, else
    ATD, sensor ATD, STD; a stay of 48 h or more ends at the first of sensor
    ATD and ATD that is later than ``on``.  ``turnaround``: off = off-block,
    else ATD minus 5 minutes.  ``sensor``: block time, else sensor time.
    """
    if preset not in BLOCK_TIME_PRESETS:
        raise ValueError(f"unknown preset {preset!r}")
    if preset == "bay":
        df = df.withColumns({on: F.coalesce("on_block_time", "ata", "sensor_ata", "sta"),
                             off: F.coalesce("off_block_time", "atd", "sensor_atd", "std")})
        later = lambda c: F.when(F.col(c) > F.col(on), F.col(c))
        too_long = F.timestamp_diff("SECOND", F.col(on), F.col(off)) >= BAY_REPAIR_HOURS * 3600
        return df.withColumn(off, F.when(too_long, F.coalesce(later("sensor_atd"), later("atd"), F.col(off)))
                             .otherwise(F.col(off)))
    if preset == "turnaround":
        return df.withColumns({on: F.col("on_block_time"),
                               off: F.coalesce(F.col("off_block_time"),
                                               F.timestamp_add("MINUTE", F.lit(-5), F.col("atd")))})
    return df.withColumns({on: F.coalesce("on_block_time", "sensor_ata"),
                           off: F.coalesce("off_block_time", "sensor_atd")})
