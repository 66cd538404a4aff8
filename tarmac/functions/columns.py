"""Scalar column expressions used across the analytics.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metro airports: an origin or destination in this list is "Metro".
METRO_AIRPORTS = ("HYD", "DEL", "BLR", "BOM", "PNQ", "CCU", "MAA")

# Airports whose flight type is always reported as Domestic.
DOMESTIC_ONLY_AIRPORTS = (4, 13)

# Airports that take landing and take-off times from the runway sensor.
SENSOR_RUNWAY_AIRPORTS = (4, 13)

# The airport where aircraft are matched by registration instead of hex code,
# where the planned bay is the allocated bay, and where remote terminals
# F, X and Z are left out of stand occupancy.
REGISTRATION_AIRPORT = 22

# Text values that stand for a missing value.
SENTINELS = ("", "None", "nan")
SENTINELS_WITH_NAT = ("", "None", "nan", "NaT")

MINUTE_MICROS = 60_000_000.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c, sentinels=SENTINELS) -> Column:
    """Sentinel text (``''``, ``'None'``, ``'nan'``) becomes NULL."""
    c = col(c)
    return F.when(c.isin(*sentinels), F.lit(None).cast("string")).otherwise(c)


def clean_text_columns(df, names=None, sentinels=SENTINELS):
    """Apply :func:`null_sentinel` to the given (default: all) string columns."""
    names = names or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({n: null_sentinel(n, sentinels) for n in names})


def minutes_between(a, b) -> Column:
    """Exact fractional minutes from ``a`` to ``b`` (negative when b < a)."""
    return F.timestamp_diff("MICROSECOND", col(a), col(b)) / F.lit(MINUTE_MICROS)


def whole_minutes(a, b) -> Column:
    """Whole minutes from ``a`` to ``b``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", col(a), col(b))


def floor_minutes(a, b) -> Column:
    """Floor of the elapsed seconds / 60 (so -90 s gives -2)."""
    return F.floor(F.timestamp_diff("SECOND", col(a), col(b)) / F.lit(60)).cast("long")


def add_minutes(ts, minutes) -> Column:
    """``ts`` plus a (possibly fractional or negative) number of minutes."""
    micros = F.round(col(minutes) * F.lit(MINUTE_MICROS)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, col(ts))


def round_even(x, digits: int = 0) -> Column:
    """Round half to even."""
    return F.bround(col(x).cast("double"), digits)


def terminal(c="terminal_arrival") -> Column:
    """1C and 1D are terminal T1; a missing terminal is DISABLED."""
    c = col(c)
    return (F.when(c.isNull(), F.lit("DISABLED"))
            .when(c.isin("1C", "1D"), F.lit("T1"))
            .otherwise(c))


def route_class(code) -> Column:
    """Metro when the airport code is a metro airport, else Non-Metro."""
    return F.when(col(code).isin(*METRO_AIRPORTS), F.lit("Metro")).otherwise(F.lit("Non-Metro"))


def normalize_body_type(c) -> Column:
    """Trimmed, first letter upper-case, rest lower-case; Bombardier is Turboprop."""
    t = F.trim(col(c))
    cap = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 20)))
    return F.when(cap == "Bombardier", F.lit("Turboprop")).otherwise(cap)


def reporting_flight_type(airport, flight_type) -> Column:
    """Flight type as reported: Domestic at the domestic-only airports."""
    return F.when(col(airport).isin(*DOMESTIC_ONLY_AIRPORTS), F.lit("Domestic")) \
        .otherwise(col(flight_type))


def device_type(dev_id="dev_id") -> Column:
    """Third ``_`` part of the device id without its first character.

    ``GH_AP_XEBT_0001`` gives ``EBT``; an id with no third part gives ``''``.
    """
    return F.substring(F.split_part(col(dev_id), F.lit("_"), F.lit(3)), 2, 1 << 20)


def fuel_type(dev_id="dev_id") -> Column:
    return F.when(col(dev_id).contains("EBT"), F.lit("Battery")).otherwise(F.lit("Diesel"))


def norm_type(c="type") -> Column:
    """Activity or violation type trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def carrier(flight_number) -> Column:
    """Carrier code: text before the first space of a flight number."""
    return F.substring_index(col(flight_number), " ", 1)


def quarter_slot(ts) -> Column:
    """Quarter-hour slot label of a timestamp's minute."""
    q = F.floor(F.minute(col(ts)) / 15)
    return (F.when(q == 0, F.lit("00 - 15")).when(q == 1, F.lit("15 - 30"))
            .when(q == 2, F.lit("30 - 45")).otherwise(F.lit("45 - 00")))


def day_window_start(day) -> Column:
    """d 00:00:01 as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", F.lit(1), F.to_timestamp_ntz(F.date_format(col(day), "yyyy-MM-dd")))


def day_start(day) -> Column:
    """d 00:00:00 as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.date_format(col(day), "yyyy-MM-dd"))


def day_window_end(day) -> Column:
    """d 23:59:59 as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", F.lit(86399), day_start(day))


def title_case_first(c) -> Column:
    """Trimmed, first letter upper-case and the rest lower-case."""
    t = F.trim(col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 20)))


def code_label(c, labels: dict) -> Column:
    """Decode a numeric code to its label; unknown codes keep their number as text."""
    c = col(c)
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr.otherwise(c.cast("string"))


# Device master codes and their labels.
CATEGORY_LABELS = {1: "Motorized", 2: "Non-Motorized"}
OWNERSHIP_LABELS = {1: "Own", 2: "Leased"}
SERVICEABILITY_LABELS = {0: "Unserviceable", 1: "Serviceable"}


# Handler ids: the one airline of handler 2, the airlines of handler 9, else 4.
def handler_id(airline, handler_two_airline: str | None = None,
               handler_nine_airlines: tuple[str, ...] = ()) -> Column:
    """Ground handler of a visit's airline from the configured airline lists."""
    a = col(airline)
    expr = F.when(a == F.lit(handler_two_airline), F.lit(2)) if handler_two_airline else None
    if handler_nine_airlines:
        expr = (F.when(a.isin(*handler_nine_airlines), F.lit(9)) if expr is None
                else expr.when(a.isin(*handler_nine_airlines), F.lit(9)))
    return expr.otherwise(F.lit(4)) if expr is not None else F.lit(4)
