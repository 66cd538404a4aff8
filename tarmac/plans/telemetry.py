"""Shared preparation of equipment telemetry (``equip_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import device_type, norm_type


# Columns that with_activity_columns derives its fields from.
ACTIVITY_SOURCE = ("dev_id", "operation_unit", "f_log_date", "type")


def dedupe_logs(equip_logs: DataFrame, columns=None) -> DataFrame:
    """One copy per ``log_id``; re-sent rows are identical copies.

    With ``columns`` only those (plus ``log_id``) are kept and the copies
    are removed by a plain ``distinct``: as copies agree in every column,
    this equals one row per ``log_id``, and it runs as a hash aggregate
    whose map side already drops copies within each input split, so a
    group of copies never reaches one reducer whole.  Without ``columns``
    whole rows are de-duplicated on ``log_id``.  Distinct counts do not need
    this step, since copies cannot change them.
    """
    if columns is None:
        return equip_logs.dropDuplicates(["log_id"])
    keep = ["log_id"] + [c for c in dict.fromkeys(columns) if c != "log_id"]
    return equip_logs.select(*keep).distinct()


def with_activity_columns(df: DataFrame) -> DataFrame:
    """Airport, activity day and hour, normalised type and device type."""
    return df.withColumns({
        "airport": F.col("operation_unit"),
        "day": F.to_date("f_log_date"),
        "hour": F.hour("f_log_date"),
        "ntype": norm_type("type"),
        "device_type": device_type("dev_id"),
    })
