"""Compare a Spark query with its DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import importlib
import math
import os
import pkgutil
from functools import partial

import duckdb

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SQL_DIRS = [os.path.join(ROOT, "tarmac", "plans", "sql"), os.path.join(ROOT, "tarmac", "sources")]

TABLES = ["flights", "equip_logs", "turn_activity", "violations", "turn_operations", "bay_plans",
          "aircraft", "equipment", "pts_config", "bays", "airports", "airline_handlers", "shift_assignments",
          "equipment_audit"]

# Arguments of the jobs whose statement is about one request.
REQUESTS = {
    "service_archive_period": {"year": 2024, "month": "03"}, "equipment_outages": {"as_of": "2024-04-01"},
    "off_block_forecast": {"split": "2024-03-22"}, "equipment_demand_forecast": {"first": "2024-03-22", "last": "2024-03-31"},
    "mart_backfill": {"lo": "2024-03-01", "hi": "2024-03-31"}, "flights_operated_extract": {"year": 2024},
    "operations_performed_extract": {"year": 2024}, "violation_report_extract": {"year": 2024}}


def data_dir(scale: str = "sf0.01") -> str:
    """A test-data folder under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql() -> dict[str, str]:
    out = {}
    for folder in SQL_DIRS:
        for path in sorted(glob.glob(os.path.join(folder, "*.sql"))):
            with open(path) as fh:
                out[os.path.basename(path)[:-4]] = fh.read()
    return out


def job_functions() -> dict:
    """Every ``<name>_job`` function of the library's plan modules, by name."""
    import tarmac.plans as plans
    import tarmac.sources as sources
    jobs = {}
    for pkg in (plans, sources):
        for mod in pkgutil.iter_modules(pkg.__path__):
            m = importlib.import_module(f"{pkg.__name__}.{mod.name}")
            for attr in dir(m):
                if attr.endswith("_job") and callable(getattr(m, attr)):
                    jobs[attr[:-4]] = partial(getattr(m, attr), **REQUESTS.get(attr[:-4], {}))
    return jobs


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 6):
    return sorted((tuple(norm(v, digits) for v in r) for r in rows), key=key)


def compare(spark_df, sql: str, folder: str, digits: int = 6) -> tuple[bool, str]:
    cols, expected = duck_rows(sql, folder)
    got_cols = spark_df.columns
    if got_cols != cols:
        return False, f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalized(spark_df.collect(), digits)
    exp = normalized(expected, digits)
    if got == exp:
        return True, f"{len(got)} rows"
    gs, es = set(got), set(exp)
    return False, (f"spark {len(got)} rows, sql {len(exp)} rows; "
                   f"only spark: {sorted(gs - es, key=key)[:3]}; only sql: {sorted(es - gs, key=key)[:3]}")
