"""Report levels agree with each other on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from tarmac.sources.tables import Tables


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_per_day_averages_match_brute_force(spark, sf):
    from collections import defaultdict

    import pytest

    from tarmac.plans import equipment
    t = Tables(spark, sf)
    daily = equipment.hourly_flight_movements(t.flights).collect()
    avg = {(r["airport"], r["hour"]): (r["arrivals"], r["departures"])
           for r in equipment.hourly_flight_movements(t.flights, per_day=True).collect()}
    days = defaultdict(set)
    sums = defaultdict(lambda: [0, 0])
    for r in daily:
        days[r["airport"]].add(r["day"])
        sums[(r["airport"], r["hour"])][0] += r["arrivals"]
        sums[(r["airport"], r["hour"])][1] += r["departures"]
    span = {a: (max(d) - min(d)).days + 1 for a, d in days.items()}
    assert avg == {k: (pytest.approx(v[0] / span[k[0]]), pytest.approx(v[1] / span[k[0]])) for k, v in sums.items()}
    per_type = equipment.equipment_type_flights(t.equip_logs, t.flights, per_day=True)
    assert per_type.count() == equipment.equipment_type_flights(t.equip_logs, t.flights) \
        .select("airport", "device_type").distinct().count()


def test_event_and_ignition_variants(spark, sf):
    import pytest

    from tarmac.plans import ignition, violations
    t = Tables(spark, sf)
    per_device = violations.overspeed_events(t.violations, t.equipment)
    per_type = violations.overspeed_events(t.violations, t.equipment, level="type")
    assert total(per_type, "events") == total(per_device, "events")
    state = ignition.ignition_state_hours(t.equip_logs, t.equipment, ignition.default_as_of(t.equip_logs))
    by_sum = ignition.ignition_top(state, measure="sum").collect()
    sums = {}
    for r in state.collect():
        key = (r["airport"], r["day"], r["dev_id"].split("_")[2][1:] if r["dev_id"].count("_") >= 2 else "")
        sums[key] = sums.get(key, 0.0) + r["on_hours"]
    for r in by_sum:
        assert r["mean_on_hours"] == pytest.approx(sums[(r["airport"], r["day"], r["device_type"])])
    ranks = {}
    for r in by_sum:
        ranks.setdefault((r["airport"], r["day"]), []).append((r["rank"], r["mean_on_hours"]))
    for rows in ranks.values():
        values = [v for _, v in sorted(rows)]
        assert values == sorted(values, reverse=True) and len(values) <= 5
