"""The whole dashboard for the default selection equals the single sheets."""

import os

from contrail import jobs


def test_dashboard_equals_its_sheets(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {(r.sheet, r.item, r.measure): r.value for r in jobs.dashboard_for_selection(
        spark, tables, origin="JFK", destination="LAX", airline="AA", month=1, day=15).collect()}
    keys = {"route_air_time": 1, "daily_delay_causes": 2, "city_cancellations": 3, "airline_cancellation_reasons": 2,
            "monthly_taxi_times": 2, "route_cancellations": 1, "route_diversions": 1}
    want = {}
    for sheet in {s for s, _, _ in got} | set(keys):
        for row in getattr(jobs, sheet)(spark, tables).collect():
            values = list(row.asDict().items())
            n = keys.get(sheet, 0)
            item = "|".join("null" if v is None else str(v) for _, v in values[:n])
            want |= {(sheet, item, c): None if v is None else float(v) for c, v in values[n:]}
    assert got == want and len({s for s, _, _ in got}) >= 12
