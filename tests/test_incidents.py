"""Incidents made from load events, against a plain walk through them."""

import random
from datetime import datetime, timedelta

from tenantflow.operators.telemetry import load_incidents

EVENT = "event_id STRING, tenant_id STRING, event_type STRING, status STRING, details STRING, message STRING, event_time TIMESTAMP"


def walk(events) -> set:
    found, open_now = [], {}
    for e in sorted(events, key=lambda e: (e[6], e[0])):
        table = e[1], e[4].split("source: ")[1].split(", target: ")[0]
        if e[3] == "FAILED":
            if table not in open_now:
                open_now[table] = [e[0], *table, e[6], 0, None, None]
                found.append(open_now[table])
            open_now[table][4] += 1
            open_now[table][5] = e[5]
        elif table in open_now:
            open_now.pop(table)[6] = e[6]
    return {tuple(i) for i in found}


def test_incidents_equal_a_plain_walk(spark):
    rng = random.Random(5)
    start = datetime(2026, 5, 1)
    events = [(f"e{i:04}", rng.choice(["t1", "t2"]), "BRONZE_TO_SILVER", rng.choice(["SUCCESS", "FAILED", "FAILED"]),
               f"warehouse_id: w, source: {rng.choice(['orders', 'products'])}, target: x", f"m{i}",
               start + timedelta(minutes=10 * rng.randrange(400))) for i in range(600)]
    other = [("x1", None, *events[0][2:]), ("x2", "t1", "OTHER", *events[0][3:]), ("x3", "t1", "BRONZE_TO_SILVER", "FAILED", "none", "m", start)]
    got = load_incidents(spark.createDataFrame(events + other, EVENT)).collect()
    assert len(got) > 50 and {tuple(r) for r in got} == walk(events)
