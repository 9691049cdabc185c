"""Incidents: the bucketed session algorithm against a plain loop, on boundary cases and random tickets."""

from __future__ import annotations

import datetime as dt
import random

from fleetstats.operators.tickets import incidents
from fleetstats.schemas import ALERT_TICKET

T = dt.datetime


def loop_incidents(tickets, gap=dt.timedelta(minutes=30)):
    """Plain per-host loop over tickets sorted by (time, id)."""
    out = []
    by_host = {}
    for tid, host, created in sorted(set(tickets), key=lambda t: (t[1], t[2], t[0])):
        by_host.setdefault(host, []).append((created, tid))
    for host, items in by_host.items():
        current = None
        prev = None
        for created, tid in items:
            if prev is None or created > prev + gap:
                if current:
                    out.append(current)
                current = [host, created, created, 0, tid]
            current[2] = created
            current[3] += 1
            prev = created
        out.append(current)
    return sorted(tuple(x) for x in out)


def run(spark, tickets):
    rows = [(tid, c, c, h, "x", "P1", "pending", None) for tid, h, c in tickets]
    df = spark.createDataFrame(rows, ALERT_TICKET)
    return sorted(tuple(r) for r in incidents(df).collect())


def test_boundaries(spark):
    base = T(2026, 1, 1, 0, 50)
    tickets = [
        ("T01", "H1", base),
        ("T02", "H1", base + dt.timedelta(minutes=30)),  # exactly 30 minutes: same incident
        ("T03", "H1", base + dt.timedelta(minutes=60, seconds=1)),  # 30 min 1 s later: new incident
        ("T05", "H1", base + dt.timedelta(minutes=60, seconds=1)),  # same time, larger id
        ("T04", "H1", base + dt.timedelta(minutes=60, seconds=1)),
        ("T01", "H1", base),  # a repeated version
    ]
    # A chain every 29 minutes over ten hours stays one incident across hour buckets.
    tickets += [(f"C{i:03d}", "H2", T(2026, 1, 2) + dt.timedelta(minutes=29 * i)) for i in range(21)]
    got = run(spark, tickets)
    assert got == loop_incidents(tickets)
    assert [r for r in got if r[0] == "H1"][1][4] == "T03"
    assert len([r for r in got if r[0] == "H2"]) == 1


def test_random_tickets(spark):
    rng = random.Random(7)
    start = T(2026, 1, 1)
    tickets = []
    for i in range(400):
        host = f"H{rng.randint(1, 4)}"
        minutes = rng.choice([rng.randint(0, 3000), rng.randint(0, 60) * 15, 30 * rng.randint(0, 100)])
        tickets.append((f"T{i:04d}", host, start + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 1]))))
    assert run(spark, tickets) == loop_incidents(tickets)


def test_flapping_alerts_window_edges(spark):
    from fleetstats.operators.tickets import flapping_alerts

    def v(tid, host, kind, created, updated, status):
        return (tid, created, updated, host, kind, "P1", status, None)

    rows = [
        v("A", "H1", "cpu_high", T(2026, 1, 1, 9, 0), T(2026, 1, 1, 9, 0), "pending"),
        v("A", "H1", "cpu_high", T(2026, 1, 1, 9, 0), T(2026, 1, 1, 10, 50), "resolved"),
        v("B", "H1", "cpu_high", T(2026, 1, 1, 11, 40), T(2026, 1, 1, 11, 40), "pending"),  # 50 min later, next hour
        v("C", "H1", "cpu_high", T(2026, 1, 1, 11, 51), T(2026, 1, 1, 11, 51), "pending"),  # 61 min later
        v("D", "H1", "disk_full", T(2026, 1, 1, 11, 0), T(2026, 1, 1, 11, 0), "pending"),  # other type
        v("E", "H2", "cpu_high", T(2026, 1, 1, 11, 0), T(2026, 1, 1, 11, 0), "pending"),  # other host
    ]
    df = spark.createDataFrame(rows, ALERT_TICKET)
    got = sorted(tuple(r) for r in flapping_alerts(df).collect())
    assert got == [("H1", "cpu_high", 3, 1), ("H1", "disk_full", 1, 0), ("H2", "cpu_high", 1, 0)]
