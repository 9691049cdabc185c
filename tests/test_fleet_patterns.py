"""Alert sequences, lookups by host and day, and hosts that move together, each against a plain computation."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetstats import schemas
from fleetstats.operators import alert_sequences, comovement, tickets
from fleetstats.plans import analysis
from fleetstats.sinks.curve_layout import files_per_lookup, write_along_curve
from fleetstats.sinks.warehouse import Warehouse
from fleetstats.sources.feeds import read_feed


def plain_sequences(rows: list[tuple[str, str, dt.datetime]], min_percent: int = 5) -> dict[str, tuple[int, int, int]]:
    """Supports of all sequences, by listing every one that an outage's lead-up holds."""
    alerts, hosts, outages, down = defaultdict(set), defaultdict(set), Counter(), set()
    for host, kind, at in rows:
        if kind != "service_down":
            alerts[host].add((at, kind))
    for host, kind, at in rows:
        if kind != "service_down":
            continue
        down.add(host)
        before = [x for x in sorted(alerts[host]) if at - dt.timedelta(days=7) <= x[0] < at]
        held, open_ = set(), [((), dt.datetime.min)]
        while open_:
            sequence, end = open_.pop()
            longer = {(*sequence, k): min(t for t, q in before if q == k and t > end) for t, k in before if t > end}
            held |= set(longer)
            open_ += longer.items()
        for sequence in held:
            hosts[sequence].add(host)
            outages[sequence] += 1
    return {
        " > ".join(q): (len(q), len(h), outages[q]) for q, h in hosts.items() if len(h) >= 2 and 100 * len(h) >= min_percent * len(down)
    }


def test_sequences_equal_a_plain_count(spark):
    draw = random.Random(8)
    start = dt.datetime(2026, 1, 1)
    rows = [
        (f"h{draw.randrange(5)}", draw.choice(["service_down", "a", "a", "b", "c"]), start + dt.timedelta(hours=draw.randrange(0, 24 * 40, 4)))
        for _ in range(110)
    ]
    # Exactly seven days before counts, the moment of the outage itself does not.
    rows += [(h, k, start + dt.timedelta(days=d)) for h in ("x", "y") for d, k in ((100, "edge"), (107, "service_down"), (107, "same"))]
    full = [(f"T{n}", at, at, host, kind, "P1", "pending", None) for n, (host, kind, at) in enumerate(rows)]
    full += [("N1", start, start, None, "a", "P1", "pending", None), ("N2", start, start, "h1", None, "P1", "pending", None)]
    current = spark.createDataFrame(full, schemas.FEED_SCHEMAS["alert_ticket"])
    found = {r.alerts: (r.alert_cnt, r.host_cnt, r.outage_cnt) for r in alert_sequences.sequences_before_outages(current).collect()}
    wanted = plain_sequences(rows)
    assert found == wanted and found["edge"] == (1, 2, 2) and "same" not in found and max(x[0] for x in found.values()) > 2
    assert alert_sequences.sequences_before_outages(current.limit(0)).count() == 0


def test_sequences_of_the_feed(spark, sf_odd):
    current = tickets.current_state(read_feed(spark, sf_odd, "alert_ticket")).where("host_id IS NOT NULL AND alert_type IS NOT NULL")
    rows = [(r.host_id, r.alert_type, r.created_at_utc) for r in current.collect()]
    found = analysis.alert_sequences_before_outage(spark, sf_odd).collect()
    assert {r.alerts: (r.alert_cnt, r.host_cnt, r.outage_cnt) for r in found} == plain_sequences(rows)


def test_lookups_by_host_and_by_day_read_few_files(spark, sf_small):
    rows = analysis.metric_detail_by_host_and_day(spark, sf_small).collect()
    detail = analysis._metric_detail(spark, sf_small)
    stored = Warehouse.for_source(spark, sf_small, "tables").read("dwd_host_metric_dtl_by_host_and_day").drop("stat_date")
    assert stored.exceptAll(detail).count() == detail.exceptAll(stored).count() == 0
    for by in ("host_id", "stat_date"):
        some = [r for r in rows if r.lookup_by == by]
        assert sum(r.row_cnt for r in some) == detail.count() and {r.total_file_cnt for r in some} == {len(stored.inputFiles())}
        assert len(stored.inputFiles()) >= 64 and np.mean([r.file_cnt for r in some]) <= len(stored.inputFiles()) / 3


def test_files_of_a_lookup_are_those_whose_range_holds_it(spark, scratch):
    store = Warehouse(spark, f"{scratch}/curve")
    rows = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 50 > 0 THEN concat('h', id % 40) END AS h", "id % 17 AS d")
    stored = write_along_curve(store, rows, "t", "h", "d", files=12)
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))
    files = defaultdict(list)
    for r in stored.selectExpr("_metadata.file_path AS f", "h", "cast(d as string) AS d").collect():
        files[r.f].append(r)
    for r in files_per_lookup(stored.selectExpr("h", "lpad(d, 2, '0') AS d", "_metadata"), ["h", "d"]).collect():
        values = [[x[r.lookup_by].zfill(2) for x in held if x[r.lookup_by] is not None] for held in files.values()]
        assert r.file_cnt == sum(min(v) <= r.lookup_value <= max(v) for v in values if v)
    assert len(files) > 8


def test_ranges_of_files_are_found_without_sorting_the_table(spark, scratch):
    """Spark sorts rows to find the smallest text, so only values per file may get there, not the stored rows."""
    store = Warehouse(spark, f"{scratch}/ranges")
    stored = store.replace(spark.range(100).selectExpr("concat('h', id % 4) AS h"), "t")
    plan = files_per_lookup(stored, ["h"])._jdf.queryExecution().toString()
    assert "SortAggregate" in plan and "parquet" not in plan.lower()


def test_pairs_with_a_high_correlation_are_found(spark):
    draw = np.random.default_rng(2)
    common = draw.standard_normal((12, 60))
    values = {f"h{k:03d}": common[k % 12] + draw.standard_normal(60) * draw.uniform(0.1, 0.6) for k in range(150)}
    values["flat"] = np.full(60, 5.0)
    series = spark.createDataFrame([(h, v.tolist()) for h, v in values.items()], "host_id string, values array<double>")
    found = {(r.host_a, r.host_b): r.correlation for r in comovement.moving_together(series).collect()}
    hosts = sorted(set(values) - {"flat"})
    exact = np.corrcoef([values[h] for h in hosts])
    wanted = {(a, b): exact[i, j] for i, a in enumerate(hosts) for j, b in enumerate(hosts) if i < j and exact[i, j] >= 0.9}
    assert set(found) <= set(wanted) and len(found) >= 0.95 * len(wanted) > 50
    assert all(found[pair] == pytest.approx(wanted[pair]) for pair in found)


def test_missing_days_take_the_hosts_own_mean(spark):
    day = dt.date(2026, 1, 1)
    rows = [("a", day + dt.timedelta(days=k), float(k)) for k in range(4)] + [("b", day + dt.timedelta(days=k), 1.0 + k) for k in (0, 2, 5)]
    daily = spark.createDataFrame([(h, "cpu_pct", d, v) for h, d, v in rows], "host_id string, metric_name string, stat_date date, avg_value double")
    found = {r.host_id: r["values"] for r in comovement.daily_series(daily, min_days=3).collect()}
    assert found == {"a": [0.0, 1.0, 2.0, 3.0, 1.5], "b": [1.0, 10 / 3, 3.0, 10 / 3, 6.0]}
    assert [r.host_id for r in comovement.daily_series(daily, min_days=4).collect()] == ["a"]
