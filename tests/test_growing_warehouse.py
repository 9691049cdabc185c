"""Deliveries loaded one by one against a full build of all their rows, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetstats import schemas
from fleetstats.plans import warehouse
from fleetstats.plans.nightly import GrowingWarehouse
from fleetstats.sinks.warehouse import Warehouse

T = dt.datetime
HOSTS = [("H1", "w", "dc1", "pay", "10.0.0.1"), ("H2", "w", None, "pay", "10.0.0.2"), ("H2", "w", "dc2", "pay", "10.0.0.2")]


def sample(host: str, month: int, day: int, value: float | None) -> tuple:
    return (host, "cpu_pct", T(2026, month, day, 3), value)


def request(time: str | None, status: int = 200) -> tuple:
    return ("::1", time, "GET", "/api/a", "7", status)


def ticket(name: str, month: int, day: int, severity: str) -> tuple:
    at = T(2026, month, day, 20)  # the next day in local time
    return (name, at, at, "H2", "cpu_high", severity, "pending", 5)


DELIVERIES = {
    "first": {
        "host_meta": HOSTS,
        "metric_export": [sample("H1", 1, 5, 50.0), sample("H1", 1, 5, 50.0), sample("H2", 1, 30, 90.0)],
        "access_log": [request("2026-01-05T00:00:00Z"), request("2026-01-31T20:00:00Z", 500)],
        "alert_ticket": [ticket("T1", 1, 5, "P0"), ticket("T1", 1, 5, "P0")],
    },
    "second": {
        # A late row of January, one without a value, and a repeat of a row delivered before.
        "metric_export": [sample("H2", 1, 5, 95.0), sample("H1", 2, 1, None), sample("H1", 2, 1, 10.0), sample("H1", 1, 5, 50.0)],
        "access_log": [request("2026-02-03T00:00:00Z")],
        "alert_ticket": [ticket("T2", 1, 31, "P1")],
    },
    "third": {"access_log": [request(None), request("no time", 404), request("2026-01-05T00:00:00Z", 503)]},
}


@pytest.fixture(scope="module")
def deliveries(spark):
    return {
        name: {feed: spark.createDataFrame(rows, schemas.FEED_SCHEMAS[feed]) for feed, rows in feeds.items()}
        for name, feeds in DELIVERIES.items()
    }


def files(growing: GrowingWarehouse) -> dict[str, set[str]]:
    return {table: set(growing.read(table).inputFiles()) for _, table in warehouse.TABLES}


def assert_equal_to_full_build(spark, growing: GrowingWarehouse, root: str, names: list[str]) -> None:
    rows: dict[str, list] = {feed: [] for feed in warehouse.RAW_TABLES}
    for name in names:
        for feed, some in DELIVERIES[name].items():
            rows[feed] += some
    full = Warehouse(spark, root)
    warehouse.build(full, {feed: spark.createDataFrame(some, schemas.FEED_SCHEMAS[feed]) for feed, some in rows.items()})
    for _, table in warehouse.TABLES:
        stored, wanted = growing.read(table), full.read(table)
        assert stored.columns == wanted.columns
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, wanted.collect())), table


def test_every_delivery_leaves_the_tables_of_a_full_build(spark, scratch, deliveries):
    growing, names = GrowingWarehouse(Warehouse(spark, f"{scratch}/growing")), []
    for name, feeds in deliveries.items():
        assert growing.load(name, feeds)
        names.append(name)
        assert_equal_to_full_build(spark, growing, f"{scratch}/growing-full-{name}", names)
    before = files(growing)
    assert not growing.load("second", deliveries["first"])
    assert files(growing) == before and growing.deliveries() == sorted(names)
    counts = {(r.table_name, r.stat_date): (r.group_cnt, r.detail_cnt) for r in growing.summary_counts().collect()}
    assert counts["dws_host_metric_daily", dt.date(2026, 1, 5)] == (2, 4)
    assert counts["dws_nginx_daily", None] == (1, 1)


def test_days_that_a_delivery_does_not_touch_keep_their_files(spark, scratch, deliveries):
    growing = GrowingWarehouse(Warehouse(spark, f"{scratch}/growing-files"))
    growing.load("first", deliveries["first"])
    before = files(growing)
    growing.load("second", deliveries["second"])
    after = files(growing)
    # 30 January got no sample, so its detail and summary stay; the report of that month is new.
    for table, kept in {"dwd_host_metric_dtl": 2, "dws_host_metric_daily": 1, "ads_host_availability": 0, "ods_zabbix_metric": 1}.items():
        assert len({f.rsplit("/", 2)[-2] for f in before[table] & after[table]}) == min(kept, 1), table
        assert bool(before[table] & after[table]) == bool(kept), table


def test_a_delivery_that_stopped_half_way_counts_only_once_loaded_anew(spark, scratch, deliveries, monkeypatch):
    growing = GrowingWarehouse(Warehouse(spark, f"{scratch}/growing-stopped"))
    growing.load("first", deliveries["first"])
    derive = warehouse.DERIVATIONS["dws_nginx_daily"]

    def fail(source):
        raise RuntimeError("stopped")

    monkeypatch.setitem(warehouse.DERIVATIONS, "dws_nginx_daily", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        growing.load("second", deliveries["second"])
    monkeypatch.setitem(warehouse.DERIVATIONS, "dws_nginx_daily", derive)
    assert growing.deliveries() == ["first"] and growing.read("dwd_alert_dtl").count() == 4
    growing.load("third", deliveries["third"])
    growing.load("second", deliveries["second"])
    assert_equal_to_full_build(spark, growing, f"{scratch}/growing-stopped-full", ["first", "third", "second"])


def test_the_first_delivery_needs_the_inventory(spark, scratch, deliveries):
    with pytest.raises(ValueError, match="inventory"):
        GrowingWarehouse(Warehouse(spark, f"{scratch}/growing-lacking")).load("third", deliveries["third"])
