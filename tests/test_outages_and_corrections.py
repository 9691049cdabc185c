"""Outages, alert types that occur together, weekly reports, CSV deliveries and day corrections, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetstats import schemas
from fleetstats.operators import reports, tickets
from fleetstats.plans import warehouse
from fleetstats.plans.dated import DatedWarehouse
from fleetstats.sinks.warehouse import Warehouse
from fleetstats.sources import shipped

D, T = dt.date, dt.datetime


def tickets_of(spark, rows):
    """Ticket versions from (id, created, host, type, status, minutes)."""
    full = [(i, at, at, host, kind, "P1", status, minutes) for i, at, host, kind, status, minutes in rows]
    return spark.createDataFrame(full, schemas.FEED_SCHEMAS["alert_ticket"])


def test_overlapping_outages_count_once_and_are_split_at_month_ends(spark):
    down = "service_down"
    rows = [
        ("T1", T(2026, 1, 5, 0), "H1", down, "resolved", 60),
        ("T2", T(2026, 1, 5, 0, 30), "H1", down, "resolved", 10),  # within the first
        ("T3", T(2026, 1, 5, 1), "H1", down, "resolved", 30),  # touches the first
        ("T4", T(2026, 1, 5, 3), "H1", down, "resolved", 30),
        ("T5", T(2026, 1, 31, 15), "H1", down, "resolved", 120),  # 23:00 local time, one hour in each month
        ("T6", T(2026, 1, 6), "H1", down, "pending", 500),
        ("T7", T(2026, 1, 6), "H1", "disk_full", "resolved", 500),
        ("T8", T(2026, 1, 6), None, down, "resolved", 500),
        ("T9", T(2026, 1, 6), "H2", down, "resolved", 0),
    ]
    got = sorted(map(tuple, tickets.downtime_monthly(tickets_of(spark, rows)).collect()))
    assert got == [(D(2026, 1, 1), "H1", 3, 180.0, 99.6), (D(2026, 2, 1), "H1", 1, 60.0, 99.85)]


def test_types_that_share_an_incident_are_paired_once(spark):
    at = T(2026, 1, 5)
    rows = [
        ("T1", at, "H1", "b", "pending", None),
        ("T1", at, "H1", "b", "resolved", 5),
        ("T2", at + dt.timedelta(minutes=30), "H1", "a", "pending", None),
        ("T3", at + dt.timedelta(minutes=40), "H1", "a", "pending", None),
        ("T4", at + dt.timedelta(minutes=71), "H1", "a", "pending", None),  # a new incident
        ("T5", at, "H2", None, "pending", None),
        ("T6", at, "H3", "b", "pending", None),
    ]
    got = list(map(tuple, tickets.type_pairs(tickets_of(spark, rows)).collect()))
    assert got == [("a", "b", 1, 2, 2, 1.0)]


def test_weeks_start_on_monday_and_need_only_one_input(spark):
    hosts = spark.createDataFrame([(D(2026, 1, 4), "H1", 100.0), (D(2026, 1, 4), "H2", 0.0)], "stat_date date, host_id string, availability_pct double")
    daily = spark.createDataFrame(
        [(D(2026, 1, 4), h, "cpu_pct", 50.0) for h in ("H2", "H1")] + [(D(2026, 1, 4), "H3", "mem_pct", 90.0)],
        "stat_date date, host_id string, metric_name string, avg_value double",
    )
    alerts = spark.createDataFrame([(D(2026, 1, 5), "P0"), (D(2026, 1, 11), "p0")], "alert_date date, severity string")
    apis = spark.createDataFrame([(D(2026, 1, 12), 3, 1)], "log_date date, req_cnt long, err5xx_cnt long")
    got = sorted(map(tuple, reports.weekly_operations(hosts, daily, alerts, apis).collect()))
    assert got == [
        (D(2025, 12, 29), 50.0, "H1", 50.0, 0, 0, 0, 0, 0, None),
        (D(2026, 1, 5), None, None, None, 2, 1, 0, 0, 0, None),
        (D(2026, 1, 12), None, None, None, 0, 0, 0, 3, 1, 66.67),
    ]


CSV = {
    "host_meta": 'host_id,host_name,datacenter,biz_line,ip\nH1,"a ""b"",\nc",dc ,"",10.0.0.1\nH2,w,,x,10.0.0.2\n',
    "metric_export": "hostid,itemid,clock_utc,value\nH1,cpu_pct,2026-01-01 00:00:00,1.5\nH1,cpu_pct,2026-01-01 00:00:01.500000,\n",
    "access_log": 'remote_addr,timestamp_utc,method,url,bytes,status\n::1,2026-01-01T00:00:00Z,GET,/api/a,"",200\n',
    "alert_ticket": "ticket_id,created_at_utc,updated_at_utc,host_id,alert_type,severity,status,duration_min\n"
    "T1,2026-01-01 00:00:00,2026-01-01 00:01:00,H1,,P0,pending,\n",
}


def deliver(folder: str, changed: dict[str, str] | None = None) -> dict[str, str]:
    os.makedirs(folder)
    for feed, text in (CSV | (changed or {})).items():
        with open(f"{folder}/{feed}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return {feed: f"{folder}/{feed}.csv" for feed in CSV}


def test_csv_deliveries_keep_null_empty_text_quotes_and_spaces(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/csv-warehouse")
    counts = {r.table_name: r.row_cnt for r in warehouse.build_from_csv(wh, deliver(f"{scratch}/csv")).collect()}
    assert len(counts) == 14 and counts["ods_zabbix_metric"] == 2 and counts["dwd_host_metric_dtl"] == 1
    assert sorted(map(tuple, wh.read("ods_host_meta").collect())) == [
        ("H1", 'a "b",\nc', "dc ", "", "10.0.0.1"),
        ("H2", "w", None, "x", "10.0.0.2"),
    ]
    assert wh.read("ods_nginx_log").first().bytes == ""
    assert {r.clock_utc for r in wh.read("ods_zabbix_metric").collect()} == {T(2026, 1, 1), T(2026, 1, 1, 0, 0, 1, 500000)}


def test_csv_deliveries_that_do_not_fit_stop_the_build(spark, scratch):
    lacking = deliver(f"{scratch}/csv-lacking", {"host_meta": "host_id,host_name,datacenter,ip\nH1,a,b,c\n"})
    with pytest.raises(ValueError, match="biz_line"):
        warehouse.build_from_csv(Warehouse(spark, f"{scratch}/csv-lacking-warehouse"), lacking)
    wrong = deliver(f"{scratch}/csv-wrong", {"metric_export": "hostid,itemid,clock_utc,value\nH1,cpu_pct,2026-01-01 00:00:00,high\n"})
    with pytest.raises(Exception, match="(?i)malformed"):
        warehouse.build_from_csv(Warehouse(spark, f"{scratch}/csv-wrong-warehouse"), wrong)


def test_a_corrected_day_reaches_the_reports_and_leaves_other_days_alone(spark, scratch):
    day = D(2026, 1, 2)
    make = {name: lambda rows, n=name: spark.createDataFrame(rows, schemas.FEED_SCHEMAS[n]) for name in warehouse.RAW_TABLES}
    samples = [("H1", "cpu_pct", T(2026, 1, d, 3), v) for d, v in ((1, 10.0), (2, 20.0), (3, 30.0))]
    feeds = {
        "host_meta": make["host_meta"]([("H1", "w", "dc", "x", "10.0.0.1")]),
        "metric_export": make["metric_export"](samples),
        "access_log": make["access_log"]([("::1", "2026-01-02T00:00:00Z", "GET", "/api/a", "1", 200)]),
        "alert_ticket": make["alert_ticket"]([]),
    }
    store = Warehouse(spark, f"{scratch}/dated")
    DatedWarehouse(store, feeds).build()

    def files(table: str) -> set[str]:
        return {f for f in store.read(table).inputFiles() if "period=2026-01-02" not in f}

    before = files("dwd_host_metric_dtl")
    # The correction also holds a sample of another day, which it must not touch, and no request.
    changed = feeds | {
        "metric_export": make["metric_export"]([("H1", "cpu_pct", T(2026, 1, 2, 3), 95.0), ("H1", "cpu_pct", T(2026, 1, 3, 3), 99.0)]),
        "access_log": make["access_log"]([]),
    }
    corrected = DatedWarehouse(store, changed)
    for _ in range(2):
        corrected.correct(day)
        assert files("dwd_host_metric_dtl") == before
        values = {(r.table_name, r.period): r.value for r in corrected.report_values().collect()}
        assert values == {
            ("ads_host_availability", D(2026, 1, 1)): 100.0,
            ("ads_host_availability", day): 0.0,
            ("ads_host_availability", D(2026, 1, 3)): 100.0,
            ("ads_top_cpu_host_monthly", D(2026, 1, 1)): 45.0,
        }


def test_history_that_the_source_has_dropped_stays_landed(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/history")
    old, both, new = [("H1", "cpu_pct", T(2026, 1, d), 1.0) for d in (1, 2, 3)]
    for rows, stored in (([old, old, both], 3), ([both, new, new], 5), ([both, new, new], 5)):
        frame = spark.createDataFrame(rows, schemas.FEED_SCHEMAS["metric_export"])
        assert wh.add_new(frame, "rows").count() == stored
    assert sorted(os.listdir(wh.path("rows").removeprefix("file:")))[-3:] == [f"stored_day=2026-01-0{d}" for d in (1, 2, 3)]


def test_byte_counts_of_shipped_lines_end_with_the_field(spark):
    head = '10.0.0.1 - - [01/Jan/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 '
    lines = spark.createDataFrame([(head + tail,) for tail in ("12", '- "-"', "12abc", "12\n")], "message string")
    assert [r._parsed for r in shipped.parse_lines(lines).collect()] == [True, True, False, False]
