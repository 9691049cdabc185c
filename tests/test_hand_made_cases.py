"""Rules checked on a few rows made up for the test, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetstats import schemas
from fleetstats.operators import marts, models, quality, reports, summary, tickets, traffic
from fleetstats.operators.detail import alert_detail
from fleetstats.plans import analysis, warehouse
from fleetstats.sinks.warehouse import Warehouse

D, T = dt.date, dt.datetime
HOSTS = [("H1", "web-1", "dc-a", "trading", "10.0.0.1"), ("H2", "web-2", "dc-b", None, "10.0.0.2")]
SAMPLES = [
    ("H1", "cpu_pct", T(2026, 1, 1, 0), 90.0),
    ("H1", "cpu_pct", T(2026, 1, 1, 1), 70.0),
    ("H2", "cpu_pct", T(2026, 1, 1, 20), 150.0),
    ("H2", "mem_pct", T(2026, 1, 1, 1), None),
]
REQUESTS = [("10.1.1.1", "2026-01-01T00:00:00Z", "GET", "/api/a", "10", 200), ("10.1.1.1", "2026-01-01T01:00:00Z", "GET", "/api/a", "-", 500)]
TICKETS = [
    ("T1", T(2026, 1, 1, 1), T(2026, 1, 1, 2), "H1", "cpu_high", "P0", "resolved", 10),
    ("T2", T(2026, 1, 1, 3), T(2026, 1, 1, 4), "H1", "cpu_high", "P1", "resolved", 30),
    ("T3", T(2026, 1, 1, 3), T(2026, 1, 1, 4), "H2", None, "P1", "pending", None),
]


@pytest.fixture(scope="module")
def feeds(spark, scratch):
    folder = os.path.join(scratch, "hand-made")
    for name, rows in (("host_meta", HOSTS), ("metric_export", SAMPLES), ("access_log", REQUESTS), ("alert_ticket", TICKETS)):
        spark.createDataFrame(rows, schemas.FEED_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


# Rows of each table that the feeds above must give.
EXPECTED_COUNTS = {
    "ods_host_meta": 2, "ods_zabbix_metric": 4, "ods_nginx_log": 2, "ods_alert_ticket": 3,
    "dwd_host_metric_dtl": 3, "dwd_alert_dtl": 3, "dwd_nginx_log_dtl": 2,
    "dws_host_metric_daily": 2, "dws_alert_daily": 3, "dws_nginx_daily": 1,
    "ads_host_availability": 2, "ads_top_cpu_host_monthly": 2, "ads_alert_monthly_summary": 2, "ads_api_availability": 1,
}


def test_a_build_gives_fourteen_tables_with_the_expected_rows(spark, feeds):
    for job in (warehouse.build_warehouse, warehouse.resume_warehouse, warehouse.layer_row_counts):
        assert {r.table_name: r.row_cnt for r in job(spark, feeds).collect()} == EXPECTED_COUNTS


def test_alert_overview_averages_the_daily_groups(spark, feeds):
    rows = [r.asDict() for r in overview(spark, feeds)]
    assert [(r["datacenter"], r["total_alerts"], r["p0_alerts"], r["p1_alerts"]) for r in rows] == [("dc-a", 2, 1, 1), ("dc-b", 1, 0, 1)]
    assert float(rows[0]["avg_recovery_min"]) == 20.0


def overview(spark, feeds):
    read = {n: spark.read.parquet(f"{feeds}/{n}.parquet") for n in ("alert_ticket", "host_meta")}
    daily = summary.alert_daily(alert_detail(read["alert_ticket"], read["host_meta"]))
    return reports.alert_overview(marts.alert_monthly(daily)).collect()


def test_availability_of_hosts_and_apis_by_day(spark, feeds):
    from fleetstats.plans.reports import availability_table

    found = [tuple(r) for r in availability_table(spark, feeds).collect()]
    # H1 has a daily mean of exactly 80, which is not below it; half of the requests failed.
    assert len(found) == 3 and any("H1" in r and 0 in r for r in found) and any("/api/a" in r and 50 in r for r in found)


def test_a_failed_landing_is_repeated_and_a_second_one_is_not(spark, scratch, feeds):
    wh = Warehouse(spark, os.path.join(scratch, "failed-landing"))
    os.makedirs(f"{wh.path('ods_host_meta')}/_temporary")  # what a write that failed leaves
    good = spark.createDataFrame(HOSTS, schemas.FEED_SCHEMAS["host_meta"])
    assert wh.land_once(good, "ods_host_meta").count() == 2
    assert wh.land_once(good.limit(0), "ods_host_meta").count() == 2


def test_a_feed_without_a_declared_column_is_refused(spark, scratch):
    folder = os.path.join(scratch, "short-feed")
    spark.createDataFrame(HOSTS, schemas.FEED_SCHEMAS["host_meta"]).drop("biz_line").write.parquet(f"{folder}/host_meta.parquet")
    with pytest.raises(ValueError, match="biz_line"):
        warehouse.land_host_meta(spark, folder)


def test_level_disk_use_has_no_forecast(spark):
    rows = [("H1", "disk_pct", D(2026, 1, 1) + dt.timedelta(days=k), v) for v, n in ((33.3, 10),) for k in range(n)]
    rows += [("H2", "disk_pct", D(2026, 1, 1) + dt.timedelta(days=k), 88.8) for k in range(31)]
    rows += [("H3", "disk_pct", D(2026, 1, 1) + dt.timedelta(days=k), 10.0 + k) for k in range(10)]
    daily = spark.createDataFrame(rows, "host_id string, metric_name string, stat_date date, avg_value double").repartition(5)
    found = {r.host_id: r for r in models.disk_fill_forecast(daily).collect()}
    assert found["H1"].slope == found["H2"].slope == 0 and found["H1"].forecast_date is None
    assert found["H3"].forecast_date == D(2026, 1, 1) + dt.timedelta(days=85)


def test_exactly_three_times_the_baseline_is_a_spike(spark):
    rows = [(D(2026, 1, 1), "/api/a", 100, 5), (D(2026, 1, 2), "/api/a", 20, 3)]
    daily = spark.createDataFrame(rows, "log_date date, url string, req_cnt bigint, err5xx_cnt bigint")
    assert [r.log_date for r in traffic.error_spikes(daily).collect()] == [D(2026, 1, 2)]


def test_tickets_without_a_type_can_flap(spark):
    rows = [
        ("T1", T(2026, 1, 1, 1), T(2026, 1, 1, 2), "H1", None, "P1", "resolved", 60),
        ("T2", T(2026, 1, 1, 2, 30), T(2026, 1, 1, 3), "H1", None, "P1", "pending", None),
    ]
    found = tickets.flapping_alerts(spark.createDataFrame(rows, schemas.ALERT_TICKET)).collect()
    assert [(r.ticket_cnt, r.flap_cnt) for r in found] == [(2, 1)]


def test_shipping_lag_reads_the_time_behind_a_bracketed_address(spark, scratch):
    line = '[::1] - - [01/Jan/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "x"'
    row = (T(2026, 1, 1, 0, 10), ("c1", "1"), ("/log", 0), line, None)
    folder = os.path.join(scratch, "bracketed")
    spark.createDataFrame([row], schemas.FEED_SCHEMAS["shipped_logs"]).write.parquet(f"{folder}/shipped_logs.parquet")
    assert [(r.max_lag_s, r.late_cnt) for r in analysis.shipping_lag_report(spark, folder).collect()] == [(600, 1)]


def test_open_tickets_without_any_resolved_one_have_no_prediction(spark):
    current = spark.createDataFrame([TICKETS[2]], schemas.ALERT_TICKET)
    hosts = spark.createDataFrame(HOSTS, schemas.FEED_SCHEMAS["host_meta"])
    assert [r.predicted_duration_min for r in models.predict_open_durations(current, hosts).collect()] == [None]


def test_the_cpu_forecast_learns_from_the_whole_history(spark):
    rows = [("H1", "cpu_pct", T(2026, 1, 1) + dt.timedelta(hours=h), 80.0 if h < 24 * 30 else 20.0) for h in range(24 * 60)]
    hourly = spark.createDataFrame(rows, "host_id string, metric_name string, ts_hour timestamp_ntz, avg_value double")
    assert all(40 < r.forecast_cpu_pct < 60 for r in models.cpu_profile_forecast(hourly).collect())


def test_governed_builds_leave_out_of_range_readings_out(spark, feeds):
    found = warehouse.build_governed_warehouse(spark, feeds).collect()
    assert [(r.host_id, r.metric_name, r.sample_cnt) for r in found] == [("H1", "cpu_pct", 2)]


def test_latency_percentiles_interpolate(spark):
    rows = [("2026-01-01T17:00:00Z", "/api/a", ms) for ms in (10, 20, 40, None)] + [(None, "/api/a", 5), ("2026-01-01T17:00:00Z", "/x", 5)]
    found = traffic.api_latency(spark.createDataFrame(rows, "timestamp_utc string, url string, request_ms bigint")).collect()
    assert [(r.log_date, r.url, r.req_cnt, r.p50_ms, r.p95_ms, r.max_ms) for r in found] == [(D(2026, 1, 2), "/api/a", 3, 20.0, 38.0, 40)]


def test_inventory_changes_skip_exports_without_the_host(spark):
    rows = [(1, "H1", "a", None), (1, "H1", "a", None), (3, "H1", "b", None), (4, "H1", "b", "x"), (5, "H1", "b", "x"), (2, "H2", "a", "x")]
    exports = spark.createDataFrame(
        [(D(2026, 1, d), *r) for d, *r in rows], "export_date date, host_id string, datacenter string, biz_line string"
    )
    found = [(r.export_date.day, r.prev_export_date.day, r.old_datacenter, r.new_biz_line) for r in quality.inventory_changes(exports).collect()]
    assert sorted(found) == [(3, 1, "a", None), (4, 3, "b", "x")]
