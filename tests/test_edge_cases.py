"""Edge cases of the warehouse operators on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetstats.functions import clf_time_to_utc, iso_to_utc, mask_host_id, null_outside
from fleetstats.operators.detail import alert_detail, metric_detail, request_detail
from fleetstats.operators.governance import govern_metrics
from fleetstats.operators.marts import (
    alert_monthly,
    api_availability,
    host_availability,
    sample_availability,
    top_hosts_monthly,
)
from fleetstats.operators.summary import alert_daily, metric_daily, request_daily
from fleetstats.plans import warehouse
from fleetstats.schemas import ACCESS_LOG, ALERT_TICKET, HOST_META, METRIC_EXPORT
from fleetstats.sinks.warehouse import Warehouse

T = dt.datetime


def metrics(spark, rows):
    return spark.createDataFrame(rows, METRIC_EXPORT)


def requests(spark, rows):
    return spark.createDataFrame(rows, ACCESS_LOG)


def tickets(spark, rows):
    return spark.createDataFrame(rows, ALERT_TICKET)


def hosts(spark, rows):
    return spark.createDataFrame(rows, HOST_META)


def test_month_boundary_in_local_time(spark):
    df = metric_detail(metrics(spark, [("H1", "cpu_pct", T(2026, 1, 31, 15, 59, 59), 1.0), ("H1", "cpu_pct", T(2026, 1, 31, 16, 0, 0), 1.0)]))
    days = sorted(r.d for r in df.select(F.col("ts_hour").cast("date").alias("d")).collect())
    assert days == [dt.date(2026, 1, 31), dt.date(2026, 2, 1)]


def test_fixed_offset_for_metrics_and_named_zone_for_requests(spark):
    m = metric_detail(metrics(spark, [("H1", "cpu_pct", T(1988, 7, 1, 0, 0), 1.0)])).first()
    r = request_detail(requests(spark, [("a", "1988-07-01T00:00:00Z", "GET", "/", "1", 200)])).first()
    assert m.ts_beijing == T(1988, 7, 1, 8, 0)
    assert r.ts_beijing == T(1988, 7, 1, 9, 0)


def test_request_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [
            ("a", "2026-01-01T20:00:00Z", "GET", "/", "1", 200),
            ("b", "2026-01-01T08:10:16+08:00", "GET", "/", "1", 200),
            ("c", "2026-03-08T02:30:00-05:00", "GET", "/", "1", 200),
        ]
        out = {r.remote_addr: r for r in request_detail(requests(spark, rows)).collect()}
        hourly = metric_detail(metrics(spark, [("H1", "cpu_pct", T(2024, 3, 10, 2, 30), 1.0)])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["a"].ts_beijing == T(2026, 1, 2, 4, 0) and out["a"].log_date == dt.date(2026, 1, 2)
    assert out["b"].ts_utc == T(2026, 1, 1, 0, 10, 16)
    assert out["c"].ts_utc == T(2026, 3, 8, 7, 30)
    assert hourly.ts_hour == T(2024, 3, 10, 10, 0)


def test_iso_and_combined_log_times(spark):
    df = spark.createDataFrame(
        [("2026-01-01T00:00:00Z", "01/Jan/2026:08:00:00 +0800"), ("2026-01-01T00:00:00-01:30", "31/Dec/2025:23:00:00 -0100"), ("junk", "32/Foo/2026:00:00:00 +0000")],
        "iso string, clf string",
    )
    out = df.select(iso_to_utc("iso").alias("a"), clf_time_to_utc("clf").alias("b")).collect()
    assert out[0].a == T(2026, 1, 1) and out[0].b == T(2026, 1, 1)
    assert out[1].a == T(2026, 1, 1, 1, 30) and out[1].b == T(2026, 1, 1)
    assert out[2].a is None and out[2].b is None


def test_daily_statistics(spark):
    rows = [("H1", "cpu_pct", T(2026, 1, 1, 1, m), v) for m, v in enumerate([10.0, 20.0, 30.0, 40.0, None])]
    d = metric_daily(metric_detail(metrics(spark, rows))).first()
    assert (d.avg_value, float(d.min_value), float(d.max_value), d.p95_value, d.sample_cnt) == (25.0, 10.0, 40.0, 38.5, 4)


def test_value_too_large_for_the_detail_type_stops_the_job(spark):
    ok = metric_detail(metrics(spark, [("H1", "net_in_kbps", T(2026, 1, 1), 9999.99)])).first()
    assert float(ok.metric_value) == 9999.99
    with pytest.raises(Exception):
        metric_detail(metrics(spark, [("H1", "net_in_kbps", T(2026, 1, 1), 10000.0)])).collect()


def test_threshold_daily_rows_versus_samples(spark):
    rows = [("H1", "cpu_pct", T(2026, 1, 1, 1), 70.0), ("H1", "cpu_pct", T(2026, 1, 1, 2), 90.0)]
    detail = metric_detail(metrics(spark, rows))
    assert host_availability(metric_daily(detail)).first().availability_pct == 0.0
    assert sample_availability(detail).first().availability_pct == 50.0


def test_mean_of_daily_means(spark):
    rows = [("H1", "cpu_pct", T(2026, 1, 1, 1), 10.0), ("H1", "cpu_pct", T(2026, 1, 1, 2), 20.0), ("H1", "cpu_pct", T(2026, 1, 2, 1), 60.0)]
    assert top_hosts_monthly(metric_daily(metric_detail(metrics(spark, rows)))).first().avg_cpu_pct == 37.5


def test_ranking_ties_and_rank_before_rounding(spark):
    daily = spark.createDataFrame(
        [(dt.date(2026, 1, 1), f"H{i:02d}", "cpu_pct", 50.0, 60.0) for i in range(11)],
        "stat_date date, host_id string, metric_name string, avg_value double, max_value double",
    )
    top = sorted(r.host_id for r in top_hosts_monthly(daily).collect())
    assert top == [f"H{i:02d}" for i in range(10)]
    close = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "A", "cpu_pct", 50.001, 51.0), (dt.date(2026, 1, 1), "B", "cpu_pct", 50.004, 51.0)],
        "stat_date date, host_id string, metric_name string, avg_value double, max_value double",
    )
    best = top_hosts_monthly(close, n=1).collect()
    assert [(r.host_id, r.avg_cpu_pct) for r in best] == [("B", 50.0)]


def test_unknown_and_repeated_hosts_on_tickets(spark):
    t = tickets(
        spark,
        [
            ("T1", T(2026, 1, 1), T(2026, 1, 1), "H1", "cpu_high", "P1", "pending", None),
            ("T2", T(2026, 1, 1), T(2026, 1, 1), "H9", "cpu_high", "P1", "pending", None),
            ("T3", T(2026, 1, 1), T(2026, 1, 1), None, "cpu_high", "P1", "pending", None),
            (None, T(2026, 1, 1), T(2026, 1, 1), "H1", "cpu_high", "P1", "pending", None),
        ],
    )
    h = hosts(spark, [("H1", "a", "dc-a", "pay", "10.0.0.1"), ("H1", "a", "dc-b", "pay", "10.0.0.1")])
    rows = alert_detail(t, h).collect()
    assert sorted((r.ticket_id, r.datacenter) for r in rows if r.ticket_id == "T1") == [("T1", "dc-a"), ("T1", "dc-b")]
    assert [(r.ticket_id, r.datacenter) for r in rows if r.ticket_id in ("T2", "T3")] in (
        [("T2", None), ("T3", None)],
        [("T3", None), ("T2", None)],
    )
    assert len(rows) == 4


def test_null_duration_and_missing_severities(spark):
    t = tickets(
        spark,
        [
            ("T1", T(2026, 1, 1), T(2026, 1, 1), "H1", "x", "P2", "resolved", 10),
            ("T2", T(2026, 1, 1), T(2026, 1, 1), "H1", "x", "P2", "pending", None),
        ],
    )
    daily = alert_daily(alert_detail(t, hosts(spark, [])))
    d = daily.first()
    assert (d.alert_cnt, d.total_duration_min, d.avg_duration_min, d.affected_host_cnt) == (2, 10, 10.0, 1)
    m = alert_monthly(daily).first()
    assert (m.p0_alerts, m.p1_alerts, m.total_alerts) == (0, 0, 2)


def test_bad_bytes_status_classes_and_url_prefix(spark):
    rows = [
        ("a", "2026-01-01T00:00:00Z", "GET", "/api/x", "-", 200),
        ("a", "2026-01-01T00:00:00Z", "GET", "/api/x", None, 404),
        ("a", "2026-01-01T00:00:00Z", "GET", "/api/x", "12.5", 499),
        ("a", "2026-01-01T00:00:00Z", "GET", "/api/x", "512", 500),
        ("a", "2026-01-01T00:00:00Z", "GET", "/api/x", "", 600),
        ("a", "2026-01-01T00:00:00Z", "GET", "/api/x", "1e3", None),
        ("a", "2026-01-01T00:00:00Z", "GET", "/api", "1", 200),
        ("a", "2026-01-01T00:00:00Z", "GET", "/API/x", "1", 200),
        ("a", "2026-01-01T00:00:00Z", "GET", None, "1", 200),
    ]
    detail = request_detail(requests(spark, rows))
    api_bytes = [r.bytes_clean for r in detail.where(F.col("url") == "/api/x").collect()]
    assert api_bytes == [0, 0, 13, 512, 0, 1000]
    daily = request_daily(detail)
    x = daily.where(F.col("url") == "/api/x").first()
    assert (x.req_cnt, x.err5xx_cnt, x.err404_cnt) == (6, 2, 1)
    api = api_availability(daily).collect()
    assert [(r.url, r.availability_pct) for r in api] == [("/api/x", 66.67)]


def test_zero_requests_give_null_availability(spark):
    daily = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "/api/x", 0, 0)], "log_date date, url string, req_cnt bigint, err5xx_cnt bigint"
    )
    assert api_availability(daily).first().availability_pct is None


def test_value_range_and_masking(spark):
    df = spark.createDataFrame([(-0.01, "H00027"), (0.0, "H12345"), (100.0, None), (100.01, "H1")], "v double, h string")
    out = df.select(null_outside("v").alias("v"), mask_host_id("h").alias("m")).collect()
    assert [r.v for r in out] == [None, 0.0, 100.0, None]
    assert [r.m for r in out] == ["H00***", "H12***", None, "H1***"]
    governed = govern_metrics(metrics(spark, [("H0000007", "cpu_pct", T(2026, 1, 1), 104.0)])).first()
    assert (governed.value_cleaned, governed.host_id_masked, governed.host_id_raw) == (None, "H00***", "H0000007")


def test_land_once_keeps_first_and_replace_keeps_second(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "rerun"))
    first = hosts(spark, [("H1", "a", "dc", "pay", "ip")])
    second = hosts(spark, [("H2", "b", "dc", "pay", "ip"), ("H3", "c", "dc", "pay", "ip")])
    wh.land_once(first, "ods_host_meta")
    assert [r.host_id for r in wh.land_once(second, "ods_host_meta").collect()] == ["H1"]
    wh.replace(first, "dwd_x")
    assert sorted(r.host_id for r in wh.replace(second, "dwd_x").collect()) == ["H2", "H3"]


def test_empty_feeds_build_empty_tables_with_declared_schemas(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "empty"))
    feeds = {
        "host_meta": hosts(spark, []),
        "metric_export": metrics(spark, []),
        "access_log": requests(spark, []),
        "alert_ticket": tickets(spark, []),
    }
    counts = {r.table_name: r.row_cnt for r in warehouse.build(wh, feeds).collect()}
    assert len(counts) == 14 and set(counts.values()) == {0}
    assert dict(wh.read("dwd_host_metric_dtl").dtypes)["metric_value"] == "decimal(6,2)"


def test_resume_replaces_half_written_tables(spark, scratch, sf_small):
    full = {r.table_name: r.row_cnt for r in warehouse.build_warehouse(spark, sf_small).collect()}
    wh = Warehouse(spark, os.path.join(scratch, "resume-case"))
    warehouse.land_raw(wh, warehouse.read_feeds(spark, sf_small))
    # A stopped build left a truncated detail table behind.
    wh.replace(wh.read("ods_zabbix_metric").limit(3).transform(metric_detail), "dwd_host_metric_dtl")
    resumed = {r.table_name: r.row_cnt for r in warehouse.build(wh, None, "dwd").collect()}
    assert resumed == full


def test_stored_tables_can_be_queried_with_sql(spark, sf_small):
    warehouse.build_warehouse(spark, sf_small)
    wh = Warehouse.for_source(spark, sf_small, "build")
    names = wh.register_views([name for _, name in warehouse.TABLES])
    assert len(names) == 14
    top = spark.sql("SELECT COUNT(*) AS n FROM ads_top_cpu_host_monthly").first().n
    assert top == wh.read("ads_top_cpu_host_monthly").count() > 0


def test_outliers_at_exactly_three_deviations_are_not_flagged(spark):
    from fleetstats.operators.metric_analysis import outlier_samples

    def day(values, host):
        return [(host, "cpu_pct", T(2026, 1, 1, 1, i), v) for i, v in enumerate(values)]

    # 0 nine times and 11: mean 1.1, deviation 9.9 = 3 * 3.3 exactly -> not an outlier.
    # 0 nineteen times and 10: mean 0.5, deviation 9.5 > 3 * 2.18 -> an outlier.
    rows = day([0.0] * 9 + [11.0], "H1") + day([0.0] * 19 + [10.0], "H2")
    out = outlier_samples(metric_detail(metrics(spark, rows))).collect()
    assert [(r.host_id, r.metric_value) for r in out] == [("H2", 10.0)]


def test_exact_halves_of_computed_values_round_up(spark):
    from fleetstats.operators.metric_analysis import day_over_day

    daily = spark.createDataFrame(
        [(dt.date(2026, 2, 16), "H1", "load_1m", 0.32), (dt.date(2026, 2, 17), "H1", "load_1m", 0.95)],
        "stat_date date, host_id string, metric_name string, avg_value double",
    )
    # 100 * (0.95 - 0.32) / 0.32 is exactly 196.875; in doubles it comes out as 196.87499999999997.
    got = {r.stat_date: r.change_pct for r in day_over_day(daily).collect()}
    assert got[dt.date(2026, 2, 17)] == 196.88
