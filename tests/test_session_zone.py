"""Jobs give the same rows whatever the session time zone or ANSI setting is."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, expected, rows_of_spark

from fleetstats.plans import analysis, reports, warehouse

TIME_SENSITIVE = {
    "dwd_nginx_log_dtl": warehouse.request_detail_table,
    "dws_host_metric_daily": warehouse.metric_daily_table,
    "dws_alert_daily": warehouse.alert_daily_table,
    "ads_top_cpu_host_monthly": warehouse.top_cpu_hosts_table,
    "report_top_cpu": reports.report_top_cpu,
    "access_log_to_utc": analysis.access_log_to_utc,
    "land_zabbix_history": analysis.land_zabbix_history,
    "land_shipped_access_lines": analysis.land_shipped_access_lines,
    "shipping_lag_report": analysis.shipping_lag_report,
    "stale_inventory_hosts": analysis.stale_inventory_hosts,
    "metric_missing_hours": analysis.metric_missing_hours,
    "hourly_traffic_profile": analysis.hourly_traffic_profile,
    "ticket_backlog_daily": analysis.ticket_backlog_daily,
    "alert_incidents": analysis.alert_incidents,
    "ticket_metric_context": analysis.ticket_metric_context,
    "datacenter_daily_overview": analysis.datacenter_daily_overview,
    "rolling_7d_cpu": analysis.rolling_7d_cpu,
}


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("name", sorted(TIME_SENSITIVE))
def test_job_ignores_session_zone(spark, sf_odd, name, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = rows_of_spark(TIME_SENSITIVE[name](spark, sf_odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    _, want = expected(sf_odd, name)
    assert_same_rows(got, want, ordered=name.startswith("report_"))


CAST_HEAVY = {
    "dwd_host_metric_dtl": warehouse.metric_detail_table,
    "dwd_nginx_log_dtl": warehouse.request_detail_table,
    "ads_api_availability": warehouse.api_availability_table,
    "access_log_to_utc": analysis.access_log_to_utc,
    "land_shipped_access_lines": analysis.land_shipped_access_lines,
    "feed_quality_report": analysis.feed_quality_report,
}


@pytest.mark.parametrize("name", sorted(CAST_HEAVY))
def test_job_gives_the_same_rows_without_ansi_mode(spark, sf_odd, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = rows_of_spark(CAST_HEAVY[name](spark, sf_odd))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    _, want = expected(sf_odd, name)
    assert_same_rows(got, want)
