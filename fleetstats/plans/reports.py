"""Report jobs over the report-ready tables, computed from a source folder of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.operators.detail import metric_detail
from fleetstats.operators.marts import combined_availability, sample_availability, top_hosts_monthly
from fleetstats.operators.reports import (
    alert_overview,
    busiest_apis,
    head_with_total,
    host_trend,
    top_hosts,
    weekly_operations,
)
from fleetstats.operators.summary import metric_daily
from fleetstats.plans.warehouse import derive_from_feeds
from fleetstats.sinks.warehouse import Warehouse
from fleetstats.sources.feeds import read_feed

# Month shown by the monthly top-CPU report unless another is asked for.
DEFAULT_REPORT_MONTH = "2026-01-01"
# Host followed by the availability trend report unless another is asked for.
DEFAULT_TREND_HOST = "H0000007"


def report_alert_overview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ten newest monthly datacenter alert rows, busiest first within a month."""
    return alert_overview(derive_from_feeds(spark, source_dir, "ads_alert_monthly_summary"), n)


def report_top_cpu(
    spark: SparkSession, source_dir: str, month: str = DEFAULT_REPORT_MONTH, n: int = 10
) -> DataFrame:
    """The top CPU hosts of one month, highest mean first."""
    return top_hosts(derive_from_feeds(spark, source_dir, "ads_top_cpu_host_monthly"), month, n)


def report_host_trend(spark: SparkSession, source_dir: str, host_id: str = DEFAULT_TREND_HOST) -> DataFrame:
    """One host's daily availability over the whole period, oldest day first."""
    return host_trend(derive_from_feeds(spark, source_dir, "ads_host_availability"), host_id)


def report_api_availability(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ten busiest daily API rows with server errors and availability (the date is not shown)."""
    return busiest_apis(derive_from_feeds(spark, source_dir, "ads_api_availability"), n)


def report_head_with_total(
    spark: SparkSession, source_dir: str, host_id: str = DEFAULT_TREND_HOST, n: int = 15
) -> DataFrame:
    """Preview of the host trend report: its first ``n`` rows plus the report's total row count."""
    report = host_trend(derive_from_feeds(spark, source_dir, "ads_host_availability"), host_id)
    return head_with_total(report, [F.col("stat_date").asc()], n)


def weekly_ops_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per week: host and API availability, the busiest host and alert counts."""
    tables = ("ads_host_availability", "dws_host_metric_daily", "dwd_alert_dtl", "ads_api_availability")
    return weekly_operations(*[derive_from_feeds(spark, source_dir, t) for t in tables])


def top_cpu_hosts_from_raw(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Raw samples straight to the ``n`` highest-CPU hosts of each month.

    Only CPU samples are needed; the metric filter is pushed through the
    daily aggregation down to the Parquet scan.
    """
    detail = metric_detail(read_feed(spark, source_dir, "metric_export"))
    return top_hosts_monthly(metric_daily(detail).where(F.col("metric_name") == "cpu_pct"), "cpu_pct", n)


def host_sample_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily host availability as the share of CPU samples below 80."""
    detail = metric_detail(read_feed(spark, source_dir, "metric_export"))
    return sample_availability(detail)


def availability_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host and API availability in one stored table, ``ads_availability``."""
    host = derive_from_feeds(spark, source_dir, "ads_host_availability")
    api = derive_from_feeds(spark, source_dir, "ads_api_availability")
    wh = Warehouse.for_source(spark, source_dir, "tables")
    return wh.replace(combined_availability(host, api), "ads_availability")
