"""Reports over the report-ready tables.

Reports return small ordered DataFrames. Sort-with-limit plans as
TakeOrderedAndProject, which keeps only the top rows per task; nothing but
the final rows reaches the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import count_if, ratio_pct, round_half_up


def alert_overview(monthly: DataFrame, n: int = 10) -> DataFrame:
    """Newest months first, busiest datacenter first within a month; the first ``n`` rows."""
    return monthly.orderBy(
        F.col("stat_month").desc(), F.col("total_alerts").desc(), F.col("datacenter").asc_nulls_last()
    ).limit(n)


def top_hosts(top: DataFrame, month: str | dt.date, n: int = 10) -> DataFrame:
    """The top CPU hosts of one month (first day of the month), highest mean first."""
    month_lit = F.lit(str(month)).cast("date")
    return (
        top.where(F.col("stat_month") == month_lit)
        .orderBy(F.col("avg_cpu_pct").desc(), F.col("host_id").asc())
        .limit(n)
        .select("host_id", "avg_cpu_pct", "peak_cpu_pct")
    )


def host_trend(availability: DataFrame, host_id: str) -> DataFrame:
    """One host's daily availability, oldest day first, over the whole period."""
    return (
        availability.where(F.col("host_id") == host_id)
        .select("stat_date", "availability_pct")
        .orderBy(F.col("stat_date").asc())
    )


def busiest_apis(api: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest (day, URL) rows; the day is not shown, so a URL may repeat."""
    return (
        api.orderBy(F.col("req_cnt").desc(), F.col("log_date").asc(), F.col("url").asc())
        .limit(n)
        .select("url", "req_cnt", "err5xx_cnt", "availability_pct")
    )


def weekly_operations(hosts: DataFrame, daily: DataFrame, alerts: DataFrame, apis: DataFrame, metric: str = "cpu_pct") -> DataFrame:
    """One row per week (Monday to Sunday, local dates) that any input has rows in.

    ``hosts`` and ``apis`` are the availability tables, ``daily`` the metric summary and
    ``alerts`` the alert detail. Without rows of an input, its counts are 0 and its other columns NULL.
    """

    def week(day: str) -> Column:
        return F.date_sub(F.col(day), F.weekday(day)).alias("week_start")

    availability = hosts.groupBy(week("stat_date")).agg(
        round_half_up(F.avg("availability_pct"), 2).alias("host_availability_pct")
    )
    means = daily.where(F.col("metric_name") == metric).groupBy(week("stat_date"), "host_id").agg(F.avg("avg_value").alias("mean"))
    # Means are compared to 9 places, so that equal ones tie whatever the order of their sums.
    first = F.min(F.struct((-F.round("mean", 9)).alias("rank"), "host_id", "mean")).alias("top")
    busiest = means.groupBy("week_start").agg(first).select(
        "week_start", F.col("top.host_id").alias("top_cpu_host"), round_half_up(F.col("top.mean"), 2).alias("top_cpu_pct")
    )
    raised = alerts.groupBy(week("alert_date")).agg(
        F.count(F.lit(1)).alias("total_alerts"),
        count_if(F.col("severity") == "P0").alias("p0_alerts"),
        count_if(F.col("severity") == "P1").alias("p1_alerts"),
    )
    answered = apis.groupBy(week("log_date")).agg(
        F.sum("req_cnt").alias("api_req_cnt"), F.sum("err5xx_cnt").alias("api_err5xx_cnt")
    )
    joined = availability
    for other in (busiest, raised, answered):
        joined = joined.join(other, "week_start", "full")
    counts = ["total_alerts", "p0_alerts", "p1_alerts", "api_req_cnt", "api_err5xx_cnt"]
    return joined.where(F.col("week_start").isNotNull()).select(
        "week_start",
        "host_availability_pct",
        "top_cpu_host",
        "top_cpu_pct",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        ratio_pct(F.col("api_req_cnt") - F.col("api_err5xx_cnt"), F.col("api_req_cnt")).alias("api_availability_pct"),
    )


def head_with_total(report: DataFrame, order: Sequence[Column], n: int = 15) -> DataFrame:
    """The first ``n`` rows of a report in its order, each carrying the report's total row count.

    The total is a scalar subquery over the report, so the full report is
    counted on the executors and never collected.
    """
    total = report.agg(F.count(F.lit(1)).alias("total_rows")).scalar()
    return report.orderBy(*order).limit(n).withColumn("total_rows", total)
