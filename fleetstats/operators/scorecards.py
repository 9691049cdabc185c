"""Cross-feed views: a monthly host scorecard and a daily datacenter overview.

Each side is aggregated to its final grain before the sides are joined, so
the joins combine small per-key summaries rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import LOCAL_OFFSET_HOURS, count_if, local_time, month_of, round_half_up


def host_monthly_scorecard(daily: DataFrame, alerts: DataFrame, metric: str = "cpu_pct", threshold: float = 80.0) -> DataFrame:
    """Per host and local month: CPU mean and peak, CPU days, fully available days, alerts and P0 alerts.

    A day counts as available when its daily mean is below ``threshold``,
    which is exactly when the daily host availability is 100.
    """
    cpu = (
        daily.where(F.col("metric_name") == metric)
        .groupBy(month_of(F.col("stat_date")).alias("stat_month"), F.col("host_id"))
        .agg(
            F.avg("avg_value").alias("_mean"),
            F.max("max_value").cast("double").alias("peak_cpu_pct"),
            F.count(F.lit(1)).alias("cpu_days"),
            count_if(F.col("avg_value") < threshold).alias("available_days"),
        )
    )
    alert_counts = (
        alerts.where(F.col("host_id").isNotNull())
        .groupBy(month_of(F.col("alert_date")).alias("stat_month"), F.col("host_id"))
        .agg(F.count(F.lit(1)).alias("alert_cnt"), count_if(F.col("severity") == "P0").alias("p0_alert_cnt"))
    )
    joined = cpu.join(alert_counts, ["stat_month", "host_id"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "stat_month",
        "host_id",
        round_half_up(F.col("_mean"), 2).alias("avg_cpu_pct"),
        "peak_cpu_pct",
        F.coalesce(F.col("cpu_days"), zero).cast("bigint").alias("cpu_days"),
        F.coalesce(F.col("available_days"), zero).cast("bigint").alias("available_days"),
        F.coalesce(F.col("alert_cnt"), zero).cast("bigint").alias("alert_cnt"),
        F.coalesce(F.col("p0_alert_cnt"), zero).cast("bigint").alias("p0_alert_cnt"),
    )


def datacenter_daily_overview(
    hosts: DataFrame,
    samples: DataFrame,
    tickets: DataFrame,
    metric: str = "cpu_pct",
    offset_hours: int = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Per local day and datacenter: hosts reporting ``metric``, their mean sample, and distinct tickets raised.

    A host belongs to every datacenter its inventory rows name (NULL
    included); a host missing from the inventory belongs to the NULL
    datacenter. Samples are first reduced to one row per day and host.
    """
    placement = hosts.select("host_id", "datacenter").distinct()
    per_host_day = (
        samples.where((F.col("itemid") == metric) & F.col("value").isNotNull())
        .groupBy(local_time("clock_utc", offset_hours).cast("date").alias("stat_date"), F.col("hostid").alias("_h"))
        .agg(F.sum(F.col("value").cast("decimal(38,10)")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    cpu = (
        per_host_day.join(placement, F.col("_h") == F.col("host_id"), "left")
        .groupBy("stat_date", "datacenter")
        .agg(
            F.count_distinct("_h").cast("bigint").alias("host_cnt"),
            F.try_divide(F.sum("_sum"), F.sum("_n").cast("decimal(20,0)")).cast("double").alias("avg_cpu"),
        )
    )
    per_ticket = (
        tickets.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(F.min("created_at_utc").alias("_created"), F.min("host_id").alias("_h"))
        .select("ticket_id", local_time("_created", offset_hours).cast("date").alias("stat_date"), "_h")
    )
    ticket_counts = (
        per_ticket.join(placement, F.col("_h") == F.col("host_id"), "left")
        .groupBy("stat_date", "datacenter")
        .agg(F.count_distinct("ticket_id").cast("bigint").alias("ticket_cnt"))
    )
    c = cpu.alias("c")
    t = ticket_counts.alias("t")
    cond = (F.col("c.stat_date") == F.col("t.stat_date")) & F.col("c.datacenter").eqNullSafe(F.col("t.datacenter"))
    joined = c.join(t, cond, "full_outer")
    in_cpu = F.col("c.stat_date").isNotNull()
    return joined.select(
        F.coalesce(F.col("c.stat_date"), F.col("t.stat_date")).alias("stat_date"),
        F.when(in_cpu, F.col("c.datacenter")).otherwise(F.col("t.datacenter")).alias("datacenter"),
        F.coalesce(F.col("c.host_cnt"), F.lit(0).cast("bigint")).alias("host_cnt"),
        F.col("c.avg_cpu").alias("avg_cpu"),
        F.coalesce(F.col("t.ticket_cnt"), F.lit(0).cast("bigint")).alias("ticket_cnt"),
    )
