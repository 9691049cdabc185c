"""Report-ready layer: availability, monthly top hosts and monthly alert overview.

These tables read the daily summaries, so their inputs are small (one row per
day and key) even when the raw feeds are very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.functions import count_if, month_of, ratio_pct, round_half_up


def host_availability(daily: DataFrame, metric: str = "cpu_pct", threshold: float = 80.0) -> DataFrame:
    """Per day and host, the percentage of its daily ``metric`` summary rows whose mean is below ``threshold``.

    The daily summary holds one row per day, host and metric, so the result is
    0 or 100; ``sample_availability`` gives the share of samples instead.
    """
    return (
        daily.where(F.col("metric_name") == metric)
        .groupBy("stat_date", "host_id")
        .agg(ratio_pct(count_if(F.col("avg_value") < threshold), F.count(F.lit(1))).alias("availability_pct"))
    )


def sample_availability(detail: DataFrame, metric: str = "cpu_pct", threshold: float = 80.0) -> DataFrame:
    """Per local day and host, the share of ``metric`` samples below ``threshold``, as a percentage."""
    return (
        detail.where(F.col("metric_name") == metric)
        .groupBy(F.col("ts_hour").cast("date").alias("stat_date"), F.col("host_id"))
        .agg(
            F.count(F.lit(1)).alias("sample_cnt"),
            count_if(F.col("metric_value") < threshold).alias("ok_cnt"),
        )
        .withColumn("availability_pct", ratio_pct(F.col("ok_cnt"), F.col("sample_cnt")))
    )


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int) -> DataFrame:
    """Keep the first ``n`` rows of each group in the given order.

    Spark plans ``row_number() <= n`` as a WindowGroupLimit on both sides of
    the shuffle: each task keeps only its local top ``n`` per group before
    shuffling, so a group with millions of candidates still moves only
    ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def top_hosts_monthly(daily: DataFrame, metric: str = "cpu_pct", n: int = 10) -> DataFrame:
    """The ``n`` hosts of each month with the highest unweighted mean of daily means, with their peak.

    Ranking uses the mean; ties go to the lower host id. The mean is taken
    to 9 places for ranking, so hosts whose means are equal are not split by
    floating-point noise in the order rows were summed. It is reported
    rounded to 2 places and the peak as a double.
    """
    monthly = (
        daily.where(F.col("metric_name") == metric)
        .groupBy(month_of(F.col("stat_date")).alias("stat_month"), F.col("host_id"))
        .agg(F.avg("avg_value").alias("_mean"), F.max("max_value").alias("_peak"))
    )
    top = top_n_per_group(monthly, ["stat_month"], [F.round("_mean", 9).desc(), F.asc("host_id")], n)
    return top.select(
        "stat_month",
        "host_id",
        round_half_up(F.col("_mean"), 2).alias("avg_cpu_pct"),
        F.col("_peak").cast("double").alias("peak_cpu_pct"),
    )


def alert_monthly(daily: DataFrame, severities: tuple[str, str] = ("P0", "P1")) -> DataFrame:
    """Per month and datacenter: total, first- and second-severity ticket rows, and mean recovery time.

    The recovery time is the plain mean of the daily group means (each day,
    business line and severity group weighs the same), rounded to 1 place.
    """
    first, second = severities
    return daily.groupBy(month_of(F.col("alert_date")).alias("stat_month"), F.col("datacenter")).agg(
        F.sum("alert_cnt").cast("bigint").alias("total_alerts"),
        F.sum(F.when(F.col("severity") == first, F.col("alert_cnt")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("p0_alerts"),
        F.sum(F.when(F.col("severity") == second, F.col("alert_cnt")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("p1_alerts"),
        round_half_up(F.avg("avg_duration_min"), 1).alias("avg_recovery_min"),
    )


def api_availability(daily: DataFrame, prefix: str = "/api/") -> DataFrame:
    """Per day and API URL (case-sensitive ``prefix``), the percentage of requests answered below status 500."""
    return daily.where(F.col("url").startswith(prefix)).select(
        "log_date",
        "url",
        "req_cnt",
        "err5xx_cnt",
        ratio_pct(F.col("req_cnt") - F.col("err5xx_cnt"), F.col("req_cnt")).alias("availability_pct"),
    )


def combined_availability(host: DataFrame, api: DataFrame) -> DataFrame:
    """Host and API availability in one table keyed by (stat_date, entity_type, entity_id)."""
    hosts = host.select(
        F.col("stat_date"),
        F.lit("host").alias("entity_type"),
        F.col("host_id").alias("entity_id"),
        F.col("availability_pct"),
    )
    apis = api.select(
        F.col("log_date").alias("stat_date"),
        F.lit("api").alias("entity_type"),
        F.col("url").alias("entity_id"),
        F.col("availability_pct"),
    )
    return hosts.unionByName(apis)
