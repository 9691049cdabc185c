"""Daily summary layer: one row per local day and business key.

All three summaries are single hash aggregations: Spark combines rows on the
map side before the shuffle, so a busy host or URL costs no more shuffle than
a quiet one. NULL keys form their own groups and text keys are compared as
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import count_if, exact_mean, round_half_up


def metric_daily(detail: DataFrame, quantile: float = 0.95, quantile_places: int = 4) -> DataFrame:
    """Mean, maximum, minimum, exact continuous percentile and sample count per local day, host and metric.

    The percentile interpolates linearly at position ``quantile * (n - 1)``
    and is rounded to ``quantile_places``. Spark keeps a count per distinct
    value for it and merges those maps before the shuffle, so memory follows
    the number of distinct readings in a group, not the number of samples.
    """
    return detail.groupBy(
        F.col("ts_hour").cast("date").alias("stat_date"), F.col("host_id"), F.col("metric_name")
    ).agg(
        exact_mean("metric_value").alias("avg_value"),
        F.max("metric_value").alias("max_value"),
        F.min("metric_value").alias("min_value"),
        round_half_up(F.percentile(F.col("metric_value").cast("double"), F.lit(quantile)), quantile_places).alias(
            "p95_value"
        ),
        F.count(F.lit(1)).alias("sample_cnt"),
    )


def alert_daily(detail: DataFrame) -> DataFrame:
    """Ticket rows, total and mean duration, and distinct hosts per local day, datacenter, business line and severity."""
    return detail.groupBy("alert_date", "datacenter", "biz_line", "severity").agg(
        F.count(F.lit(1)).alias("alert_cnt"),
        F.sum("duration_min").cast("bigint").alias("total_duration_min"),
        F.avg("duration_min").cast("double").alias("avg_duration_min"),
        F.count_distinct("host_id").cast("bigint").alias("affected_host_cnt"),
    )


def request_daily(detail: DataFrame) -> DataFrame:
    """Requests, bytes, server errors (status 500 and up) and not-found responses per local day and URL."""
    return detail.groupBy("log_date", "url").agg(
        F.count(F.lit(1)).alias("req_cnt"),
        F.sum("bytes_clean").cast("bigint").alias("total_bytes"),
        count_if(F.col("status") >= 500).alias("err5xx_cnt"),
        count_if(F.col("status") == 404).alias("err404_cnt"),
    )
