"""Analyses of web traffic over the request detail and daily URL summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.functions import LOCAL_ZONE, count_if, iso_to_utc, month_of, ratio_pct, safe_ratio, zone_wall_clock


def top_clients_daily(detail: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` client addresses with the most requests on each local day, with their bytes.

    Requests are counted per (day, address) with map-side combining, so one
    very frequent address costs one row per task; the ranking keeps only the
    local top ``n`` per day in each task before the final shuffle.
    """
    per_client = detail.groupBy("log_date", "remote_addr").agg(
        F.count(F.lit(1)).alias("req_cnt"), F.sum("bytes_clean").cast("bigint").alias("total_bytes")
    )
    w = Window.partitionBy("log_date").orderBy(F.desc("req_cnt"), F.asc("remote_addr"))
    ranked = per_client.withColumn("client_rank", F.row_number().over(w)).where(F.col("client_rank") <= n)
    return ranked.select("log_date", "remote_addr", "client_rank", "req_cnt", "total_bytes")


def status_breakdown(raw: DataFrame) -> DataFrame:
    """Requests per URL split by status class (2xx to 5xx, anything else including NULL as other)."""
    status = F.col("status")

    def in_class(lo: int) -> F.Column:
        return count_if(status.between(lo, lo + 99))

    return raw.groupBy("url").agg(
        F.count(F.lit(1)).alias("req_cnt"),
        in_class(200).alias("cnt_2xx"),
        in_class(300).alias("cnt_3xx"),
        in_class(400).alias("cnt_4xx"),
        in_class(500).alias("cnt_5xx"),
        count_if(status.isNull() | ~status.between(200, 599)).alias("cnt_other"),
    )


def hourly_profile(detail: DataFrame) -> DataFrame:
    """Traffic by local hour of day: requests, mean per day over all days of the log, and server-error share.

    Requests are first counted per (hour of day, day), a table of at most 24
    rows per day. Each hour keeps its days, and the 24 hours together give the
    days of the whole log, so the log is scanned once.
    """
    per_hour_day = detail.groupBy(F.hour("ts_beijing").alias("hour_of_day"), F.col("log_date")).agg(
        F.count(F.lit(1)).alias("_req"), count_if(F.col("status") >= 500).alias("_err")
    )
    per_hour = per_hour_day.groupBy("hour_of_day").agg(
        F.sum("_req").cast("bigint").alias("req_cnt"), F.sum("_err").alias("_err"), F.collect_set("log_date").alias("_days")
    )
    all_hours = Window.partitionBy(F.lit(0))
    days = F.size(F.array_distinct(F.flatten(F.col("_all_days"))))
    return per_hour.withColumn("_all_days", F.collect_list("_days").over(all_hours)).select(
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "req_cnt",
        safe_ratio(F.col("req_cnt"), days).alias("avg_req_per_day"),
        safe_ratio(F.col("_err"), F.col("req_cnt")).alias("err5xx_share"),
    )


def error_spikes(
    daily: DataFrame,
    prefix: str = "/api/",
    lookback_days: int = 7,
    min_requests: int = 20,
    min_rate: float = 0.05,
    factor: float = 3.0,
) -> DataFrame:
    """API days whose server-error rate reaches ``min_rate`` and ``factor`` times the URL's own rate of the previous days.

    The baseline pools errors and requests of the same URL over the
    ``lookback_days`` calendar days before (a range window over one row per
    day and URL).
    """
    rows = daily.where(F.col("url").startswith(prefix)).withColumn(
        "_day", F.datediff("log_date", F.lit("1970-01-01").cast("date"))
    )
    w = Window.partitionBy("url").orderBy("_day").rangeBetween(-lookback_days, -1)
    with_base = rows.select(
        "log_date",
        "url",
        "req_cnt",
        "err5xx_cnt",
        safe_ratio(F.col("err5xx_cnt"), F.col("req_cnt")).alias("error_rate"),
        safe_ratio(F.sum("err5xx_cnt").over(w), F.sum("req_cnt").over(w)).alias("baseline_rate"),
        F.sum("err5xx_cnt").over(w).alias("_base_err"),
        F.sum("req_cnt").over(w).alias("_base_req"),
    )
    # Whole numbers decide, so that a rate of exactly ``factor`` times the baseline counts.
    spiked = F.col("err5xx_cnt") * F.col("_base_req") >= F.lit(factor) * F.col("_base_err") * F.col("req_cnt")
    flagged = with_base.where(
        (F.col("req_cnt") >= min_requests)
        & F.col("baseline_rate").isNotNull()
        & (F.col("error_rate") >= min_rate)
        & spiked
    )
    return flagged.drop("_base_err", "_base_req")


def monthly_api_availability(detail: DataFrame, prefix: str = "/api/") -> DataFrame:
    """Monthly availability per API URL weighted by requests (not a mean of daily percentages)."""
    per_month = (
        detail.where(F.col("url").startswith(prefix))
        .groupBy(month_of(F.col("log_date")).alias("stat_month"), F.col("url"))
        .agg(F.count(F.lit(1)).alias("req_cnt"), count_if(F.col("status") >= 500).alias("err5xx_cnt"))
    )
    return per_month.withColumn(
        "availability_pct", ratio_pct(F.col("req_cnt") - F.col("err5xx_cnt"), F.col("req_cnt"))
    )


def approx_distinct_clients(detail: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact requests and an HLL estimate of distinct client addresses per local day and URL.

    The sketch is a mergeable HyperLogLog (``hll_sketch_agg``): small groups
    are counted exactly in its list mode, large ones within about
    ``1.04 / sqrt(2 ** lg_config_k)`` relative error, and sketches merge
    before the shuffle.
    """
    grouped = detail.groupBy("log_date", "url").agg(
        F.count(F.lit(1)).alias("req_cnt"),
        F.hll_sketch_agg(F.col("remote_addr"), lg_config_k).alias("_sketch"),
    )
    return grouped.select(
        "log_date", "url", "req_cnt", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_clients")
    )


def heavy_urls(detail: DataFrame, share: float = 0.01, error: float = 0.0025, tracked: int = 10_000) -> DataFrame:
    """Per local day, the URLs carrying at least ``share`` of the day's requests, found with a frequent-items sketch.

    A sketch counts ``tracked`` URLs per day and merges before and after the shuffle. Its
    estimates are within a few ``1 / tracked`` of the day's requests N, so reporting
    estimates of at least ``(share - error) * N`` returns every URL with ``share * N``
    requests and none below ``(share - 2 * error) * N``.
    """
    most = int(1 / (share - 2 * error)) + 1  # no more URLs can carry such a share
    days = detail.groupBy("log_date").agg(
        F.expr(f"approx_top_k(url, {most}, {tracked}) FILTER (WHERE url IS NOT NULL)").alias("_top"),
        F.count(F.lit(1)).alias("day_req_cnt"),
    )
    return (
        days.select("log_date", "day_req_cnt", F.inline("_top").alias("url", "cnt"))
        .where(F.col("cnt") >= F.lit(share - error) * F.col("day_req_cnt"))
        .select("log_date", "url", F.col("cnt").alias("approx_req_cnt"), "day_req_cnt")
    )


def api_latency(log: DataFrame, prefix: str = "/api/", zone: str = LOCAL_ZONE) -> DataFrame:
    """Per local day and API URL: timed requests, exact percentiles of their durations, and the longest.

    The percentiles keep a count per distinct millisecond, so a busy URL costs little state.
    """
    timed = log.where(
        F.col("url").startswith(prefix) & F.col("timestamp_utc").isNotNull() & F.col("request_ms").isNotNull()
    )
    day = zone_wall_clock(iso_to_utc(F.col("timestamp_utc")), zone).cast("date")
    return timed.groupBy(day.alias("log_date"), "url").agg(
        F.count(F.lit(1)).alias("req_cnt"),
        F.percentile("request_ms", 0.5).alias("p50_ms"),
        F.percentile("request_ms", 0.95).alias("p95_ms"),
        F.percentile("request_ms", 0.99).alias("p99_ms"),
        F.max("request_ms").alias("max_ms"),
    )
