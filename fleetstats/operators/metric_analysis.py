"""Analyses over metric detail and daily summaries.

Window functions here are partitioned by host (and metric) over daily or
hourly summary rows, so a partition holds at most one row per day or hour of
the period: its size is bounded by the calendar, not by how many samples a
busy host sends. Sample-level analyses aggregate first and join the small
per-group statistics back.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from fleetstats.functions import exact_mean, month_of, round_half_up
from fleetstats.operators.quality import STANDARD_METRICS


def _day_number(d) -> F.Column:
    """Days since 1970-01-01, for range windows over dates."""
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def hourly_rollup(detail: DataFrame) -> DataFrame:
    """One row per local hour, host and metric: sample count, exact mean, maximum and minimum."""
    return detail.groupBy("ts_hour", "host_id", "metric_name").agg(
        F.count(F.lit(1)).alias("sample_cnt"),
        exact_mean("metric_value").alias("avg_value"),
        F.max("metric_value").cast("double").alias("max_value"),
        F.min("metric_value").cast("double").alias("min_value"),
    )


def missing_hours(detail: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Local days with fewer than 24 sampled hours, per host and standard metric, between each series' first and last day.

    Days with no sample at all are included (24 missing hours): each sampled day
    also brings the empty days up to the next one.
    """
    wanted = metrics or STANDARD_METRICS
    present = (
        detail.where(F.col("metric_name").isin(wanted))
        .groupBy(F.col("ts_hour").cast("date").alias("stat_date"), F.col("host_id"), F.col("metric_name"))
        .agg(F.count_distinct("ts_hour").alias("present_hours"))
    )
    following = F.lead("stat_date").over(Window.partitionBy("host_id", "metric_name").orderBy("stat_date"))
    own = F.struct("stat_date", F.col("present_hours").cast("bigint").alias("present_hours"))
    # The day itself when no other follows, or when the next is its neighbour.
    last_empty = F.greatest("stat_date", F.coalesce(F.date_sub("next_date", 1), F.col("stat_date")))
    empty = F.transform(
        F.filter(F.sequence("stat_date", last_empty), lambda day: day > F.col("stat_date")),
        lambda day: F.struct(day.alias("stat_date"), F.lit(0).cast("bigint").alias("present_hours")),
    )
    days = present.withColumn("next_date", following).select("host_id", "metric_name", F.inline(F.concat(F.array(own), empty)))
    missing = (F.lit(24) - F.col("present_hours")).cast("bigint").alias("missing_hours")
    return days.select("stat_date", "host_id", "metric_name", "present_hours", missing).where(F.col("missing_hours") > 0)


def monthly_percentile(detail: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Exact continuous percentile of all samples per local month, host and metric.

    Daily percentiles cannot be combined into a monthly one, so this reads the
    detail rows. Spark's exact percentile keeps a count per distinct value and
    merges those counts before the shuffle; readings have two decimals, so the
    state per group stays small however many samples a host sends.
    """
    # Readings have 2 places and the interpolation fraction has 2 places, so the
    # exact percentile has at most 4; rounding at 6 only removes float noise.
    return detail.groupBy(
        month_of(F.col("ts_hour")).alias("stat_month"), F.col("host_id"), F.col("metric_name")
    ).agg(
        F.count(F.lit(1)).alias("sample_cnt"),
        F.round(F.percentile(F.col("metric_value").cast("double"), F.lit(quantile)), 6).alias("p95_value"),
    )


def outlier_samples(detail: DataFrame, sigmas: int = 3) -> DataFrame:
    """Samples more than ``sigmas`` population standard deviations from their local-day group mean.

    Group sums are aggregated first (one row per day, host and metric) and
    joined back on the group key; a busy host's day is never gathered into
    one window partition. The test ``|x - mean| > k * std`` is decided exactly
    in decimal arithmetic as ``(n*x - sum)^2 > k^2 * (n*sumsq - sum^2)``, so a
    sample lying exactly ``k`` deviations out is never misjudged by rounding.
    Only samples that a cheaper test in doubles finds near or beyond the limit
    come to that.
    """
    keyed = detail.withColumn("_date", F.col("ts_hour").cast("date"))
    v = F.col("metric_value")
    stats = keyed.groupBy("_date", "host_id", "metric_name").agg(
        F.count(F.lit(1)).cast("decimal(20,0)").alias("_n"),
        F.sum(v).alias("_sum"),
        F.sum(v * v).alias("_sumsq"),
    )
    spread = F.col("_n") * F.col("_sumsq") - F.col("_sum") * F.col("_sum")
    stats = stats.select(
        "_date",
        "host_id",
        "metric_name",
        "_n",
        "_sum",
        spread.alias("_spread"),
        F.try_divide(F.col("_sum"), F.col("_n")).cast("double").alias("day_mean"),
        F.sqrt(F.try_divide(spread.cast("double"), (F.col("_n") * F.col("_n")).cast("double"))).alias("day_std"),
    ).where(F.col("_spread") > 0)
    joined = keyed.join(stats, ["_date", "host_id", "metric_name"], "inner")
    scaled_dev = F.col("_n") * v - F.col("_sum")
    outlier = scaled_dev * scaled_dev > F.lit(sigmas * sigmas).cast("decimal(10,0)") * F.col("_spread")
    value = v.cast("double")
    # Doubles err by less than a 10^-15th of the numbers they are computed from.
    slack = (F.abs(value) + F.abs("day_mean")) * F.lit(1e-15)
    near = F.abs(value - F.col("day_mean")) + slack >= F.col("day_std") * F.lit(sigmas * (1 - 1e-9))
    return joined.where(near & outlier).select(
        "host_id",
        "metric_name",
        "ts_beijing",
        value.alias("metric_value"),
        "day_mean",
        "day_std",
        ((value - F.col("day_mean")) / F.col("day_std")).alias("z_score"),
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each daily mean beside the same host and metric's mean on the previous calendar day, with the change in percent."""
    before = F.lag(F.struct("stat_date", "avg_value")).over(Window.partitionBy("host_id", "metric_name").orderBy("stat_date"))
    joined = daily.select("stat_date", "host_id", "metric_name", "avg_value", before.alias("_before")).withColumn(
        "prev_avg_value",
        F.when(F.col("_before.stat_date") == F.date_sub("stat_date", 1), F.col("_before.avg_value")),
    )
    change = F.when(
        F.col("prev_avg_value") != 0,
        F.lit(100.0) * (F.col("avg_value") - F.col("prev_avg_value")) / F.col("prev_avg_value"),
    )
    return joined.select(
        "stat_date", "host_id", "metric_name", "avg_value", "prev_avg_value", round_half_up(change, 2).alias("change_pct")
    )


def rolling_mean(daily: DataFrame, metric: str = "cpu_pct", days: int = 7) -> DataFrame:
    """Per host and day, the plain mean of the host's daily means over the last ``days`` calendar days (missing days skipped)."""
    rows = daily.where(F.col("metric_name") == metric).select(
        "host_id", "stat_date", "avg_value", _day_number(F.col("stat_date")).alias("_day")
    )
    w = Window.partitionBy("host_id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return rows.select(
        "host_id",
        "stat_date",
        F.count(F.lit(1)).over(w).alias("days_in_window"),
        F.avg("avg_value").over(w).alias("rolling_avg"),
    )


def busy_streaks(daily: DataFrame, metric: str = "cpu_pct", threshold: float = 80.0, min_days: int = 2) -> DataFrame:
    """Runs of consecutive calendar days on which a host's daily mean stayed at ``threshold`` or more."""
    busy = daily.where((F.col("metric_name") == metric) & (F.col("avg_value") >= threshold)).select(
        "host_id", "stat_date"
    )
    w = Window.partitionBy("host_id").orderBy("stat_date")
    islands = busy.withColumn("_island", _day_number(F.col("stat_date")) - F.row_number().over(w))
    streaks = islands.groupBy("host_id", "_island").agg(
        F.min("stat_date").alias("start_date"), F.max("stat_date").alias("end_date")
    )
    return streaks.select(
        "host_id",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("bigint").alias("days"),
    ).where(F.col("days") >= min_days)


EWMA_SCHEMA = StructType(
    [
        StructField("host_id", StringType()),
        StructField("ts_hour", TimestampNTZType()),
        StructField("avg_value", DoubleType()),
        StructField("baseline", DoubleType()),
        StructField("ewma", DoubleType()),
        StructField("deviation", DoubleType()),
        StructField("flagged", BooleanType()),
    ]
)


def ewma_baseline(hourly: DataFrame, metric: str = "cpu_pct", alpha: float = 0.3, limit: float = 20.0) -> DataFrame:
    """Per host, an exponentially weighted baseline over its hourly means, flagging hours far from it.

    The recurrence ``ewma = alpha * x + (1 - alpha) * previous`` is sequential,
    so each host's hourly series is handed to pandas as one group. A group is
    one row per hour of the period, bounded by the calendar.
    """

    def per_host(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts_hour", kind="mergesort").reset_index(drop=True)
        x = pdf["avg_value"].astype("float64")
        ewma = x.ewm(alpha=alpha, adjust=False).mean()
        baseline = ewma.shift(1)
        deviation = x - baseline
        flagged = deviation.abs().gt(limit).fillna(False).astype(bool)
        return pd.DataFrame(
            {
                "host_id": pdf["host_id"],
                "ts_hour": pdf["ts_hour"],
                "avg_value": x,
                "baseline": baseline,
                "ewma": ewma,
                "deviation": deviation,
                "flagged": flagged,
            }
        )

    rows = hourly.where(F.col("metric_name") == metric).select("host_id", "ts_hour", "avg_value")
    return rows.groupBy("host_id").applyInPandas(per_host, EWMA_SCHEMA)


def approx_monthly_quantiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile per local month, host and metric.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most ``n / accuracy``; it returns values that occur in
    the data.
    """
    q = F.percentile_approx(F.col("metric_value").cast("double"), [0.5, 0.95, 0.99], accuracy)
    grouped = detail.groupBy(
        month_of(F.col("ts_hour")).alias("stat_month"), F.col("host_id"), F.col("metric_name")
    ).agg(F.count(F.lit(1)).alias("sample_cnt"), q.alias("_q"))
    return grouped.select(
        "stat_month",
        "host_id",
        "metric_name",
        "sample_cnt",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def host_health_daily(daily: DataFrame, hot: float = 90.0) -> DataFrame:
    """CPU, memory and disk daily means side by side per local day and host, flagging days where any reached ``hot``."""
    metrics = ["cpu_pct", "mem_pct", "disk_pct"]
    wide = (
        daily.where(F.col("metric_name").isin(metrics))
        .groupBy("stat_date", "host_id")
        .pivot("metric_name", metrics)
        .agg(F.first("avg_value"))
    )
    hottest = F.greatest(*[F.coalesce(F.col(m), F.lit(float("-inf"))) for m in metrics])
    return wide.select(
        "stat_date",
        "host_id",
        F.col("cpu_pct").alias("cpu_avg"),
        F.col("mem_pct").alias("mem_avg"),
        F.col("disk_pct").alias("disk_avg"),
        (hottest >= hot).alias("hot"),
    )


def rule_violations_daily(normalized: DataFrame) -> DataFrame:
    """Per local day, host and standard metric: samples checked against a unit rule and those outside its range."""
    ruled = normalized.where(F.col("in_range").isNotNull())
    local_day = F.timestamp_add("HOUR", F.lit(8), F.col("clock_utc")).cast("date")
    return ruled.groupBy(local_day.alias("stat_date"), "host_id", "metric_name").agg(
        F.count(F.lit(1)).alias("sample_cnt"),
        F.coalesce(F.count_if(~F.col("in_range")), F.lit(0)).cast("bigint").alias("violation_cnt"),
    )


def source_reconciliation(export_hourly: DataFrame, history_hourly: DataFrame) -> DataFrame:
    """Per host and metric, how the hourly means of two sources of the same metric agree over the hours both cover.

    Both inputs are hourly rollups (one row per hour, host and metric), so the
    join combines summaries, never raw samples.
    """
    e = export_hourly.select("ts_hour", "host_id", "metric_name", F.col("avg_value").alias("_export"))
    h = history_hourly.select("ts_hour", "host_id", "metric_name", F.col("avg_value").alias("_history"))
    both = e.join(h, ["ts_hour", "host_id", "metric_name"], "inner")
    gap = F.abs(F.col("_export") - F.col("_history"))
    return both.groupBy("host_id", "metric_name").agg(
        F.count(F.lit(1)).alias("shared_hours"),
        F.avg(gap).alias("mean_abs_diff"),
        F.max(gap).alias("max_abs_diff"),
    )
