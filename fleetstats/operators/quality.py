"""Data-quality checks on the raw feeds and the host inventory.

Every check is an aggregation: feeds are reduced per host or per row value
before anything is joined to the inventory, so the joins handle one row per
distinct key rather than one row per sample.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.functions import count_if
from fleetstats.sinks.warehouse import ensure_checkpoint_dir

STANDARD_METRICS = ["cpu_pct", "mem_pct", "disk_pct", "net_in_kbps"]
PERCENT_METRICS = ["cpu_pct", "mem_pct", "disk_pct"]


def _known_hosts(hosts: DataFrame) -> DataFrame:
    return hosts.where(F.col("host_id").isNotNull()).select(F.col("host_id").alias("_known_id")).distinct()


def _is_repeat(df: DataFrame) -> Column:
    """True for all but one of the rows that are equal in every column, NULLs equal to each other.

    Sorting brings equal rows side by side, which needs no table of all distinct
    rows in memory. The hash comes first in the order, as it tells rows apart fastest.
    """
    return F.row_number().over(Window.partitionBy(F.xxhash64(*df.columns), *df.columns).orderBy(F.lit(1))) > 1


def repeated_rows(df: DataFrame) -> DataFrame:
    """Single row (total_rows, repeated_row): rows minus distinct rows, NULLs equal to each other."""
    return df.select(_is_repeat(df).alias("_repeat")).agg(
        F.count(F.lit(1)).alias("total_rows"), count_if(F.col("_repeat")).alias("repeated_row")
    )


def _unpivot(feed: str, wide: DataFrame, names: list[str]) -> DataFrame:
    return wide.unpivot(["total_rows"], names, "check_name", "bad_rows").select(
        F.lit(feed).alias("feed"), "check_name", F.col("bad_rows").cast("bigint"), "total_rows"
    )


def _feed_report(
    feed: str,
    df: DataFrame,
    row_checks: dict[str, Column],
    host_col: str | None,
    hosts: DataFrame,
) -> DataFrame:
    """Row checks, the unknown-host check (a NULL host counts as unknown) and repeated rows of one feed.

    One scan and one shuffle, which finds the repeats. The per-host rollup of
    the checked rows is small and is the only part joined to the inventory.
    """
    host = F.col(host_col) if host_col is not None else F.lit(None).cast("string")
    checked = df.select(
        host.alias("_host"),
        _is_repeat(df).alias("repeated_row"),
        *[expr.alias(name) for name, expr in row_checks.items()],
    )
    per_host = checked.groupBy("_host").agg(
        F.count(F.lit(1)).alias("_rows"), *[count_if(F.col(name)).alias(name) for name in ["repeated_row", *row_checks]]
    )
    checks = list(row_checks) + ["repeated_row"]
    if host_col is not None:
        known = _known_hosts(hosts)
        per_host = per_host.join(known, F.col("_host") == F.col("_known_id"), "left").withColumn(
            "unknown_host", F.when(F.col("_known_id").isNull(), F.col("_rows")).otherwise(F.lit(0))
        )
        checks.append("unknown_host")
    totals = per_host.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in checks],
    )
    return _unpivot(feed, totals, checks)


def feed_quality(hosts: DataFrame, metrics: DataFrame, requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row (feed, check_name, bad_rows, total_rows) per feed and check; 0 when a feed is clean."""
    value = F.col("value")
    metric_report = _feed_report(
        "metric_export",
        metrics,
        {
            "null_value": value.isNull(),
            "out_of_range": (value < 0) | ((value > 100) & F.col("itemid").isin(PERCENT_METRICS)),
            "unknown_metric": ~F.col("itemid").isin(STANDARD_METRICS) | F.col("itemid").isNull(),
        },
        "hostid",
        hosts,
    )
    raw_bytes = F.col("bytes")
    request_report = _feed_report(
        "access_log",
        requests,
        {
            "null_time": F.col("timestamp_utc").isNull(),
            "bad_bytes": raw_bytes.isNull() | ~raw_bytes.rlike("^[0-9]+$"),
            "null_url": F.col("url").isNull(),
        },
        None,
        hosts,
    )
    ticket_report = _feed_report(
        "alert_ticket",
        tickets,
        {
            "null_ticket_id": F.col("ticket_id").isNull(),
            "null_duration": F.col("duration_min").isNull(),
        },
        "host_id",
        hosts,
    )
    host_totals = hosts.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.col("host_id"))).cast("bigint")
        .alias("repeated_host_id"),
        count_if(F.col("datacenter").isNull()).alias("null_datacenter"),
    )
    host_report = _unpivot("host_meta", host_totals, ["repeated_host_id", "null_datacenter"])
    return reduce(DataFrame.unionByName, [metric_report, request_report, ticket_report, host_report])


def inventory_conflicts(hosts: DataFrame) -> DataFrame:
    """Hosts listed with at least two distinct rows, with their row and version counts and datacenters."""
    row = F.struct(*[F.col(c) for c in hosts.columns])
    return (
        hosts.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("row_cnt"),
            F.count_distinct(row).cast("bigint").alias("version_cnt"),
            F.array_sort(F.collect_set("datacenter")).alias("datacenters"),
        )
        .where(F.col("version_cnt") >= 2)
    )


def orphan_hosts(hosts: DataFrame, metrics: DataFrame, tickets: DataFrame) -> DataFrame:
    """Host ids used by metric samples or tickets but missing from the inventory, with counts and first/last time."""
    known = _known_hosts(hosts)

    def per_host(feed: str, df: DataFrame, host_col: str, time_col: str) -> DataFrame:
        seen = (
            df.where(F.col(host_col).isNotNull())
            .groupBy(F.col(host_col).alias("host_id"))
            .agg(
                F.count(F.lit(1)).alias("row_cnt"),
                F.min(time_col).alias("first_seen"),
                F.max(time_col).alias("last_seen"),
            )
        )
        orphans = seen.join(known, F.col("host_id") == F.col("_known_id"), "left_anti")
        return orphans.select(F.lit(feed).alias("feed"), "host_id", "row_cnt", "first_seen", "last_seen")

    return per_host("metric_export", metrics, "hostid", "clock_utc").unionByName(
        per_host("alert_ticket", tickets, "host_id", "created_at_utc")
    )


def stale_hosts(hosts: DataFrame, metrics: DataFrame, quiet_days: int = 3) -> DataFrame:
    """Inventory hosts with no samples, or whose last sample is more than ``quiet_days`` before the feed's end."""
    ensure_checkpoint_dir(metrics.sparkSession)
    # One row per host, stored: the feed's end is read from it too, so the samples are scanned once.
    last_seen = metrics.groupBy(F.col("hostid").alias("_host")).agg(F.max("clock_utc").alias("last_seen")).checkpoint()
    feed_end = last_seen.agg(F.max("last_seen")).scalar()
    inventory = hosts.where(F.col("host_id").isNotNull()).select("host_id").distinct()
    joined = inventory.join(last_seen, F.col("host_id") == F.col("_host"), "left")
    cutoff = F.timestamp_add("DAY", F.lit(-quiet_days), feed_end)
    return joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select(
        "host_id",
        "last_seen",
        F.timestamp_diff("HOUR", F.col("last_seen"), feed_end).cast("bigint").alias("silent_hours"),
    )


def inventory_changes(exports: DataFrame) -> DataFrame:
    """Hosts whose datacenter or business line differs from their previous listing in the daily inventory exports."""
    listed = exports.select("export_date", "host_id", "datacenter", "biz_line").dropDuplicates(["export_date", "host_id"])
    before = Window.partitionBy("host_id").orderBy("export_date")
    old = F.lag(F.struct("export_date", "datacenter", "biz_line")).over(before)
    moved = ~(
        F.col("datacenter").eqNullSafe(F.col("old.datacenter")) & F.col("biz_line").eqNullSafe(F.col("old.biz_line"))
    )
    return listed.withColumn("old", old).where(F.col("old").isNotNull() & moved).select(
        "export_date",
        "host_id",
        F.col("old.export_date").alias("prev_export_date"),
        F.col("old.datacenter").alias("old_datacenter"),
        F.col("datacenter").alias("new_datacenter"),
        F.col("old.biz_line").alias("old_biz_line"),
        F.col("biz_line").alias("new_biz_line"),
    )
