"""Detail layer: cleaned, typed rows, one per raw sample, ticket version or request.

Each function drops rows only for the one column it cannot do without; other
NULLs pass through and form their own groups later. Repeated and late rows are
kept: the detail layer mirrors what was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import (
    LOCAL_OFFSET_HOURS,
    LOCAL_ZONE,
    hour_bucket,
    iso_to_utc,
    lenient_bigint,
    local_time,
    zone_wall_clock,
)

METRIC_DETAIL_COLUMNS = ["host_id", "metric_name", "ts_beijing", "ts_hour", "metric_value", "metric_unit"]
ALERT_DETAIL_COLUMNS = [
    "ticket_id",
    "created_at",
    "alert_date",
    "host_id",
    "datacenter",
    "biz_line",
    "alert_type",
    "severity",
    "status",
    "duration_min",
]
REQUEST_DETAIL_COLUMNS = [
    "remote_addr",
    "ts_utc",
    "ts_beijing",
    "method",
    "url",
    "status",
    "bytes_clean",
    "log_date",
]


def metric_detail(
    raw: DataFrame,
    offset_hours: int = LOCAL_OFFSET_HOURS,
    precision: int = 6,
    scale: int = 2,
    unit_label: str = "pct",
) -> DataFrame:
    """Metric samples with local time, hour bucket and a fixed-point value.

    Samples without a value are dropped. The value is rounded to ``scale``
    places (halves away from zero) as ``decimal(precision, scale)``; a value
    too large for that type stops the job rather than being silently capped.
    Every row is labelled with ``unit_label``, whatever the metric.
    """
    local = local_time(F.col("clock_utc"), offset_hours)
    return raw.where(F.col("value").isNotNull()).select(
        F.col("hostid").alias("host_id"),
        F.col("itemid").alias("metric_name"),
        local.alias("ts_beijing"),
        hour_bucket(local).alias("ts_hour"),
        F.col("value").cast(f"decimal({precision},{scale})").alias("metric_value"),
        F.lit(unit_label).alias("metric_unit"),
    )


def alert_detail(tickets: DataFrame, hosts: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Ticket versions with local time and day, enriched with the host's datacenter and business line.

    A left equi-join on ``host_id``: a ticket whose host is unknown or NULL
    keeps one row with NULL attributes, and a host listed k times yields k
    rows. The inventory is a dimension; Spark broadcasts it when its size
    estimate is under the broadcast threshold and falls back to a shuffle
    join (with adaptive skew splitting for busy hosts) when it is not.
    """
    created = local_time(F.col("t.created_at_utc"), offset_hours)
    t = tickets.where(F.col("ticket_id").isNotNull()).alias("t")
    h = hosts.select("host_id", "datacenter", "biz_line").alias("h")
    return t.join(h, F.col("t.host_id") == F.col("h.host_id"), "left").select(
        F.col("t.ticket_id").alias("ticket_id"),
        created.alias("created_at"),
        created.cast("date").alias("alert_date"),
        F.col("t.host_id").alias("host_id"),
        F.col("h.datacenter").alias("datacenter"),
        F.col("h.biz_line").alias("biz_line"),
        F.col("t.alert_type").alias("alert_type"),
        F.col("t.severity").alias("severity"),
        F.col("t.status").alias("status"),
        F.col("t.duration_min").alias("duration_min"),
    )


def with_utc_time(raw: DataFrame, column: str = "timestamp_utc", out: str = "ts_utc") -> DataFrame:
    """Replace a mixed-offset ISO time text column by its UTC wall clock, keeping every row."""
    cols = [iso_to_utc(F.col(column)).alias(out) if c == column else F.col(c) for c in raw.columns]
    return raw.select(*cols)


def request_detail(raw: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Requests with UTC and local time, a local day and integer byte counts.

    Rows without a time are dropped. Byte counts that are missing or not a
    number become 0; numbers are rounded to an integer, halves away from zero.
    """
    ts_utc = iso_to_utc(F.col("timestamp_utc"))
    return (
        raw.where(F.col("timestamp_utc").isNotNull())
        .select(
            "remote_addr",
            ts_utc.alias("ts_utc"),
            "method",
            "url",
            "status",
            F.coalesce(lenient_bigint(F.col("bytes")), F.lit(0).cast("bigint")).alias("bytes_clean"),
        )
        .withColumn("ts_beijing", zone_wall_clock(F.col("ts_utc"), zone))
        .withColumn("log_date", F.col("ts_beijing").cast("date"))
        .select(*REQUEST_DETAIL_COLUMNS)
    )
