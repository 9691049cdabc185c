"""Sequences of alerts that precede service outages on several hosts.

Frequent sequences are grown alert by alert: only sequences that are common
enough are extended, as no longer one can be more common. For every outage and
sequence just the earliest moment at which the sequence is complete is kept, which
is all that its extensions need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.sinks.warehouse import ensure_checkpoint_dir

OUTAGE = "service_down"
LEAD_DAYS = 7
SEPARATOR = " > "


def lead_ups(current: DataFrame, outage: str = OUTAGE, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Alerts of other types on the same host within ``lead_days`` before each outage: host_id, outage, alert_type, at."""
    known = current.where(F.col("host_id").isNotNull() & F.col("alert_type").isNotNull())
    day = F.col("created_at_utc").cast("date")
    outages = known.where(F.col("alert_type") == outage).select(
        "host_id",
        F.col("ticket_id").alias("outage"),
        F.col("created_at_utc").alias("down_at"),
        # A host and a day are a key of the join, so that a busy host is spread over its days.
        F.explode(F.sequence(F.date_sub(day, lead_days), day)).alias("day"),
    )
    alerts = known.where(F.col("alert_type") != outage).select("host_id", day.alias("day"), "alert_type", F.col("created_at_utc").alias("at"))
    early = F.timestamp_add("DAY", F.lit(-lead_days), F.col("down_at"))
    return outages.join(alerts.distinct(), ["host_id", "day"]).where((F.col("at") < F.col("down_at")) & (F.col("at") >= early)).select(
        "host_id", "outage", "alert_type", "at"
    )


def sequences_before_outages(
    current: DataFrame, outage: str = OUTAGE, lead_days: int = LEAD_DAYS, min_hosts: int = 2, min_percent: int = 5
) -> DataFrame:
    """Sequences of alert types that precede outages on ``min_hosts`` hosts and ``min_percent`` of all with an outage.

    ``current`` has one row per ticket. Alerts of a sequence follow each other strictly, others may lie
    between, and types may repeat. Columns: alerts (types in order), alert_cnt, host_cnt, outage_cnt.
    """
    ensure_checkpoint_dir(current.sparkSession)
    events = lead_ups(current, outage, lead_days).checkpoint()
    down = current.where((F.col("alert_type") == outage) & F.col("host_id").isNotNull())
    hosts = down.agg(F.count_distinct("host_id")).first()[0]
    least = max(min_hosts, -(-hosts * min_percent // 100))
    grown = events.groupBy("host_id", "outage", F.col("alert_type").alias("alerts")).agg(F.min("at").alias("complete"))
    found, length = None, 1
    while True:
        grown = grown.checkpoint()
        counted = grown.groupBy("alerts").agg(
            F.count_distinct("host_id").alias("host_cnt"), F.count(F.lit(1)).alias("outage_cnt")
        )
        frequent = counted.where(F.col("host_cnt") >= least).select(
            "alerts", F.lit(length).cast("bigint").alias("alert_cnt"), "host_cnt", "outage_cnt"
        ).checkpoint()
        found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found
        grown = (
            grown.join(frequent.select("alerts"), "alerts")
            .join(events, ["host_id", "outage"])
            .where(F.col("at") > F.col("complete"))
            .groupBy("host_id", "outage", F.concat("alerts", F.lit(SEPARATOR), "alert_type").alias("alerts"))
            .agg(F.min("at").alias("complete"))
        )
        length += 1
