"""Declared schemas of the raw operations feeds.

Every feed is read with its schema spelled out, never inferred: inference costs
an extra pass over the data and guesses types that drift between deliveries.
All columns are nullable because every feed can carry gaps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Host inventory exported from the CMDB.
HOST_META = _schema(
    ("host_id", StringType()),
    ("host_name", StringType()),
    ("datacenter", StringType()),
    ("biz_line", StringType()),
    ("ip", StringType()),
)

# Host metric samples with raw names; clock_utc is UTC wall clock.
METRIC_EXPORT = _schema(
    ("hostid", StringType()),
    ("itemid", StringType()),
    ("clock_utc", TimestampNTZType()),
    ("value", DoubleType()),
)

# Access-log fields; time and byte count stay text so nothing is lost on landing.
ACCESS_LOG = _schema(
    ("remote_addr", StringType()),
    ("timestamp_utc", StringType()),
    ("method", StringType()),
    ("url", StringType()),
    ("bytes", StringType()),
    ("status", LongType()),
)

# Alert ticket versions exported from the ticket system.
ALERT_TICKET = _schema(
    ("ticket_id", StringType()),
    ("created_at_utc", TimestampNTZType()),
    ("updated_at_utc", TimestampNTZType()),
    ("host_id", StringType()),
    ("alert_type", StringType()),
    ("severity", StringType()),
    ("status", StringType()),
    ("duration_min", LongType()),
)

# Monitoring database item catalogue.
ZBX_ITEMS = _schema(
    ("itemid", LongType()),
    ("host_id", StringType()),
    ("key_", StringType()),
    ("units", StringType()),
)

# Monitoring database history: epoch seconds plus nanoseconds.
ZBX_HISTORY = _schema(
    ("itemid", LongType()),
    ("clock", LongType()),
    ("value", DoubleType()),
    ("ns", LongType()),
)

# Per-metric unit and range rules.
METRIC_RULES = _schema(
    ("source_key", StringType()),
    ("metric_name", StringType()),
    ("unit", StringType()),
    ("factor", DoubleType()),
    ("valid_min", DoubleType()),
    ("valid_max", DoubleType()),
)

# Raw access-log lines as delivered by log collectors.
SHIPPED_LOGS = StructType(
    [
        StructField("shipped_at", TimestampNTZType(), True),
        StructField(
            "agent",
            StructType(
                [
                    StructField("hostname", StringType(), True),
                    StructField("version", StringType(), True),
                ]
            ),
            True,
        ),
        StructField(
            "log",
            StructType(
                [
                    StructField("path", StringType(), True),
                    StructField("offset", LongType(), True),
                ]
            ),
            True,
        ),
        StructField("message", StringType(), True),
        StructField("tags", ArrayType(StringType(), True), True),
    ]
)

FEED_SCHEMAS: dict[str, StructType] = {
    "host_meta": HOST_META,
    "metric_export": METRIC_EXPORT,
    "access_log": ACCESS_LOG,
    "alert_ticket": ALERT_TICKET,
    "zbx_items": ZBX_ITEMS,
    "zbx_history": ZBX_HISTORY,
    "metric_rules": METRIC_RULES,
    "shipped_logs": SHIPPED_LOGS,
}
