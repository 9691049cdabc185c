"""Parsing of raw access-log lines delivered by log collectors.

A line is named by (collector host, file path, byte offset); a collector may
deliver the same line more than once. Lines are reduced to one delivery per
name, then parsed from the combined log format. Lines that do not parse go to
a quarantine with their name and text instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import clf_time_to_utc, utc_iso_text

# Combined log format: addr - - [dd/Mon/yyyy:HH:mm:ss +zzzz] "METHOD URL PROTOCOL" status bytes ...
COMBINED_LOG_PATTERN = (
    r'^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)(?= |\z)'
)

# The pattern's seven groups, one per line: address, time, method, url, protocol, status, bytes.
FIELD_TEMPLATE = "$1\n$2\n$3\n$4\n$5\n$6\n$7"

IDENTITY = ["agent_hostname", "log_path", "log_offset"]
PARSED_COLUMNS = [*IDENTITY, "remote_addr", "timestamp_utc", "method", "url", "bytes", "status"]


def with_identity(shipped: DataFrame) -> DataFrame:
    """Flatten the line's name out of the collector structs."""
    return shipped.select(
        F.col("agent.hostname").alias("agent_hostname"),
        F.col("log.path").alias("log_path"),
        F.col("log.offset").alias("log_offset"),
        "shipped_at",
        "message",
    )


def first_deliveries(shipped: DataFrame) -> DataFrame:
    """One row per named line: its earliest delivery (then the smallest text, for equal delivery times)."""
    first = with_identity(shipped).groupBy(*IDENTITY).agg(F.min(F.struct("shipped_at", "message")).alias("_first"))
    return first.select(*IDENTITY, F.col("_first.shipped_at").alias("shipped_at"), F.col("_first.message").alias("message"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's message; adds the request columns and ``_parsed`` (false when the line does not parse).

    The pattern is matched once to validate the line and once to rewrite it
    into its seven fields separated by newlines, which no field can contain;
    one split then yields every field.
    """
    msg = F.col("message")
    matches = F.coalesce(msg.rlike(COMBINED_LOG_PATTERN), F.lit(False))
    fields = F.split(F.regexp_replace(msg, "(?s)" + COMBINED_LOG_PATTERN + ".*$", FIELD_TEMPLATE), "\n")
    with_fields = lines.withColumn("_ok", matches).withColumn("_f", F.when(F.col("_ok"), fields))

    def part(i: int) -> F.Column:
        return F.col("_f").getItem(i)

    parsed = with_fields.select(
        *lines.columns,
        "_ok",
        part(0).alias("remote_addr"),
        utc_iso_text(clf_time_to_utc(part(1))).alias("timestamp_utc"),
        part(2).alias("method"),
        part(3).alias("url"),
        part(6).alias("bytes"),
        part(5).cast("bigint").alias("status"),
    )
    return parsed.withColumn("_parsed", F.col("_ok") & F.col("timestamp_utc").isNotNull()).drop("_ok")


def to_store(parsed: DataFrame) -> DataFrame:
    """Output of ``parse_lines`` as it is stored, split by ``parsed``: the text is kept only for lines that do not parse."""
    raw = [F.when(~F.col("_parsed"), F.col(c)).alias(c) for c in ("shipped_at", "message")]
    return parsed.select(*PARSED_COLUMNS, *raw, F.col("_parsed").alias("parsed"))


def requests_of(stored: DataFrame) -> DataFrame:
    """The request rows of stored lines."""
    return stored.where(F.col("parsed")).select(*PARSED_COLUMNS)


def quarantine_of(stored: DataFrame) -> DataFrame:
    """Name, delivery time and text of the stored lines that did not parse."""
    return stored.where(~F.col("parsed")).select(*IDENTITY, "shipped_at", "message")


def land_lines(shipped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed requests, quarantine) from shipped lines, each named line counted once."""
    lines = to_store(parse_lines(first_deliveries(shipped)))
    return requests_of(lines), quarantine_of(lines)
