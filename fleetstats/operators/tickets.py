"""Ticket analyses: current state, recovery times, status flow, backlog, incidents and metric context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.functions import (
    LOCAL_OFFSET_HOURS,
    count_if,
    exact_mean_of_double,
    hour_bucket,
    local_time,
    month_of,
    round_half_up,
    seconds_between,
)
from fleetstats.sinks.warehouse import ensure_checkpoint_dir

TICKET_COLUMNS = [
    "ticket_id",
    "created_at_utc",
    "updated_at_utc",
    "host_id",
    "alert_type",
    "severity",
    "status",
    "duration_min",
]

# Columns compared, in this order, between versions written at the same moment.
_TIE_COLUMNS = ["host_id", "alert_type", "severity", "status", "duration_min"]


def version_order() -> list[Column]:
    """Preference among versions of one ticket: newest first, then fewest NULL columns, then smallest values."""
    null_count = sum((F.col(c).isNull().cast("int") for c in TICKET_COLUMNS), F.lit(0))
    return [F.col("updated_at_utc").desc_nulls_last(), null_count.asc()] + [
        F.col(c).asc_nulls_last() for c in _TIE_COLUMNS
    ]


def current_state(versions: DataFrame) -> DataFrame:
    """One row per ticket id: its preferred version (see ``version_order``); versions without an id are ignored.

    Plans as a top-1-per-ticket window; Spark keeps each task's best version
    per ticket before the shuffle, so repeated versions are not shuffled.
    """
    w = Window.partitionBy("ticket_id").orderBy(*version_order())
    return (
        versions.where(F.col("ticket_id").isNotNull())
        .select(*TICKET_COLUMNS)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def mttr_by_type(current: DataFrame) -> DataFrame:
    """Recovery time of resolved tickets per alert type and severity: count, mean, median and maximum."""
    resolved = current.where((F.col("status") == "resolved") & F.col("duration_min").isNotNull())
    return resolved.groupBy("alert_type", "severity").agg(
        F.count(F.lit(1)).alias("resolved_cnt"),
        round_half_up(F.avg("duration_min"), 1).alias("mean_duration_min"),
        F.percentile(F.col("duration_min").cast("double"), F.lit(0.5)).cast("double").alias("median_duration_min"),
        F.max("duration_min").cast("bigint").alias("max_duration_min"),
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """How often tickets move from one status to the next between consecutive distinct versions."""
    steps = (
        versions.where(F.col("ticket_id").isNotNull())
        .select("ticket_id", "updated_at_utc", "status")
        .distinct()
    )
    w = Window.partitionBy("ticket_id").orderBy(
        F.col("updated_at_utc").asc_nulls_last(), F.col("status").asc_nulls_last()
    )
    pairs = steps.select(
        "ticket_id",
        F.col("status").alias("from_status"),
        F.lead("status").over(w).alias("to_status"),
        F.lead(F.lit(1)).over(w).alias("_has_next"),
    ).where(F.col("_has_next").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transition_cnt"),
        F.count_distinct("ticket_id").cast("bigint").alias("ticket_cnt"),
    )


def backlog_daily(versions: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Open tickets at the end of each local day, per severity of the ticket's current version.

    Each ticket contributes +1 on its opening day and -1 on its closing day;
    per severity the running sum of those changes is the backlog. Days
    between changes repeat the last count, so the work grows with the number
    of days and severities, not with how long tickets stay open.
    """
    with_id = versions.where(F.col("ticket_id").isNotNull())
    current = current_state(with_id).select("ticket_id", "severity")
    per_ticket = with_id.groupBy("ticket_id").agg(
        F.min(local_time("created_at_utc", offset_hours).cast("date")).alias("open_date"),
        F.min(
            F.when(F.col("status") == "resolved", local_time("updated_at_utc", offset_hours).cast("date"))
        ).alias("close_date"),
        F.max(local_time("updated_at_utc", offset_hours).cast("date")).alias("_last_update"),
    )
    last_day = per_ticket.agg(F.max("_last_update")).scalar()
    tickets = per_ticket.join(current, "ticket_id")
    changes = tickets.select("severity", F.col("open_date").alias("day"), F.lit(1).alias("delta")).unionByName(
        tickets.where(F.col("close_date").isNotNull()).select(
            "severity", F.col("close_date").alias("day"), F.lit(-1).alias("delta")
        )
    )
    per_day = changes.groupBy("severity", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("severity").orderBy("day")
    running = per_day.select(
        "severity",
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("open_cnt"),
        F.lead("day").over(w).alias("_next_day"),
    )
    until = F.coalesce(F.date_sub(F.col("_next_day"), 1), last_day)
    spread = running.where((F.col("open_cnt") > 0) & (F.col("day") <= last_day)).select(
        F.explode(F.sequence(F.col("day"), until)).alias("stat_date"), "severity", "open_cnt"
    )
    return spread.where(F.col("stat_date") <= last_day).select(
        "stat_date", "severity", F.col("open_cnt").cast("bigint").alias("open_cnt")
    )


def gap_sessions(
    events: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    gap_minutes: int,
    bucket: Column | None = None,
) -> DataFrame:
    """Assign each event a session number per ``key``: a new session starts when the gap to the previous event exceeds ``gap_minutes``.

    Events are ordered by (``ts``, ``tiebreak``). The work is split into time
    buckets (hours by default) so that a key with very many events is never
    gathered into one task: windows run per (key, bucket), and only a small
    summary with one row per non-empty bucket is ordered per key to carry the
    previous bucket's last time and the running session count across buckets.
    Returns the input columns plus ``session_no`` (1-based per key).
    """
    b = bucket if bucket is not None else hour_bucket(F.col(ts))
    with_bucket = events.withColumn("_bucket", b)
    inner = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), F.col(tiebreak))
    step = with_bucket.withColumn("_prev_in_bucket", F.lag(ts).over(inner))
    summary = step.groupBy(key, "_bucket").agg(F.max(ts).alias("_bucket_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_bucket_last", F.lag("_bucket_last").over(across))
    step = step.join(summary.select(key, "_bucket", "_prev_bucket_last"), [key, "_bucket"])
    prev = F.coalesce(F.col("_prev_in_bucket"), F.col("_prev_bucket_last"))
    starts = prev.isNull() | (F.col(ts) > F.timestamp_add("MINUTE", F.lit(gap_minutes), prev))
    step = step.withColumn("_start", starts.cast("int"))
    step = step.withColumn(
        "_starts_so_far", F.sum("_start").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_bucket = step.groupBy(key, "_bucket").agg(F.sum("_start").alias("_bucket_starts"))
    per_bucket = per_bucket.withColumn(
        "_starts_before",
        F.coalesce(F.sum("_bucket_starts").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    numbered = step.join(per_bucket.select(key, "_bucket", "_starts_before"), [key, "_bucket"])
    return numbered.withColumn("session_no", (F.col("_starts_before") + F.col("_starts_so_far")).cast("bigint")).drop(
        "_bucket", "_prev_in_bucket", "_prev_bucket_last", "_start", "_starts_so_far", "_starts_before"
    )


def incidents(versions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each host's tickets into incidents: a ticket raised within ``gap_minutes`` of the previous one joins its incident."""
    tickets = (
        versions.where(F.col("ticket_id").isNotNull() & F.col("host_id").isNotNull())
        .select("ticket_id", "host_id", "created_at_utc")
        .distinct()
    )
    sessions = gap_sessions(tickets, "host_id", "created_at_utc", "ticket_id", gap_minutes)
    grouped = sessions.groupBy("host_id", "session_no").agg(
        F.min("created_at_utc").alias("incident_start"),
        F.max("created_at_utc").alias("incident_end"),
        F.count(F.lit(1)).alias("ticket_cnt"),
        F.min(F.struct("created_at_utc", "ticket_id")).alias("_first"),
    )
    return grouped.select(
        "host_id", "incident_start", "incident_end", "ticket_cnt", F.col("_first.ticket_id").alias("first_ticket_id")
    )


def type_pairs(versions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Alert types that occur in the same incidents, and how much more often than chance (``lift``).

    Incidents are those of ``incidents``. They are first counted by their set of types, so
    pairs are formed once per distinct set and not once per incident.
    """
    tickets = (
        versions.where(F.col("ticket_id").isNotNull() & F.col("host_id").isNotNull())
        .groupBy("ticket_id", "host_id", "created_at_utc")
        .agg(F.collect_set("alert_type").alias("types"))
    )
    sessions = gap_sessions(tickets, "host_id", "created_at_utc", "ticket_id", gap_minutes)
    by_incident = (
        sessions.select("host_id", "session_no", F.explode_outer("types").alias("type"))
        .groupBy("host_id", "session_no")
        .agg(F.sort_array(F.collect_set("type")).alias("types"))
    )
    ensure_checkpoint_dir(versions.sparkSession)
    sets = by_incident.groupBy("types").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    single = sets.select(F.explode("types").alias("type"), "n").groupBy("type").agg(F.sum("n").alias("cnt"))
    pairs = (
        sets.select("types", "n", F.explode("types").alias("type_a"))
        .select("type_a", F.explode("types").alias("type_b"), "n")
        .where(F.col("type_a") < F.col("type_b"))
        .groupBy("type_a", "type_b")
        .agg(F.sum("n").alias("together_cnt"))
    )
    total = sets.agg(F.sum("n").cast("double")).scalar()
    return (
        pairs.join(single.select(F.col("type").alias("type_a"), F.col("cnt").alias("a_cnt")), "type_a")
        .join(single.select(F.col("type").alias("type_b"), F.col("cnt").alias("b_cnt")), "type_b")
        .select(
            "type_a",
            "type_b",
            "together_cnt",
            "a_cnt",
            "b_cnt",
            (F.col("together_cnt") * total / (F.col("a_cnt").cast("double") * F.col("b_cnt"))).alias("lift"),
        )
    )


def downtime_monthly(current: DataFrame, alert_type: str = "service_down") -> DataFrame:
    """Per local month and host: outages, their minutes within the month, and the availability they leave.

    Every resolved ticket of ``alert_type`` is an outage of ``duration_min`` minutes. Outages that
    overlap or touch are one. They are cut at the ends of months first and merged month by
    month; of those that start together only the longest goes into the merge.
    """
    start = local_time(F.col("created_at_utc"))
    outages = current.where(
        (F.col("alert_type") == alert_type)
        & (F.col("status") == "resolved")
        & F.col("host_id").isNotNull()
        & (F.col("duration_min") > 0)
    ).select("host_id", start.alias("start"), F.timestamp_add("MINUTE", F.col("duration_min"), start).alias("end"))
    months = F.sequence(month_of("start"), month_of("end"), F.expr("INTERVAL 1 MONTH"))
    parts = outages.select("host_id", "start", "end", F.explode(months).alias("stat_month")).select(
        "stat_month",
        "host_id",
        F.greatest("start", F.col("stat_month").cast("timestamp_ntz")).alias("start"),
        F.least("end", F.add_months("stat_month", 1).cast("timestamp_ntz")).alias("end"),
    )
    longest = parts.where(F.col("start") < F.col("end")).groupBy("stat_month", "host_id", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("stat_month", "host_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = longest.withColumn("_until", F.max("end").over(earlier))
    uncovered = F.greatest(seconds_between(F.greatest("start", "_until"), F.col("end")), F.lit(0.0))
    month_minutes = F.dayofmonth(F.last_day("stat_month")) * 1440
    return (
        reached.groupBy("stat_month", "host_id")
        .agg(
            count_if(F.col("_until").isNull() | (F.col("start") > F.col("_until"))).alias("outage_cnt"),
            (F.sum(uncovered) / 60).alias("down_min"),
        )
        .withColumn("availability_pct", round_half_up(100 - F.col("down_min") * 100 / month_minutes, 2))
    )


def metric_context(versions: DataFrame, samples: DataFrame, metric: str = "cpu_pct", window_minutes: int = 60) -> DataFrame:
    """For each ticket, the host's ``metric`` samples in the ``window_minutes`` before it was raised (end excluded).

    A range join done as an equi-join: samples are keyed by (host, hour) and
    each ticket looks up the hour buckets its window touches, then the exact
    time range is applied. Work per key is bounded by one host-hour of samples.
    """
    tickets = (
        versions.where(F.col("ticket_id").isNotNull() & F.col("host_id").isNotNull())
        .select("ticket_id", "host_id", "created_at_utc")
        .distinct()
    )
    start = F.timestamp_add("MINUTE", F.lit(-window_minutes), F.col("created_at_utc"))
    hours = F.sequence(hour_bucket(start), hour_bucket(F.col("created_at_utc")), F.expr("INTERVAL 1 HOUR"))
    probes = tickets.select("ticket_id", "host_id", "created_at_utc", F.explode(hours).alias("_hour"))
    s = (
        samples.where((F.col("itemid") == metric) & F.col("value").isNotNull())
        .select(
            F.col("hostid").alias("_host"),
            F.col("clock_utc").alias("_clock"),
            F.col("value").alias("_value"),
            hour_bucket(F.col("clock_utc")).alias("_s_hour"),
        )
    )
    cond = (
        (F.col("host_id") == F.col("_host"))
        & (F.col("_hour") == F.col("_s_hour"))
        & (F.col("_clock") >= F.timestamp_add("MINUTE", F.lit(-window_minutes), F.col("created_at_utc")))
        & (F.col("_clock") < F.col("created_at_utc"))
    )
    matched = probes.join(s, cond, "left")
    return matched.groupBy("ticket_id", "host_id", "created_at_utc").agg(
        F.count("_value").alias("cpu_sample_cnt"),
        exact_mean_of_double("_value").alias("cpu_avg"),
        F.max("_value").alias("cpu_max"),
    )


def flapping_alerts(versions: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Per host and alert type: tickets, and tickets raised again soon after an earlier one was resolved.

    A ticket is resolved at the earliest ``updated_at_utc`` of its resolved
    versions. Ticket B "flaps" when an earlier-resolved ticket A of the same
    host and alert type was resolved in ``[B.created - window, B.created]``.
    The range condition is joined on (host, type, hour bucket): each resolution
    is offered to the hour buckets its window reaches, so work per key is one
    host-hour of tickets.
    """
    with_id = versions.where(F.col("ticket_id").isNotNull() & F.col("host_id").isNotNull())
    per_ticket = with_id.groupBy("ticket_id", "host_id", "alert_type").agg(
        F.min("created_at_utc").alias("created"),
        F.min(F.when(F.col("status") == "resolved", F.col("updated_at_utc"))).alias("resolved"),
    )
    resolved = per_ticket.where(F.col("resolved").isNotNull()).select(
        F.col("ticket_id").alias("_prev_id"),
        F.col("host_id").alias("_host"),
        F.col("alert_type").alias("_type"),
        F.col("resolved").alias("_resolved"),
        F.explode(
            F.sequence(
                hour_bucket(F.col("resolved")),
                hour_bucket(F.timestamp_add("MINUTE", F.lit(window_minutes), F.col("resolved"))),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("_hour"),
    )
    probes = per_ticket.withColumn("_hour", hour_bucket(F.col("created")))
    cond = (
        (F.col("host_id") == F.col("_host"))
        & F.col("alert_type").eqNullSafe(F.col("_type"))
        & (F.col("_hour") == F.col("_hour_r"))
        & (F.col("_prev_id") != F.col("ticket_id"))
        & (F.col("_resolved") <= F.col("created"))
        & (F.col("_resolved") >= F.timestamp_add("MINUTE", F.lit(-window_minutes), F.col("created")))
    )
    flaps = (
        probes.join(resolved.withColumnRenamed("_hour", "_hour_r"), cond, "left_semi")
        .select(F.col("ticket_id").alias("_id"), F.col("host_id").alias("_h"), F.col("alert_type").alias("_t"), F.lit(1).alias("_flap"))
    )
    same = (F.col("ticket_id") == F.col("_id")) & (F.col("host_id") == F.col("_h")) & F.col("alert_type").eqNullSafe(F.col("_t"))
    marked = per_ticket.join(flaps, same, "left")
    return marked.groupBy("host_id", "alert_type").agg(
        F.count(F.lit(1)).alias("ticket_cnt"),
        F.coalesce(F.sum("_flap"), F.lit(0)).cast("bigint").alias("flap_cnt"),
    )
