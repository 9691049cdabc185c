"""Jobs of (spark, source_dir) for governance, data quality, analyses, sketches and models.

Each job reads the raw feeds of a source folder, derives what it needs
through the same detail and summary functions as the warehouse, and returns
a DataFrame. Jobs whose purpose is to store something (governed tables,
partitioned detail, exports, current-state tables) write it to the
stand-alone table store of that source folder and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.functions import clf_time_to_utc, hour_bucket, local_time, seconds_between
from fleetstats.operators import (
    alert_sequences,
    comovement,
    governance,
    inventory,
    level_shifts,
    metric_analysis,
    models,
    percentiles,
    quality,
    scorecards,
    tickets,
    traffic,
    url_templates,
)
from fleetstats.operators.detail import alert_detail, metric_detail, request_detail
from fleetstats.operators.summary import metric_daily, request_daily
from fleetstats.sinks.curve_layout import files_per_lookup, write_along_curve
from fleetstats.sinks.versioned import VersionedTable
from fleetstats.sinks.warehouse import Warehouse
from fleetstats.sources import history, shipped
from fleetstats.sources.feeds import inferred_schema_report, land_inferred, read_feed

# Largest number of rows written to one exported Parquet file.
EXPORT_MAX_ROWS = 1_000_000
# A week, six weeks across two month ends, and the whole first quarter.
PERCENTILE_RANGES = [
    (dt.date(2026, 1, 5), dt.date(2026, 1, 11)),
    (dt.date(2026, 1, 20), dt.date(2026, 3, 5)),
    (dt.date(2026, 1, 1), dt.date(2026, 4, 1)),
]


def _feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_feed(spark, source_dir, name)


def _metric_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_detail(_feed(spark, source_dir, "metric_export"))


def _metric_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return metric_daily(_metric_detail(spark, source_dir))


def _request_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return request_detail(_feed(spark, source_dir, "access_log"))


def _store(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.for_source(spark, source_dir, "tables")


# ---- governance ---------------------------------------------------------------------------


def govern_metric_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Governed metric samples stored as ``clean_ods_zabbix_metric`` (raw and masked host id side by side)."""
    governed = governance.govern_metrics(_feed(spark, source_dir, "metric_export"), keep_raw_id=True)
    return _store(spark, source_dir).replace(governed, "clean_ods_zabbix_metric")


def masked_metric_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Governed samples exported with only the masked host id."""
    exported = governance.govern_metrics(_feed(spark, source_dir, "metric_export"), keep_raw_id=False)
    return _store(spark, source_dir).replace(exported, "export_masked_metric")


def dedupe_metric_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sample per host, metric and time; a value beats NULL and the largest value wins."""
    return governance.deduplicate_samples(_feed(spark, source_dir, "metric_export"))


def normalize_metric_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples renamed, unit-labelled and scaled by the rule table, with a valid-range flag."""
    return governance.normalize_units(_feed(spark, source_dir, "metric_export"), _feed(spark, source_dir, "metric_rules"))


def access_log_to_utc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Access-log rows with their mixed-offset times normalised to one UTC column; every row kept."""
    return governance.requests_to_utc(_feed(spark, source_dir, "access_log"))


def metric_detail_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric detail stored partitioned by local date; a date filter on the result reads one folder."""
    detail = _metric_detail(spark, source_dir).withColumn("stat_date", F.col("ts_hour").cast("date"))
    return _store(spark, source_dir).write_partitioned(detail, "dwd_host_metric_dtl_by_date", ["stat_date"])


def rewrite_metric_date(spark: SparkSession, source_dir: str, new_samples: DataFrame, stat_date: str) -> DataFrame:
    """Replace one local date of the partitioned metric detail with the detail of ``new_samples`` on that date."""
    detail = metric_detail(new_samples).withColumn("stat_date", F.col("ts_hour").cast("date"))
    day = detail.where(F.col("stat_date") == F.lit(stat_date).cast("date"))
    return _store(spark, source_dir).write_partitioned(day, "dwd_host_metric_dtl_by_date", ["stat_date"], only_present=True)


def export_parquet_files(spark: SparkSession, source_dir: str, max_rows: int = EXPORT_MAX_ROWS) -> DataFrame:
    """Metric detail exported as a Parquet folder whose files hold at most ``max_rows`` rows each."""
    return _store(spark, source_dir).export_files(_metric_detail(spark, source_dir), "export_host_metric_dtl", max_rows)


# ---- sources ------------------------------------------------------------------------------


def land_zabbix_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitoring history added to ``ods_zabbix_history`` in the raw metric layout, with rejects counted beside it.

    The source keeps only its last days, so rows landed by earlier runs stay; landing a row again adds nothing.
    """
    hist, items, rules = (_feed(spark, source_dir, n) for n in ("zbx_history", "zbx_items", "metric_rules"))
    store = _store(spark, source_dir)
    # Counting the rejects scans the item ids alone, which costs less than keeping the mapped feed.
    store.replace(history.history_rejects(hist, items, rules), "ods_zabbix_history_rejects")
    return store.add_new(history.history_as_metrics(hist, items, rules), "ods_zabbix_history")


def history_hourly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly rollup (local time) of landed history rows per host and standard metric."""
    hist, items, rules = (_feed(spark, source_dir, n) for n in ("zbx_history", "zbx_items", "metric_rules"))
    rows = history.history_as_metrics(hist, items, rules)
    return rows.groupBy(
        hour_bucket(local_time(F.col("clock_utc"))).alias("ts_hour"),
        F.col("hostid").alias("host_id"),
        F.col("itemid").alias("metric_name"),
    ).agg(
        F.count(F.lit(1)).alias("sample_cnt"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
    )


def history_item_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monitoring items whose history has gaps longer than twice their usual sampling interval."""
    return history.history_gaps(_feed(spark, source_dir, "zbx_history"), _feed(spark, source_dir, "zbx_items"))


def land_shipped_access_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped log lines landed once each in ``ods_shipped_lines``; returns the requests among them.

    The table is split by ``parsed``; lines that do not parse are kept there with their text (``shipped.quarantine_of``).
    """
    lines = shipped.to_store(shipped.parse_lines(shipped.first_deliveries(_feed(spark, source_dir, "shipped_logs"))))
    return shipped.requests_of(_store(spark, source_dir).write_partitioned(lines, "ods_shipped_lines", ["parsed"], gather=False))


def land_feeds_inferred(spark: SparkSession, csv_paths: Mapping[str, str], store_source: str) -> DataFrame:
    """Land headered CSV deliveries with inferred column types and report the inferred schema.

    Each feed is stored as ``ods_inferred_<feed>`` in the table store of
    ``store_source``; the result has one row per (feed, column).
    """
    frames = {feed: land_inferred(spark, path) for feed, path in csv_paths.items()}
    store = _store(spark, store_source)
    for feed, df in frames.items():
        store.replace(df, f"ods_inferred_{feed}")
    return inferred_schema_report(spark, frames)


# ---- data quality -------------------------------------------------------------------------


def feed_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality problems per feed and check (NULLs, ranges, unknown hosts, repeats), with row totals."""
    feeds = [_feed(spark, source_dir, n) for n in ("host_meta", "metric_export", "access_log", "alert_ticket")]
    return quality.feed_quality(*feeds)


def host_inventory_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts listed more than once in the inventory with differing rows, and their datacenters."""
    return quality.inventory_conflicts(_feed(spark, source_dir, "host_meta"))


def orphan_feed_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host ids used by metric samples or tickets but missing from the inventory, with counts and first/last time."""
    return quality.orphan_hosts(
        _feed(spark, source_dir, "host_meta"),
        _feed(spark, source_dir, "metric_export"),
        _feed(spark, source_dir, "alert_ticket"),
    )


def stale_inventory_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory hosts that never reported or went silent more than three days before the feed's end."""
    return quality.stale_hosts(_feed(spark, source_dir, "host_meta"), _feed(spark, source_dir, "metric_export"))


def shipping_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collector and local shipping day: deliveries, distinct lines, redeliveries and shipping lag."""
    lines = shipped.with_identity(_feed(spark, source_dir, "shipped_logs"))
    event = clf_time_to_utc(F.regexp_extract(F.col("message"), r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]", 1))
    lag = seconds_between(event, F.col("shipped_at"))
    grouped = lines.groupBy(
        "agent_hostname", local_time(F.col("shipped_at")).cast("date").alias("ship_date")
    ).agg(
        F.count(F.lit(1)).alias("delivered_cnt"),
        F.count_distinct(F.col("log_path"), F.col("log_offset")).cast("bigint").alias("line_cnt"),
        F.max(lag).alias("max_lag_s"),
        F.coalesce(F.count_if(lag > 300), F.lit(0)).cast("bigint").alias("late_cnt"),
    )
    return grouped.select(
        "agent_hostname",
        "ship_date",
        "delivered_cnt",
        "line_cnt",
        (F.col("delivered_cnt") - F.col("line_cnt")).alias("redelivered_cnt"),
        "max_lag_s",
        "late_cnt",
    )


# ---- metric analyses ----------------------------------------------------------------------


def metric_hourly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric detail downsampled to one row per local hour, host and metric."""
    return metric_analysis.hourly_rollup(_metric_detail(spark, source_dir))


def metric_missing_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local days with unsampled hours per host and standard metric, between each series' first and last day."""
    return metric_analysis.missing_hours(_metric_detail(spark, source_dir))


def metric_monthly_p95(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact monthly 95th percentile per host and metric over all samples."""
    return metric_analysis.monthly_percentile(_metric_detail(spark, source_dir))


def metric_outlier_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples more than three standard deviations from their host, metric and local-day mean."""
    return metric_analysis.outlier_samples(_metric_detail(spark, source_dir))


def metric_day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each daily metric mean beside the previous calendar day's, with the change in percent."""
    return metric_analysis.day_over_day(_metric_daily(spark, source_dir))


def rolling_7d_cpu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day rolling mean of each host's daily CPU mean (missing days skipped)."""
    return metric_analysis.rolling_mean(_metric_daily(spark, source_dir))


def cpu_busy_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of at least two consecutive local days with a host's mean CPU at 80 or more."""
    return metric_analysis.busy_streaks(_metric_daily(spark, source_dir))


def cpu_ewma_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly CPU per host against an exponentially weighted baseline, flagging sharp deviations."""
    return metric_analysis.ewma_baseline(metric_analysis.hourly_rollup(_metric_detail(spark, source_dir)))


def approx_metric_quantiles_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate monthly median, 95th and 99th percentiles per host and metric."""
    return metric_analysis.approx_monthly_quantiles(_metric_detail(spark, source_dir))


def host_health_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """CPU, memory and disk daily means side by side per local day and host, flagging hot days."""
    return metric_analysis.host_health_daily(_metric_daily(spark, source_dir))


def rule_violations_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local day, host and metric: samples checked against a unit rule and those outside its range."""
    normalized = governance.normalize_units(
        _feed(spark, source_dir, "metric_export"), _feed(spark, source_dir, "metric_rules")
    )
    return metric_analysis.rule_violations_daily(normalized)


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly means of the metric export against those of the monitoring-database history, per host and metric."""
    export_hourly = metric_analysis.hourly_rollup(_metric_detail(spark, source_dir))
    return metric_analysis.source_reconciliation(export_hourly, history_hourly_rollup(spark, source_dir))


# ---- traffic analyses ---------------------------------------------------------------------


def top_clients_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten client addresses with the most requests on each local day, with their bytes."""
    return traffic.top_clients_daily(_request_detail(spark, source_dir))


def url_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per URL by status class over the whole log."""
    return traffic.status_breakdown(_feed(spark, source_dir, "access_log"))


def hourly_traffic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic by local hour of day: requests, mean per day and server-error share."""
    return traffic.hourly_profile(_request_detail(spark, source_dir))


def api_error_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """API days whose server-error rate jumps well above the URL's own rate over the previous week."""
    return traffic.error_spikes(request_daily(_request_detail(spark, source_dir)))


def api_monthly_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly availability per API URL, weighted by requests."""
    return traffic.monthly_api_availability(_request_detail(spark, source_dir))


def approx_daily_distinct_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact requests and approximate distinct clients per local day and URL."""
    return traffic.approx_distinct_clients(_request_detail(spark, source_dir))


def approx_heavy_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local day, the URLs carrying at least one percent of requests, found with bounded error."""
    return traffic.heavy_urls(_request_detail(spark, source_dir))


# ---- tickets ------------------------------------------------------------------------------


def ticket_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all ticket versions into the ``ticket_current_state`` table and return the new state."""
    table = VersionedTable(spark, _store(spark, source_dir).path("ticket_current_state"))
    return table.upsert(_feed(spark, source_dir, "alert_ticket").select(*tickets.TICKET_COLUMNS), tickets.current_state)


def ticket_mttr_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recovery time of resolved tickets per alert type and severity, each ticket once."""
    return tickets.mttr_by_type(tickets.current_state(_feed(spark, source_dir, "alert_ticket")))


def ticket_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often tickets move between statuses from one version to the next."""
    return tickets.status_transitions(_feed(spark, source_dir, "alert_ticket"))


def ticket_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open tickets at the end of each local day, per severity."""
    return tickets.backlog_daily(_feed(spark, source_dir, "alert_ticket"))


def alert_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each host's tickets grouped into incidents separated by gaps of more than 30 minutes."""
    return tickets.incidents(_feed(spark, source_dir, "alert_ticket"))


def alert_flapping_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host and alert type, tickets raised within an hour after another one was resolved."""
    return tickets.flapping_alerts(_feed(spark, source_dir, "alert_ticket"))


def alert_type_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert types that share incidents more or less often than chance, as a lead to common causes."""
    return tickets.type_pairs(_feed(spark, source_dir, "alert_ticket"))


def host_downtime_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downtime and time-based availability per host and local month, from resolved service-down tickets."""
    return tickets.downtime_monthly(tickets.current_state(_feed(spark, source_dir, "alert_ticket")))


def ticket_metric_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each ticket, the host's CPU samples in the hour before it was raised."""
    return tickets.metric_context(_feed(spark, source_dir, "alert_ticket"), _feed(spark, source_dir, "metric_export"))


# ---- cross-feed views ---------------------------------------------------------------------


def host_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host and month: CPU load, fully available days and alert counts in one row."""
    alerts = alert_detail(_feed(spark, source_dir, "alert_ticket"), _feed(spark, source_dir, "host_meta"))
    return scorecards.host_monthly_scorecard(_metric_daily(spark, source_dir), alerts)


def datacenter_daily_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per local day and datacenter: hosts reporting CPU, their mean sample and tickets raised."""
    return scorecards.datacenter_daily_overview(
        _feed(spark, source_dir, "host_meta"),
        _feed(spark, source_dir, "metric_export"),
        _feed(spark, source_dir, "alert_ticket"),
    )


# ---- models -------------------------------------------------------------------------------


def host_load_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts clustered into four load profiles from their mean CPU, memory and disk use."""
    return models.kmeans_fixed_seeds(models.host_load_features(_metric_daily(spark, source_dir)))


def disk_fill_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host, a straight-line fit of daily disk use and the day it reaches 95 percent."""
    return models.disk_fill_forecast(_metric_daily(spark, source_dir))


def ticket_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recovery minutes predicted for open tickets by a model trained on resolved ones."""
    current = tickets.current_state(_feed(spark, source_dir, "alert_ticket"))
    return models.predict_open_durations(current, _feed(spark, source_dir, "host_meta"))


def cpu_load_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each host's hourly CPU forecast for the day after its last observed day."""
    return models.cpu_profile_forecast(metric_analysis.hourly_rollup(_metric_detail(spark, source_dir)))


def api_latency_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact daily latency percentiles per API URL."""
    return traffic.api_latency(spark.read.parquet(f"{source_dir}/timed_log.parquet"))


def inventory_changes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts that moved datacenter or business line between inventory exports."""
    return quality.inventory_changes(spark.read.parquet(f"{source_dir}/inventory_exports.parquet"))


def metric_percentiles_any_range(
    spark: SparkSession, source_dir: str, ranges: Sequence[tuple[dt.date, dt.date]] = PERCENTILE_RANGES
) -> DataFrame:
    """Percentiles per host and metric over ranges of days, from daily sketches that are stored first and then read alone."""
    sketches = percentiles.daily_sketches(_metric_detail(spark, source_dir))
    stored = _store(spark, source_dir).write_partitioned(sketches, "dws_host_metric_sketch", ["stat_date"])
    return percentiles.percentiles_between(stored, ranges)


def alert_detail_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alert detail with the datacenter and business line that each host had on the day of the alert."""
    exports = spark.read.parquet(f"{source_dir}/inventory_exports.parquet")
    return inventory.alert_detail_as_of(_feed(spark, source_dir, "alert_ticket"), exports)


def metric_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a host's metric moved to a new lasting level."""
    return level_shifts.level_shifts(_metric_daily(spark, source_dir))


def request_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per endpoint, with the varying parts of paths replaced by a wildcard."""
    return url_templates.url_templates(_feed(spark, source_dir, "access_log"))


def alert_sequences_before_outage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of alerts that precede service outages on several hosts."""
    return alert_sequences.sequences_before_outages(tickets.current_state(_feed(spark, source_dir, "alert_ticket")))


def metric_detail_by_host_and_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric detail stored for lookups by host and by day, and how many files each lookup has to read."""
    detail = _metric_detail(spark, source_dir).withColumn("stat_date", F.col("ts_hour").cast("date"))
    stored = write_along_curve(_store(spark, source_dir), detail, "dwd_host_metric_dtl_by_host_and_day", "host_id", "stat_date")
    return files_per_lookup(stored, ["host_id", "stat_date"])


def hosts_moving_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of hosts whose daily CPU rises and falls together."""
    return comovement.moving_together(comovement.daily_series(_metric_daily(spark, source_dir)))
