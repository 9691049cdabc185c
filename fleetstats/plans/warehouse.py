"""The four-layer warehouse: land, clean, summarise, publish.

``build`` materialises the fourteen tables in layer order from a source
folder of raw feeds. Each layer reads only the stored tables of the layer
before it, so a build stopped part-way can ``resume`` at any layer from what
is already stored. The raw layer is landed once and kept; later layers are
always rebuilt in full. The ``*_table`` jobs build one table each straight
from the feeds and store it, for callers that need a single table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstats.operators.governance import govern_metrics
from fleetstats.operators.detail import alert_detail, metric_detail, request_detail
from fleetstats.operators.marts import (
    alert_monthly,
    api_availability,
    host_availability,
    top_hosts_monthly,
)
from fleetstats.operators.summary import alert_daily, metric_daily, request_daily
from fleetstats.sinks.warehouse import Warehouse
from fleetstats.sources.feeds import read_csv_feed, read_feed, require_csv_columns

LAYERS = ["ods", "dwd", "dws", "ads"]
Result = TypeVar("Result")

# Raw table name for each feed.
RAW_TABLES = {
    "host_meta": "ods_host_meta",
    "metric_export": "ods_zabbix_metric",
    "access_log": "ods_nginx_log",
    "alert_ticket": "ods_alert_ticket",
}

# Every table of the warehouse, in build order, with its layer.
TABLES: list[tuple[str, str]] = [
    ("ods", "ods_host_meta"),
    ("ods", "ods_zabbix_metric"),
    ("ods", "ods_nginx_log"),
    ("ods", "ods_alert_ticket"),
    ("dwd", "dwd_host_metric_dtl"),
    ("dwd", "dwd_alert_dtl"),
    ("dwd", "dwd_nginx_log_dtl"),
    ("dws", "dws_host_metric_daily"),
    ("dws", "dws_alert_daily"),
    ("dws", "dws_nginx_daily"),
    ("ads", "ads_host_availability"),
    ("ads", "ads_top_cpu_host_monthly"),
    ("ads", "ads_alert_monthly_summary"),
    ("ads", "ads_api_availability"),
]

# How each table above the raw layer is derived from stored tables of the layer below.
DERIVATIONS: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]] = {
    "dwd_host_metric_dtl": lambda t: metric_detail(t("ods_zabbix_metric")),
    "dwd_alert_dtl": lambda t: alert_detail(t("ods_alert_ticket"), t("ods_host_meta")),
    "dwd_nginx_log_dtl": lambda t: request_detail(t("ods_nginx_log")),
    "dws_host_metric_daily": lambda t: metric_daily(t("dwd_host_metric_dtl")),
    "dws_alert_daily": lambda t: alert_daily(t("dwd_alert_dtl")),
    "dws_nginx_daily": lambda t: request_daily(t("dwd_nginx_log_dtl")),
    "ads_host_availability": lambda t: host_availability(t("dws_host_metric_daily")),
    "ads_top_cpu_host_monthly": lambda t: top_hosts_monthly(t("dws_host_metric_daily")),
    "ads_alert_monthly_summary": lambda t: alert_monthly(t("dws_alert_daily")),
    "ads_api_availability": lambda t: api_availability(t("dws_nginx_daily")),
}


def land_raw(wh: Warehouse, feeds: dict[str, DataFrame]) -> dict[str, int]:
    """Land each feed as its raw table, only where the table does not exist yet; returns stored row counts."""
    return run_layer(
        {table: (lambda f=feed, t=table: wh.land_once_counted(feeds[f], t)) for feed, table in RAW_TABLES.items()}
    )


def refresh_raw(wh: Warehouse, feeds: dict[str, DataFrame]) -> DataFrame:
    """Replace every raw table with the current rows of its feed; returns (table_name, row_cnt).

    The feeds are read, never the tables being replaced. Later layers are
    stale afterwards and must be rebuilt.
    """
    counts = run_layer(
        {table: (lambda f=feed, t=table: wh.replace_counted(feeds[f], t)) for feed, table in RAW_TABLES.items()}
    )
    rows = [(table, counts[table]) for table in RAW_TABLES.values()]
    return wh.spark.createDataFrame(rows, "table_name string, row_cnt bigint")


def run_layer(steps: dict[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run the independent table writes of one layer as concurrent Spark jobs; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: future.result() for name, future in futures.items()}


def build(wh: Warehouse, feeds: dict[str, DataFrame] | None = None, from_layer: str = "ods", governed: bool = False) -> DataFrame:
    """Build the warehouse from ``from_layer`` on and return each table's row count.

    Starting at ``ods`` lands the feeds (only where absent). Starting later
    reuses the stored tables of the earlier layers and never reads the feeds.
    Each layer's tables are replaced in full, reading only the layer below,
    so no table is overwritten while it is being read. Tables of one layer
    are independent and are written as concurrent jobs, each counting its
    stored rows from the Parquet footers. A failing table stops the build
    before the next layer starts. With ``governed`` the metric detail reads the
    governed samples (``clean_ods_zabbix_metric``) in place of the raw ones.
    """
    if from_layer not in LAYERS:
        raise ValueError(f"unknown layer {from_layer!r}; expected one of {LAYERS}")
    start = LAYERS.index(from_layer)
    counts: dict[str, int] = {}
    if start == 0:
        if feeds is None:
            raise ValueError("a build from the raw layer needs the feeds")
        counts.update(land_raw(wh, feeds))
    if governed and start <= 1:
        wh.replace(govern_metrics(wh.read("ods_zabbix_metric")), "clean_ods_zabbix_metric")

    def source(name: str) -> DataFrame:
        if governed and name == "ods_zabbix_metric":
            return wh.read("clean_ods_zabbix_metric").select("hostid", "itemid", "clock_utc", F.col("value_cleaned").alias("value"))
        return wh.read(name)

    for layer in LAYERS[max(start, 1) :]:
        steps = {
            table: (lambda t=table: wh.replace_counted(DERIVATIONS[t](source), t))
            for table_layer, table in TABLES
            if table_layer == layer
        }
        counts.update(run_layer(steps))
    missing = [(layer, table) for layer, table in TABLES if table not in counts]
    if missing:
        stored = {r["table_name"]: r["row_cnt"] for r in wh.row_counts(missing).collect()}
        counts.update(stored)
    rows = [(layer, table, counts[table]) for layer, table in TABLES]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, row_cnt bigint")


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four warehouse feeds of a source folder, read with their declared schemas."""
    return {feed: read_feed(spark, source_dir, feed) for feed in RAW_TABLES}


def _feed_table(spark: SparkSession, source_dir: str) -> Callable[[str], DataFrame]:
    """Resolve raw table names to the feeds themselves, for single-table jobs."""
    by_table = {table: feed for feed, table in RAW_TABLES.items()}
    cache: dict[str, DataFrame] = {}

    def table(name: str) -> DataFrame:
        if name in by_table:
            return read_feed(spark, source_dir, by_table[name])
        if name not in cache:
            cache[name] = DERIVATIONS[name](table)
        return cache[name]

    return table


def derive_from_feeds(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The rows of one warehouse table computed straight from the feeds, without storing anything."""
    return _feed_table(spark, source_dir)(table)


def store_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Build one warehouse table from the feeds, replace its stored copy and return the stored rows."""
    wh = Warehouse.for_source(spark, source_dir, "tables")
    return wh.replace(derive_from_feeds(spark, source_dir, table), table)


# ---- jobs of (spark, source_dir) ----------------------------------------------------------


def land_table(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """Land one feed as its raw table, created only when absent; returns the stored rows."""
    wh = Warehouse.for_source(spark, source_dir, "tables")
    return wh.land_once(read_feed(spark, source_dir, feed), RAW_TABLES[feed])


def land_host_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    """The host inventory landed unchanged as ``ods_host_meta``, created only when absent."""
    return land_table(spark, source_dir, "host_meta")


def land_metric_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric samples landed unchanged as ``ods_zabbix_metric``, created only when absent."""
    return land_table(spark, source_dir, "metric_export")


def land_access_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Access-log fields landed unchanged (time and bytes as text) as ``ods_nginx_log``, created only when absent."""
    return land_table(spark, source_dir, "access_log")


def land_alert_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket versions landed unchanged as ``ods_alert_ticket``, created only when absent."""
    return land_table(spark, source_dir, "alert_ticket")


def refresh_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the four raw tables of the stand-alone table store with the current feeds."""
    wh = Warehouse.for_source(spark, source_dir, "tables")
    return refresh_raw(wh, read_feeds(spark, source_dir))


def metric_detail_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The metric detail table ``dwd_host_metric_dtl``, rebuilt from the feed."""
    return store_table(spark, source_dir, "dwd_host_metric_dtl")


def alert_detail_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alert detail table ``dwd_alert_dtl``, rebuilt from the feeds."""
    return store_table(spark, source_dir, "dwd_alert_dtl")


def request_detail_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The request detail table ``dwd_nginx_log_dtl``, rebuilt from the feed."""
    return store_table(spark, source_dir, "dwd_nginx_log_dtl")


def metric_daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily metric summary ``dws_host_metric_daily``, rebuilt from the feed."""
    return store_table(spark, source_dir, "dws_host_metric_daily")


def alert_daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily alert summary ``dws_alert_daily``, rebuilt from the feeds."""
    return store_table(spark, source_dir, "dws_alert_daily")


def request_daily_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily request summary ``dws_nginx_daily``, rebuilt from the feed."""
    return store_table(spark, source_dir, "dws_nginx_daily")


def host_availability_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily host availability ``ads_host_availability``, rebuilt from the feed."""
    return store_table(spark, source_dir, "ads_host_availability")


def top_cpu_hosts_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest CPU hosts per month ``ads_top_cpu_host_monthly``, rebuilt from the feed."""
    return store_table(spark, source_dir, "ads_top_cpu_host_monthly")


def alert_monthly_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly alert overview ``ads_alert_monthly_summary``, rebuilt from the feeds."""
    return store_table(spark, source_dir, "ads_alert_monthly_summary")


def api_availability_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily API availability ``ads_api_availability``, rebuilt from the feed."""
    return store_table(spark, source_dir, "ads_api_availability")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the fourteen tables from the feeds; returns (layer, table_name, row_cnt)."""
    wh = Warehouse.for_source(spark, source_dir, "build")
    return build(wh, read_feeds(spark, source_dir), "ods")


def build_governed_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build on governed metric samples; returns its daily metric summary, free of out-of-range readings."""
    wh = Warehouse.for_source(spark, source_dir, "governed")
    build(wh, read_feeds(spark, source_dir), "ods", governed=True)
    return wh.read("dws_host_metric_daily")


def build_from_csv(wh: Warehouse, paths: dict[str, str]) -> DataFrame:
    """Full build from headered CSV deliveries, one file or folder per feed; returns (layer, table_name, row_cnt).

    A delivery that lacks a declared column or holds a value that does not fit its type stops the build.
    """
    feeds = {feed: read_csv_feed(wh.spark, paths[feed], feed) for feed in RAW_TABLES}
    try:
        return build(wh, feeds, "ods")
    except Exception:
        # Each file's header is checked as it is read; after a failure, name the columns if that was the cause.
        for feed, rows in feeds.items():
            for file in rows.inputFiles():
                require_csv_columns(wh.spark, file, feed)
        raise


def resume_warehouse(spark: SparkSession, source_dir: str, from_layer: str = "dwd") -> DataFrame:
    """Resume a build at ``from_layer`` from the stored earlier layers.

    When the raw layer has never been landed in this warehouse, it is landed
    first (the state a build stopped after its first layer leaves behind);
    otherwise the stored raw tables are reused and the feeds are not read.
    """
    wh = Warehouse.for_source(spark, source_dir, "resume")
    if not all(wh.exists(t) for t in RAW_TABLES.values()):
        land_raw(wh, read_feeds(spark, source_dir))
    return build(wh, None, from_layer)


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every warehouse table, building the warehouse first if any table is missing."""
    wh = Warehouse.for_source(spark, source_dir, "build")
    if not all(wh.exists(t) for _, t in TABLES):
        return build(wh, read_feeds(spark, source_dir), "ods")
    return wh.row_counts(TABLES)
