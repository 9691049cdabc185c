"""A warehouse stored by date, in which one local day can be replaced and carried upward.

Detail and summary tables have a folder per local day, report tables one per
month. Replacing a day rewrites its folder in the three detail tables, computes
its summaries from them, and computes that month's reports from the summaries.
All other folders keep their files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.plans.warehouse import DERIVATIONS, RAW_TABLES
from fleetstats.sinks.warehouse import Warehouse

# The day of a row in each detail and summary table, and the month of a row in each report table.
DAYS = {
    "dwd_host_metric_dtl": "CAST(ts_hour AS DATE)",
    "dwd_alert_dtl": "alert_date",
    "dwd_nginx_log_dtl": "log_date",
    "dws_host_metric_daily": "stat_date",
    "dws_alert_daily": "alert_date",
    "dws_nginx_daily": "log_date",
}
MONTHS = {
    "ads_host_availability": "trunc(stat_date, 'month')",
    "ads_top_cpu_host_monthly": "stat_month",
    "ads_alert_monthly_summary": "stat_month",
    "ads_api_availability": "trunc(log_date, 'month')",
}
# Period, entity and value of a row in each report table.
REPORT_VALUES = {
    "ads_host_availability": ("stat_date", "host_id", "availability_pct"),
    "ads_top_cpu_host_monthly": ("stat_month", "host_id", "avg_cpu_pct"),
    "ads_alert_monthly_summary": ("stat_month", "datacenter", "total_alerts"),
    "ads_api_availability": ("log_date", "url", "availability_pct"),
}


class DatedWarehouse:
    """Detail, summary and report tables by date, in the folder of ``store``."""

    def __init__(self, store: Warehouse, feeds: dict[str, DataFrame]):
        """``feeds`` holds the raw rows of a build or of a correction, by feed name."""
        self.store = store
        self.raw = {table: feeds[feed] for feed, table in RAW_TABLES.items()}

    def _derived(self, table: str, source: Callable[[str], DataFrame]) -> DataFrame:
        return DERIVATIONS[table](source).withColumn("period", F.expr((DAYS | MONTHS)[table]))

    def _stored(self, table: str) -> DataFrame:
        """Stored rows with their ``period``; a table without any rows is empty."""
        schema = self._derived(table, self._source).schema
        return self.store.spark.read.schema(schema).parquet(self.store.path(table))

    def _source(self, table: str) -> DataFrame:
        return self.raw[table] if table in self.raw else self.read(table)

    def read(self, table: str) -> DataFrame:
        """The stored rows of a table, with the columns of a full build."""
        return self._stored(table).drop("period")

    def build(self) -> None:
        """Build and store all tables from the feeds."""
        for table in [*DAYS, *MONTHS]:
            self.store.write_partitioned(self._derived(table, self._source), table, ["period"])

    def correct(self, day: dt.date) -> None:
        """Replace a local day by the rows that the feeds hold for it; doing so again changes nothing.

        The feeds may hold other days too, which are left out. A day without rows becomes empty.
        """

        def within(period: dt.date, unit: str) -> Callable[[str], DataFrame]:
            def source(table: str) -> DataFrame:
                if table in self.raw:
                    return self.raw[table]
                kept = F.col("period") if unit == "day" else F.trunc("period", "month")
                return self._stored(table).where(kept == F.lit(period)).drop("period")

            return source

        steps = [(t, day, within(day, "day")) for t in DAYS]
        month = day.replace(day=1)
        for table, period, source in steps + [(t, month, within(month, "month")) for t in MONTHS]:
            rows = self._derived(table, source).where(F.col("period") == F.lit(period)).drop("period")
            self.store.replace(rows, f"{table}/period={period}")

    def report_values(self) -> DataFrame:
        """One row per row of the report tables: its period, its host, URL or datacenter, and its main value."""
        parts = [
            self.read(table).select(
                F.lit(table).alias("table_name"),
                F.col(period).alias("period"),
                F.col(entity).alias("entity_id"),
                F.col(value).cast("double").alias("value"),
            )
            for table, (period, entity, value) in REPORT_VALUES.items()
        ]
        return reduce(DataFrame.unionByName, parts)
