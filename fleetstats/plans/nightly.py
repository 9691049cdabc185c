"""A warehouse that grows by one delivery of the feeds at a time.

Loading a delivery adds its rows to the raw and detail tables and recomputes
only what they touch: the summaries of the local days that they fall on, late
rows included, and the reports of those months. All other folders keep their
files, so a night's work follows the size of the delivery and of the days and
months it touches, not that of the warehouse.

Every delivery has a name. Its raw rows lie in a folder of that name, its detail
rows in one within the folder of each local day. A ledger notes the name once
everything is stored. A delivery in the ledger is never loaded again; one that
stopped half-way counts for nothing until it is loaded anew, which replaces
whatever it left behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from fleetstats.plans.dated import DAYS, MONTHS
from fleetstats.plans.warehouse import DERIVATIONS, LAYERS, RAW_TABLES, TABLES, run_layer
from fleetstats.schemas import FEED_SCHEMAS
from fleetstats.sinks.warehouse import Warehouse

HOSTS = "ods_host_meta"
LEDGER = "deliveries"
# Rows that a summary row stands for, and the table that holds them.
COUNTS = {
    "dws_host_metric_daily": ("stat_date", "sample_cnt"),
    "dws_alert_daily": ("alert_date", "alert_cnt"),
    "dws_nginx_daily": ("log_date", "req_cnt"),
}


def _among(column: str, values: Iterable[object]) -> Column:
    """True where ``column`` holds one of ``values``, NULL included."""
    values = list(values)
    known = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | (F.col(column).isNull() if None in values else F.lit(False))


class GrowingWarehouse:
    """The fourteen tables in the folder of ``store``, kept up delivery by delivery. One load runs at a time."""

    def __init__(self, store: Warehouse):
        self.store = store
        self.layer = {table: layer for layer, table in TABLES}

    def deliveries(self) -> list[str]:
        """Names of the deliveries loaded so far."""
        if not self.store.committed(LEDGER):
            return []
        return sorted(r["delivery"] for r in self.store.read(LEDGER).collect())

    def _schema(self, table: str) -> StructType:
        feeds = {t: f for f, t in RAW_TABLES.items()}
        if table in feeds:
            return FEED_SCHEMAS[feeds[table]]
        return DERIVATIONS[table](lambda t: self.store.spark.createDataFrame([], self._schema(t))).schema

    def _stored(self, table: str, deliveries: Iterable[str]) -> DataFrame:
        """Stored rows with the day or month ``period`` that they lie under, where they lie by one."""
        schema = StructType(list(self._schema(table).fields))
        if table in DAYS | MONTHS:
            schema.add("period", DateType())
        by_delivery = self.layer[table] in ("ods", "dwd") and table != HOSTS
        if by_delivery:
            schema.add("delivery", StringType())
        rows = self.store.spark.read.schema(schema).parquet(self.store.path(table))
        return rows.where(F.col("delivery").isin(list(deliveries))).drop("delivery") if by_delivery else rows

    def read(self, table: str) -> DataFrame:
        """The rows of a table, equal to those of a full build from all deliveries loaded so far."""
        return self._stored(table, self.deliveries()).drop("period")

    def load(self, delivery: str, feeds: dict[str, DataFrame]) -> bool:
        """Adds a delivery and brings all later tables up to date; False if it has been loaded before.

        ``feeds`` may lack feeds that the delivery does not hold. The host inventory comes with the first
        delivery and is kept from then on.
        """
        if not delivery:
            raise ValueError("a delivery needs a name")
        loaded = self.deliveries()
        if delivery in loaded:
            return False
        if "host_meta" in feeds:
            self.store.land_once(feeds["host_meta"], HOSTS)
        elif not self.store.committed(HOSTS):
            raise ValueError("the first delivery must hold the host inventory")
        counted = [*loaded, delivery]
        arrived = {t: feeds[f] for f, t in RAW_TABLES.items() if f in feeds and t != HOSTS}

        def add_raw(table: str) -> None:
            rows = arrived.get(table, self.store.spark.createDataFrame([], self._schema(table)))
            rows = rows.withColumn("delivery", F.lit(delivery))
            self.store.write_partitioned(rows, table, ["delivery"], only_present=True, gather=False)

        def add_detail(table: str) -> set[object]:
            def source(name: str) -> DataFrame:
                return self._stored(name, [delivery])

            rows = DERIVATIONS[table](source).withColumn("period", F.expr(DAYS[table])).withColumn("delivery", F.lit(delivery))
            stored = self.store.write_partitioned(rows, table, ["period", "delivery"], only_present=True)
            return {r["period"] for r in stored.where(F.col("delivery") == delivery).select("period").distinct().collect()}

        def renew(table: str, touched: dict[str, set[object]], periods: dict[str, str], unit: str) -> set[object]:
            """Recomputes the touched periods of a table from the one below it, and returns them."""
            changed: set[object] = set()

            def source(name: str) -> DataFrame:
                nonlocal changed
                changed = touched[name] if unit == "day" else {d and d.replace(day=1) for d in touched[name]}
                rows = self._stored(name, counted)
                if unit == "month":
                    rows = rows.withColumn("period", F.trunc("period", "month"))
                return rows.where(_among("period", changed)).drop("period")

            rows = DERIVATIONS[table](source).withColumn("period", F.expr(periods[table]))
            if changed:
                self.store.write_partitioned(rows, table, ["period"], only_present=True)
            return changed

        run_layer({t: (lambda t=t: add_raw(t)) for t in RAW_TABLES.values() if t != HOSTS})
        steps: dict[str, Callable[[str], set[object]]] = {
            "dwd": add_detail,
            "dws": lambda t: renew(t, touched, DAYS, "day"),
            "ads": lambda t: renew(t, touched, MONTHS, "month"),
        }
        touched: dict[str, set[object]] = {}
        for layer in LAYERS[1:]:
            touched |= run_layer({t: (lambda t=t, step=steps[layer]: step(t)) for la, t in TABLES if la == layer})
        entry = self.store.spark.createDataFrame([(delivery,)], "delivery string")
        entry.coalesce(1).write.mode("append").parquet(self.store.path(LEDGER))
        return True

    def summary_counts(self) -> DataFrame:
        """Per daily summary table and local day: its summary rows, and the detail rows that they stand for."""
        parts = [
            self.read(table)
            .groupBy(F.lit(table).alias("table_name"), F.col(day).alias("stat_date"))
            .agg(F.count(F.lit(1)).alias("group_cnt"), F.sum(count).cast("bigint").alias("detail_cnt"))
            for table, (day, count) in COUNTS.items()
        ]
        return reduce(DataFrame.unionByName, parts)
