"""Table storage for the warehouse layers.

A warehouse is a folder of Parquet tables, one sub-folder per table, on the
cluster's shared file system. Four write disciplines cover every layer:

* ``land_once``: the raw layer is written only when the table does not exist
  yet; a rerun keeps the first landing, and replaces one that failed.
* ``replace``: detail, summary and report tables are rebuilt in full
  (``mode("overwrite")``). A job never overwrites a table it is reading.
* ``write_partitioned``: detail tables split by date, so that readers prune by
  date and a single date can be rewritten alone (dynamic partition overwrite).
* ``export_files``: a folder of Parquet files of bounded row count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Conf key naming the folder under which warehouses are kept.
WAREHOUSE_DIR_CONF = "fleetstats.warehouse.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def storage_base(spark: SparkSession) -> str:
    """Folder holding warehouses: ``fleetstats.warehouse.dir`` if set, else Spark's warehouse folder."""
    configured = spark.conf.get(WAREHOUSE_DIR_CONF, None)
    return configured or spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a ``_checkpoints`` folder beside the
    warehouses is used, which lives on the same shared storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured or _join(storage_base(spark), "_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The Spark context's checkpoint folder, set from ``checkpoint_base`` only when the context has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_base(spark))
    return sc.getCheckpointDir()


def source_slug(source_dir: str) -> str:
    """Stable short name for a source folder: its last path part plus a hash of the full path."""
    tail = source_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    safe_tail = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tail)
    return f"{safe_tail}_{digest}"


class Warehouse:
    """A named set of Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> Warehouse:
        """The warehouse built from one source folder; ``purpose`` keeps independent jobs apart."""
        return cls(spark, _join(storage_base(spark), "fleetstats", source_slug(source_dir), purpose))

    def path(self, table: str) -> str:
        return _join(self.root, table)

    def exists(self, table: str) -> bool:
        """True when the table folder holds a readable Parquet table."""
        try:
            self.spark.read.parquet(self.path(table)).schema
        except AnalysisException:
            return False
        return True

    def committed(self, table: str) -> bool:
        """True when a write of the table has finished; a failed one leaves a folder without Spark's success marker."""
        sc = self.spark.sparkContext
        marker = sc._jvm.org.apache.hadoop.fs.Path(self.path(table), "_SUCCESS")
        return marker.getFileSystem(sc._jsc.hadoopConfiguration()).exists(marker)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def land_once(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` only if the table is absent; return the stored rows either way."""
        if not self.committed(table):
            df.write.mode("overwrite").parquet(self.path(table))
        return self.read(table)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Rebuild the table in full from ``df`` and return the stored rows."""
        df.write.mode("overwrite").parquet(self.path(table))
        return self.read(table)

    def add_new(self, df: DataFrame, table: str, time: str = "clock_utc") -> DataFrame:
        """Append the rows of ``df`` that the table does not hold yet; rows that ``df`` repeats stay repeated.

        The table is split by the date of the column ``time``, and only the dates that ``df``
        holds are compared with it. Columns must hold no NULL. Return the stored rows.
        """
        dated = df.withColumn("stored_day", F.col(time).cast("date"))
        if self.committed(table):
            # One row per day of the delivery.
            days = [r["stored_day"] for r in dated.select("stored_day").distinct().collect()]
            stored = self.spark.read.schema(dated.schema).parquet(self.path(table)).where(F.col("stored_day").isin(days))
            new = dated.join(stored, dated.columns, "left_anti")
            new.hint("rebalance", "stored_day").write.mode("append").partitionBy("stored_day").parquet(self.path(table))
        else:
            self.write_partitioned(dated, table, ["stored_day"])
        return self.spark.read.schema(dated.schema).parquet(self.path(table)).drop("stored_day")

    def land_once_counted(self, df: DataFrame, table: str) -> int:
        """``land_once`` returning the stored row count (Parquet footers only, no data pages)."""
        return self.land_once(df, table).count()

    def replace_counted(self, df: DataFrame, table: str) -> int:
        """``replace`` returning the stored row count (Parquet footers only, no data pages)."""
        return self.replace(df, table).count()

    def write_partitioned(
        self, df: DataFrame, table: str, by: Sequence[str], only_present: bool = False, gather: bool = True
    ) -> DataFrame:
        """Store ``df`` split into one folder per value of ``by``.

        By default the whole table is replaced. With ``only_present`` only the
        partitions that occur in ``df`` are replaced and every other partition
        keeps its files, so one date can be rewritten alone.

        ``gather`` brings the rows of a value together in few tasks, which keeps
        files few; adaptive execution splits a value too large for one task and
        joins small ones. It saves nothing where ``by`` has only a few values.
        """
        (
            (df.hint("rebalance", *by) if gather else df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic" if only_present else "static")
            .partitionBy(*by)
            .parquet(self.path(table))
        )
        # An empty table has no files to take the schema from.
        schema = df.select(*[c for c in df.columns if c not in by], *by).schema
        return self.spark.read.schema(schema).parquet(self.path(table))

    def export_files(self, df: DataFrame, table: str, max_rows: int) -> DataFrame:
        """Write ``df`` as a Parquet folder in which no file holds more than ``max_rows`` rows."""
        df.write.mode("overwrite").option("maxRecordsPerFile", int(max_rows)).parquet(self.path(table))
        return self.read(table)

    def register_views(self, tables: Iterable[str]) -> list[str]:
        """Expose stored tables to SQL under their own names (session views); returns the names registered.

        Tables that do not exist yet are skipped.
        """
        registered = []
        for name in tables:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(name)
                registered.append(name)
        return registered

    def row_counts(self, tables: Iterable[tuple[str, str]]) -> DataFrame:
        """One row (layer, table_name, row_cnt) per listed table, counted in one Spark job."""
        parts = [
            self.read(name).agg(F.count(F.lit(1)).alias("row_cnt")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col("row_cnt")
            )
            for layer, name in tables
        ]
        return reduce(DataFrame.unionByName, parts)
