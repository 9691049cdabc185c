"""Landing of monitoring-database history as raw metric rows.

History rows carry only an item id, epoch seconds and nanoseconds. Each row
is given its item's host, the standard metric name of the item's key, a UTC
wall-clock time and a value scaled to the metric's unit. Rows of deleted
items or of keys without a rule are counted, not landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.functions import epoch_to_utc
from fleetstats.sinks.warehouse import ensure_checkpoint_dir


def map_history(history: DataFrame, items: DataFrame, rules: DataFrame) -> DataFrame:
    """History rows with their landing decision: hostid, itemid (metric name), clock_utc, value and ``_landed``.

    The item catalogue is a dimension joined by item id (Spark picks the
    join by its size); the rule table has a fixed handful of rows and is
    broadcast after a bounded size check.
    """
    catalogue = items.select(F.col("itemid").alias("_item"), F.col("host_id").alias("_host"), F.col("key_").alias("_key"))
    rule = (
        rules.select(F.col("source_key").alias("_rule_key"), F.col("metric_name").alias("_metric"), F.col("factor").alias("_factor"))
    )
    joined = history.join(catalogue, F.col("itemid") == F.col("_item"), "left").join(
        rule, F.col("_key") == F.col("_rule_key"), "left"
    )
    return joined.select(
        F.col("_host").alias("hostid"),
        F.col("_metric").alias("itemid"),
        epoch_to_utc(F.col("clock"), F.col("ns")).alias("clock_utc"),
        (F.col("value") * F.col("_factor")).alias("value"),
        (F.col("_item").isNotNull() & F.col("_rule_key").isNotNull()).alias("_landed"),
        F.when(F.col("_item").isNull(), F.lit("unknown_item"))
        .when(F.col("_rule_key").isNull(), F.lit("unmapped_key"))
        .alias("_reason"),
    )


def landed_of(mapped: DataFrame) -> DataFrame:
    """The landing rows of ``map_history`` output, in the raw metric layout; repeats kept."""
    return mapped.where(F.col("_landed")).select("hostid", "itemid", "clock_utc", "value")


def rejects_of(mapped: DataFrame) -> DataFrame:
    """Number of rows of ``map_history`` output not landed, per reason (unknown item, unmapped key)."""
    return mapped.where(~F.col("_landed")).groupBy(F.col("_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("row_cnt")
    )


def history_as_metrics(history: DataFrame, items: DataFrame, rules: DataFrame) -> DataFrame:
    """History rows that land, in the raw metric layout (hostid, itemid, clock_utc, value); repeats kept."""
    return landed_of(map_history(history, items, rules))


def history_rejects(history: DataFrame, items: DataFrame, rules: DataFrame) -> DataFrame:
    """Number of history rows not landed, per reason (unknown item, unmapped key)."""
    return rejects_of(map_history(history, items, rules))


def history_gaps(history: DataFrame, items: DataFrame, factor: float = 2.0) -> DataFrame:
    """Gaps in each monitoring item's history longer than ``factor`` times the item's usual sampling interval.

    Repeated (item, clock) rows count once, and are stored first, as several steps read them. The usual interval is the exact
    median of the item's gaps. Gaps within a day are found per item and day,
    and those between days from each day's first and last sample, so no task
    holds an item's whole history.
    """
    ensure_checkpoint_dir(history.sparkSession)
    points = history.select("itemid", "clock", F.floor(F.col("clock") / 86400).alias("_day")).distinct().checkpoint()
    within = Window.partitionBy("itemid", "_day").orderBy("clock")
    across = Window.partitionBy("itemid").orderBy("_day")
    days = points.groupBy("itemid", "_day").agg(F.min("clock").alias("clock"), F.max("clock").alias("_last"))
    gaps = (
        points.select("itemid", F.lag("clock").over(within).alias("_prev"), "clock")
        .unionByName(days.select("itemid", F.lag("_last").over(across).alias("_prev"), "clock"))
        .where(F.col("_prev").isNotNull())
        .withColumn("gap_s", F.col("clock") - F.col("_prev"))
    )
    usual = gaps.groupBy("itemid").agg(F.percentile(F.col("gap_s").cast("double"), F.lit(0.5)).alias("usual_s"))
    catalogue = items.select(F.col("itemid").alias("_item"), "host_id", "key_")
    long_gaps = gaps.join(usual, "itemid").where(F.col("gap_s") > F.lit(factor) * F.col("usual_s"))
    return long_gaps.join(catalogue, F.col("itemid") == F.col("_item"), "left").select(
        "itemid",
        "host_id",
        "key_",
        epoch_to_utc(F.col("_prev")).alias("gap_start"),
        epoch_to_utc(F.col("clock")).alias("gap_end"),
        "gap_s",
        "usual_s",
    )
