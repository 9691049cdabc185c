"""Governance stage between landing and cleaning: ranges, masking, units, repeats, time offsets.

These steps repair or label what the detail layer would otherwise pass
through unchanged. Each is a plain projection or aggregation, so it can be
inserted ahead of the detail layer with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import mask_host_id, null_outside
from fleetstats.operators.detail import with_utc_time


def govern_metrics(raw: DataFrame, keep_raw_id: bool = True, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Drop samples without a value, null out readings outside ``[low, high]`` and mask the host id.

    With ``keep_raw_id`` the raw id stays beside the masked one (for the
    cleaning that follows); without it only the masked id leaves, which is
    the form fit for export.
    """
    kept = raw.where(F.col("value").isNotNull())
    cleaned = null_outside(F.col("value"), low, high).alias("value_cleaned")
    masked = mask_host_id(F.col("hostid")).alias("host_id_masked")
    if keep_raw_id:
        return kept.select(
            "hostid", "itemid", "clock_utc", cleaned, F.col("hostid").alias("host_id_raw"), masked
        )
    return kept.select(masked, "itemid", "clock_utc", cleaned)


def deduplicate_samples(raw: DataFrame) -> DataFrame:
    """One sample per (hostid, itemid, clock_utc); among repeats a value beats NULL and the largest value wins.

    The choice depends only on the values, never on arrival order, and the
    aggregation combines repeats on the map side before shuffling.
    """
    return raw.groupBy("hostid", "itemid", "clock_utc").agg(F.max("value").alias("value"))


def normalize_units(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Rename metrics, label units and scale values from the per-metric rule table.

    A sample whose ``itemid`` has no rule keeps its name and value with a NULL
    unit and a NULL range flag. With a rule, ``in_range`` tells whether the
    scaled value lies within the rule's bounds (no upper bound when it is NULL).
    """
    r = (
        rules.select(
            F.col("source_key").alias("_key"),
            F.col("metric_name").alias("_metric"),
            F.col("unit").alias("_unit"),
            F.col("factor").alias("_factor"),
            F.col("valid_min").alias("_min"),
            F.col("valid_max").alias("_max"),
        )
    )
    joined = raw.where(F.col("value").isNotNull()).join(r, F.col("itemid") == F.col("_key"), "left")
    has_rule = F.col("_key").isNotNull()
    value_norm = F.when(has_rule, F.col("value") * F.col("_factor")).otherwise(F.col("value"))
    return joined.select(
        F.col("hostid").alias("host_id"),
        F.when(has_rule, F.col("_metric")).otherwise(F.col("itemid")).alias("metric_name"),
        F.col("clock_utc"),
        value_norm.alias("value_norm"),
        F.col("_unit").alias("unit"),
        F.when(
            has_rule,
            (F.col("_min") <= value_norm) & (F.col("_max").isNull() | (value_norm <= F.col("_max"))),
        ).alias("in_range"),
    )


def requests_to_utc(raw: DataFrame) -> DataFrame:
    """Access-log rows with the mixed-offset time text replaced by one UTC ``ts_utc`` column; every row kept."""
    return with_utc_time(raw, "timestamp_utc", "ts_utc")
