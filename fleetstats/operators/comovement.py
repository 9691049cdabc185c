"""Pairs of hosts whose daily metric rises and falls together, without comparing all pairs.

A series, less its mean and scaled to length 1, is a direction; correlated series
point the same way. Random planes cut all directions, and the sides on which a
series lies make up its signature. Only hosts that share one of many signatures are
compared, and their correlation is computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A pair with a correlation of 0.9 shares a signature of 12 planes in one of six cases, and one of 48 in 999 of 1000.
SIGNATURES, PLANES = 48, 12


def daily_series(daily: DataFrame, metric: str = "cpu_pct", min_days: int = 30) -> DataFrame:
    """``values`` of each host with ``min_days`` days or more: its daily mean on every day of any host, its own mean where it has none."""
    known = daily.where((F.col("metric_name") == metric) & F.col("stat_date").isNotNull() & F.col("host_id").isNotNull())
    # As many rows as the calendar has days.
    days = known.select("stat_date").distinct().agg(F.array_sort(F.collect_set("stat_date")).alias("days"))
    hosts = known.groupBy("host_id").agg(
        F.map_from_entries(F.collect_list(F.struct("stat_date", "avg_value"))).alias("by_day"),
        F.avg("avg_value").alias("mean"),
        F.count(F.lit(1)).alias("n"),
    )
    value = F.transform("days", lambda d: F.coalesce(F.try_element_at("by_day", d), F.col("mean")))
    return hosts.where(F.col("n") >= min_days).join(F.broadcast(days)).select("host_id", value.alias("values"))


def moving_together(series: DataFrame, least: float = 0.9, seed: int = 0) -> DataFrame:
    """Pairs of hosts with a correlation of ``least`` or more: host_a, host_b, correlation.

    ``series`` has equally long ``values`` for each host_id. Every pair returned is a true one; about one in
    a thousand right at the threshold may be missed, and fewer above it. Constant series have no pairs.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            varied = values.max(axis=1) > values.min(axis=1)
            values = values[varied] - values[varied].mean(axis=1, keepdims=True)
            values /= np.linalg.norm(values, axis=1, keepdims=True)
            if planes is None:
                planes = np.random.default_rng(seed).standard_normal((values.shape[1], SIGNATURES * PLANES))
            sides = (values @ planes > 0).reshape(len(values), SIGNATURES, PLANES)
            signatures = sides @ (1 << np.arange(PLANES)) + (np.arange(SIGNATURES) << PLANES)
            hosts = batch.column("host_id").filter(pa.array(varied))
            yield pa.RecordBatch.from_arrays([hosts, pa.array(list(values)), pa.array(list(signatures))], ["host_id", "direction", "signatures"])

    schema = "host_id string, direction array<double>, signatures array<bigint>"
    signed = series.select("host_id", "values").mapInArrow(sign, schema)
    a = signed.select(F.col("host_id").alias("host_a"), F.explode("signatures").alias("signature"))
    b = a.withColumnRenamed("host_a", "host_b")
    met = a.join(b, "signature").where(F.col("host_a") < F.col("host_b")).select("host_a", "host_b").distinct()
    directions = [signed.select(F.col("host_id").alias(h), F.col("direction").alias(d)) for h, d in (("host_a", "a"), ("host_b", "b"))]
    product = F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    compared = met.join(directions[0], "host_a").join(directions[1], "host_b").select("host_a", "host_b", product.alias("correlation"))
    return compared.where(F.col("correlation") >= least)
