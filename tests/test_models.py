"""Models: k-means against a plain numpy run, forecasts and recovery-time model on held-out data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fleetstats.operators.detail import metric_detail
from fleetstats.operators.metric_analysis import hourly_rollup
from fleetstats.operators.models import (
    cpu_profile_forecast,
    fit_duration_model,
    host_load_features,
    kmeans_fixed_seeds,
    ticket_features,
)
from fleetstats.operators.summary import metric_daily
from fleetstats.operators.tickets import current_state
from fleetstats.sources.feeds import read_feed


def _numpy_kmeans(ids, x, k=4, rounds=100):
    order = np.argsort(ids)
    centres = x[order[:k]].copy()
    assign = None
    for _ in range(rounds):
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(k):
            if (assign == c).any():
                centres[c] = x[assign == c].mean(axis=0)
    return assign, np.sqrt(((x - centres[assign]) ** 2).sum(axis=1))


def test_kmeans_matches_numpy(spark, sf_mid):
    features = host_load_features(metric_daily(metric_detail(read_feed(spark, sf_mid, "metric_export"))))
    pdf = features.toPandas()
    ids = pdf["host_id"].to_numpy()
    x = pdf[["f0", "f1", "f2"]].to_numpy()
    want_cluster, want_dist = _numpy_kmeans(ids, x)
    got = kmeans_fixed_seeds(features).toPandas().set_index("host_id").loc[ids]
    assert (got["cluster"].to_numpy() == want_cluster).all()
    assert np.allclose(got["distance"].to_numpy(), want_dist, atol=1e-9)


def test_cpu_forecast_beats_flat_mean_on_held_out_day(spark, sf_mid):
    hourly = hourly_rollup(metric_detail(read_feed(spark, sf_mid, "metric_export")))
    cpu = hourly.where(F.col("metric_name") == "cpu_pct").withColumn("_d", F.col("ts_hour").cast("date"))
    last = cpu.groupBy("host_id").agg(F.max("_d").alias("_last"))
    keyed = cpu.join(last, "host_id")
    train = keyed.where(F.col("_d") < F.col("_last")).drop("_d", "_last")
    held = keyed.where(F.col("_d") == F.col("_last")).select("host_id", "ts_hour", F.col("avg_value").alias("actual"))
    forecast = cpu_profile_forecast(train).join(held, ["host_id", "ts_hour"])
    flat = train.groupBy("host_id").agg(F.avg("avg_value").alias("flat"))
    scored = forecast.join(flat, "host_id").select(
        F.avg(F.abs(F.col("forecast_cpu_pct") - F.col("actual"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
    ).first()
    assert scored.model <= scored.flat


def test_duration_model_beats_global_mean_on_held_out_tickets(spark, data_root_dir):
    src = f"{data_root_dir}/sf0.1"
    current = current_state(read_feed(spark, src, "alert_ticket"))
    features = ticket_features(current, read_feed(spark, src, "host_meta"))
    resolved = features.where((F.col("status") == "resolved") & F.col("label").isNotNull())
    keyed = resolved.withColumn("_fold", F.abs(F.xxhash64("ticket_id")) % 5)
    train, test = keyed.where(F.col("_fold") != 0), keyed.where(F.col("_fold") == 0)
    model = fit_duration_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).select(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("mean"),
    ).first()
    assert scored.model < scored.mean
