"""Models over the warehouse: load clusters, disk fill forecast, ticket recovery times and CPU forecasts.

Features are aggregated per host (or per ticket) with DataFrame operations, so
the training data is already small when a model touches it; fitting itself
runs as Spark jobs (aggregations, MLlib) rather than on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstats.functions import LOCAL_OFFSET_HOURS, local_time
from fleetstats.sinks.warehouse import ensure_checkpoint_dir


# ---- host load clusters (k-means with fixed seeds) -----------------------------------------


def host_load_features(daily: DataFrame, metrics: tuple[str, ...] = ("cpu_pct", "mem_pct", "disk_pct")) -> DataFrame:
    """Per host, the plain mean of daily means of each metric divided by 100; hosts lacking any metric are left out."""
    wide = (
        daily.where(F.col("metric_name").isin(list(metrics)))
        .groupBy("host_id")
        .pivot("metric_name", list(metrics))
        .agg(F.avg("avg_value"))
    )
    cols = [(F.col(m) / F.lit(100.0)).alias(f"f{i}") for i, m in enumerate(metrics)]
    complete = F.lit(True)
    for m in metrics:
        complete = complete & F.col(m).isNotNull()
    return wide.where(complete).select("host_id", *cols)


def _cluster_expr(centres: list[list[float]], dims: int) -> F.Column:
    """Index of the nearest centre by squared Euclidean distance; ties go to the lower index."""
    dist = []
    for centre in centres:
        d = F.lit(0.0)
        for j in range(dims):
            d = d + (F.col(f"f{j}") - F.lit(float(centre[j]))) ** 2
        dist.append(d)
    best = F.least(*dist) if len(dist) > 1 else dist[0]
    cluster = F.lit(len(centres) - 1)
    for k in range(len(centres) - 2, -1, -1):
        cluster = F.when(dist[k] == best, F.lit(k)).otherwise(cluster)
    return cluster.cast("int")


def kmeans_fixed_seeds(features: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means seeded with the ``k`` hosts of smallest id, run until no host changes cluster.

    Each round assigns hosts to the nearest centre (ties to the lower
    cluster) and moves every centre to the mean of its hosts; an empty
    cluster keeps its centre. The feature table is checkpointed once to the
    cluster's checkpoint folder, so every round reads it back instead of
    replaying the aggregation; only the ``k`` centres travel to the Spark
    driver between rounds.
    """
    dims = len([c for c in features.columns if c.startswith("f")])
    ensure_checkpoint_dir(features.sparkSession)
    points = features.checkpoint()
    seeds = points.orderBy("host_id").limit(k).collect()
    centres = [[float(r[f"f{j}"]) for j in range(dims)] for r in seeds]
    if not centres:
        return points.select(
            "host_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance")
        )
    assignment = _cluster_expr(centres, dims)
    for round_no in range(1, max_rounds + 1):
        means = (
            points.withColumn("cluster", assignment)
            .groupBy("cluster")
            .agg(*[F.avg(f"f{j}").alias(f"f{j}") for j in range(dims)])
            .collect()
        )
        for r in means:
            centres[int(r["cluster"])] = [float(r[f"f{j}"]) for j in range(dims)]
        if round_no == max_rounds:
            break
        next_assignment = _cluster_expr(centres, dims)
        changed = points.where(assignment != next_assignment).limit(1).count()
        assignment = next_assignment
        if changed == 0:
            break
    assigned = points.withColumn("cluster", assignment)
    distance = F.lit(0.0)
    for j in range(dims):
        centre_j = F.lit(None).cast("double")
        for idx, centre in enumerate(centres):
            centre_j = F.when(F.col("cluster") == idx, F.lit(float(centre[j]))).otherwise(centre_j)
        distance = distance + (F.col(f"f{j}") - centre_j) ** 2
    return assigned.select("host_id", "cluster", F.sqrt(distance).alias("distance"))


# ---- disk fill forecast (least squares per host) -------------------------------------------


def disk_fill_forecast(
    daily: DataFrame,
    metric: str = "disk_pct",
    origin: str = "2026-01-01",
    target: float = 95.0,
    min_days: int = 7,
) -> DataFrame:
    """Per host, an ordinary least-squares line through its daily means and the day it reaches ``target``.

    The fit needs only five sums per host, aggregated in one pass. They are exact
    decimals, so a level series has a slope of exactly 0 and no forecast. A day
    beyond the calendar is NULL.
    """
    x = F.datediff(F.col("stat_date"), F.lit(origin).cast("date")).cast("decimal(6,0)")
    y = F.col("avg_value").cast("decimal(18,12)")
    sums = (
        daily.where(F.col("metric_name") == metric)
        .groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("day_cnt"),
            F.sum(x).alias("sx"),
            F.sum(y).alias("sy"),
            F.sum(x * x).alias("sxx"),
            F.sum(x * y).alias("sxy"),
            F.max("stat_date").alias("last_date"),
        )
        .where(F.col("day_cnt") >= min_days)
    )
    n, sx = F.col("day_cnt").cast("decimal(6,0)"), F.col("sx").cast("decimal(11,0)")
    above = n * F.col("sxy").cast("decimal(28,12)") - sx * F.col("sy").cast("decimal(22,12)")
    below = n * F.col("sxx").cast("decimal(18,0)") - sx * sx
    slope = F.try_divide(above.cast("double"), below.cast("double"))
    mean_x, mean_y = F.col("sx").cast("double") / F.col("day_cnt"), F.col("sy").cast("double") / F.col("day_cnt")
    fitted = sums.select(
        "host_id",
        "day_cnt",
        slope.alias("slope"),
        (mean_y - slope * mean_x).alias("intercept"),
        "last_date",
        F.datediff(F.col("last_date"), F.lit(origin).cast("date")).cast("double").alias("_x_last"),
    )
    fitted_last = F.col("intercept") + F.col("slope") * F.col("_x_last")
    days_to = F.when(F.col("slope") > 0, F.greatest(F.lit(0.0), (F.lit(target) - fitted_last) / F.col("slope")))
    out = fitted.withColumn("days_to_95", days_to)
    return out.select(
        "host_id",
        "day_cnt",
        "slope",
        "intercept",
        "days_to_95",
        F.when(
            F.col("days_to_95") <= F.datediff(F.lit("9999-12-31").cast("date"), F.col("last_date")),
            F.date_add(F.col("last_date"), F.ceil(F.col("days_to_95")).cast("int")),
        ).alias("forecast_date"),
    )


# ---- ticket recovery time model (MLlib) ----------------------------------------------------


def ticket_features(current: DataFrame, hosts: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Model inputs per ticket: type, severity, datacenter, local hour and weekday of creation, and the label."""
    placement = hosts.groupBy("host_id").agg(F.min("datacenter").alias("datacenter"))
    local = local_time("created_at_utc", offset_hours)
    return current.join(placement, "host_id", "left").select(
        "ticket_id",
        F.coalesce(F.col("alert_type"), F.lit("unknown")).alias("alert_type"),
        F.coalesce(F.col("severity"), F.lit("unknown")).alias("severity"),
        F.coalesce(F.col("datacenter"), F.lit("unknown")).alias("datacenter"),
        F.hour(local).cast("double").alias("hour_of_day"),
        F.dayofweek(local).cast("double").alias("day_of_week"),
        "status",
        F.col("duration_min").cast("double").alias("label"),
    )


def fit_duration_model(training: DataFrame, seed: int = 7):
    """Fit a gradient-boosted regression of recovery minutes on the ticket features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    cats = ["alert_type", "severity", "datacenter"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in cats] + ["hour_of_day", "day_of_week"], outputCol="features"
    )
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=seed)
    return Pipeline(stages=[indexer, encoder, assembler, gbt]).fit(training)


def predict_open_durations(current: DataFrame, hosts: DataFrame) -> DataFrame:
    """Train on resolved tickets' final durations and predict recovery minutes for tickets still open.

    Without any resolved ticket there is nothing to learn from, and the predictions are NULL.
    """
    ensure_checkpoint_dir(current.sparkSession)
    features = ticket_features(current, hosts).checkpoint()
    resolved = features.where((F.col("status") == "resolved") & F.col("label").isNotNull())
    open_tickets = features.where(F.col("status") != "resolved")
    if resolved.isEmpty():
        predicted = open_tickets.withColumn("prediction", F.lit(None).cast("double"))
    else:
        predicted = fit_duration_model(resolved).transform(open_tickets)
    return predicted.select(
        "ticket_id",
        "alert_type",
        "severity",
        "datacenter",
        "status",
        F.when(F.col("prediction") < 0, 0.0).otherwise(F.col("prediction")).alias("predicted_duration_min"),
    )


# ---- CPU load forecast (daily and weekly profile) ------------------------------------------


def cpu_profile_forecast(hourly: DataFrame, metric: str = "cpu_pct") -> DataFrame:
    """Forecast each host's hourly CPU for the day after its last observed day.

    The model is additive: the host's mean level, plus its mean deviation at
    that hour of day, plus its mean deviation on that weekday. All three are
    aggregates over the host's whole history, which is stored first as each of them reads it.
    """
    ensure_checkpoint_dir(hourly.sparkSession)
    rows = hourly.where(F.col("metric_name") == metric).select(
        "host_id", "ts_hour", F.col("avg_value").alias("x"), F.col("ts_hour").cast("date").alias("_day")
    ).checkpoint()
    level = rows.groupBy("host_id").agg(F.avg("x").alias("level"), F.max("_day").alias("_last"))
    with_level = rows.join(level.select("host_id", "level"), "host_id")
    hour_effect = with_level.groupBy("host_id", F.hour("ts_hour").alias("hour_of_day")).agg(
        F.avg(F.col("x") - F.col("level")).alias("hour_effect")
    )
    day_means = with_level.groupBy("host_id", "_day").agg(F.avg("x").alias("_day_mean"), F.first("level").alias("level"))
    weekday_effect = day_means.groupBy("host_id", F.dayofweek("_day").alias("weekday")).agg(
        F.avg(F.col("_day_mean") - F.col("level")).alias("weekday_effect")
    )
    target = level.select("host_id", "level", F.date_add("_last", 1).alias("forecast_date"))
    hours = target.select(
        "host_id", "level", "forecast_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    )
    forecast = (
        hours.join(hour_effect, ["host_id", "hour_of_day"], "left")
        .withColumn("weekday", F.dayofweek("forecast_date"))
        .join(weekday_effect, ["host_id", "weekday"], "left")
    )
    value = F.col("level") + F.coalesce(F.col("hour_effect"), F.lit(0.0)) + F.coalesce(F.col("weekday_effect"), F.lit(0.0))
    ts = F.make_timestamp_ntz(
        F.year("forecast_date"), F.month("forecast_date"), F.dayofmonth("forecast_date"), F.col("hour_of_day"), F.lit(0), F.lit(0)
    )
    return forecast.select(
        "host_id",
        ts.alias("ts_hour"),
        F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0)).alias("forecast_cpu_pct"),
    )
