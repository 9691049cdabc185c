"""Streaming jobs: detail cleaning, hourly and daily summaries, hot-hour alerts, line landing, ticket state.

Each ``*_job`` function builds a ``StreamJob``: ``start()`` keeps it running
with a processing-time trigger, ``run_until_caught_up()`` processes what is
available, stops and returns the current result. The ``stream_*`` functions
do the latter for a source folder. Run again on the same source a job resumes
from its checkpoint: rows already processed are neither lost nor counted
twice, and new files are picked up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetstats.functions import count_if
from fleetstats.operators.detail import METRIC_DETAIL_COLUMNS, alert_detail, metric_detail, request_detail
from fleetstats.operators.tickets import TICKET_COLUMNS, current_state
from fleetstats.sinks.versioned import VersionedTable
from fleetstats.sources import shipped
from fleetstats.sources.feeds import read_feed
from fleetstats.streaming.common import (
    BatchLog,
    StreamJob,
    StreamLocations,
    batch_writer,
    read_feed_stream,
    run_until_caught_up,
)
from fleetstats.streaming.silence import silent_hosts_job


# Micro-batches between compactions of a batch log into a base snapshot.
COMPACT_EVERY = 20


def _stream(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    # An exact-name glob reads the feed whether it is one Parquet file or a folder of files.
    return read_feed_stream(spark, f"{source_dir.rstrip('/')}/{{{feed}.parquet}}", feed)


# ---- metric detail: append-only, exactly once through the file sink ----------------------


def metric_detail_job(spark: SparkSession, source: DataFrame, where: StreamLocations) -> StreamJob:
    """Clean arriving samples into an append-only detail table (Parquet file sink, exactly once)."""
    out = where.table("detail")
    writer = metric_detail(source).writeStream.format("parquet").option("path", out).outputMode("append")

    def result() -> DataFrame:
        return spark.read.parquet(out).select(*METRIC_DETAIL_COLUMNS)

    return StreamJob(writer, where.checkpoint, result)


def metric_detail_stream(spark: SparkSession, source: DataFrame, where: StreamLocations) -> DataFrame:
    """Run ``metric_detail_job`` over everything available, stop, and return its result."""
    return metric_detail_job(spark, source, where).run_until_caught_up()


def stream_metric_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arriving metric samples cleaned into an append-only detail table."""
    where = StreamLocations(spark, source_dir, "metric_detail")
    return metric_detail_stream(spark, _stream(spark, source_dir, "metric_export"), where)


# ---- hourly metric summaries: mergeable partials per batch -----------------------------------

HOURLY_PARTIAL = StructType(
    [
        StructField("ts_hour", TimestampNTZType()),
        StructField("host_id", StringType()),
        StructField("metric_name", StringType()),
        StructField("sample_cnt", LongType()),
        StructField("value_sum", DecimalType(16, 2)),
        StructField("max_value", DecimalType(6, 2)),
        StructField("min_value", DecimalType(6, 2)),
    ]
)


def _hourly_partials(detail: DataFrame) -> DataFrame:
    return detail.groupBy("ts_hour", "host_id", "metric_name").agg(
        F.count(F.lit(1)).alias("sample_cnt"),
        F.sum("metric_value").cast("decimal(16,2)").alias("value_sum"),
        F.max("metric_value").alias("max_value"),
        F.min("metric_value").alias("min_value"),
    )


def merge_hourly_partials(partials: DataFrame) -> DataFrame:
    """Partials of many batches folded into one partial per hour, host and metric (same schema)."""
    return partials.groupBy("ts_hour", "host_id", "metric_name").agg(
        F.sum("sample_cnt").cast("bigint").alias("sample_cnt"),
        F.sum("value_sum").cast("decimal(16,2)").alias("value_sum"),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
    )


def merge_hourly(partials: DataFrame) -> DataFrame:
    """Combine hourly partials of any number of batches into the hourly summary."""
    merged = partials.groupBy("ts_hour", "host_id", "metric_name").agg(
        F.sum("sample_cnt").cast("bigint").alias("sample_cnt"),
        F.sum("value_sum").alias("_sum"),
        F.max("max_value").cast("double").alias("max_value"),
        F.min("min_value").cast("double").alias("min_value"),
    )
    return merged.select(
        "ts_hour",
        "host_id",
        "metric_name",
        "sample_cnt",
        F.try_divide(F.col("_sum"), F.col("sample_cnt").cast("decimal(20,0)")).cast("double").alias("avg_value"),
        "max_value",
        "min_value",
    )


def metric_hourly_job(
    spark: SparkSession, source: DataFrame, where: StreamLocations, compact_every: int = COMPACT_EVERY
) -> StreamJob:
    """Hourly summaries from arriving samples: each batch logs mergeable partials per hour, host and metric."""
    log = BatchLog(spark, where.table("partials"), HOURLY_PARTIAL, merge_hourly_partials)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.compact_and_write(_hourly_partials(metric_detail(batch)), batch_id, compact_every)

    writer = source.writeStream.foreachBatch(batch_writer(handle))

    def result() -> DataFrame:
        return merge_hourly(log.read())

    return StreamJob(writer, where.checkpoint, result)


def metric_hourly_stream(
    spark: SparkSession, source: DataFrame, where: StreamLocations, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Run ``metric_hourly_job`` over everything available, stop, and return its result."""
    return metric_hourly_job(spark, source, where, compact_every=compact_every).run_until_caught_up()


def stream_metric_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly host metric summaries kept up to date from arriving samples, late ones included."""
    where = StreamLocations(spark, source_dir, "metric_hourly")
    return metric_hourly_stream(spark, _stream(spark, source_dir, "metric_export"), where)


# ---- daily request counts per URL ----------------------------------------------------------


def _request_partials(detail: DataFrame) -> DataFrame:
    return detail.groupBy("log_date", "url").agg(
        F.count(F.lit(1)).alias("req_cnt"),
        F.sum("bytes_clean").cast("bigint").alias("total_bytes"),
        count_if(F.col("status") >= 500).alias("err5xx_cnt"),
        count_if(F.col("status") == 404).alias("err404_cnt"),
    )


def merge_request_daily(partials: DataFrame) -> DataFrame:
    """Request partials of any number of batches folded into one row per day and URL (same schema)."""
    return partials.groupBy("log_date", "url").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("req_cnt", "total_bytes", "err5xx_cnt", "err404_cnt")]
    )


def api_daily_job(
    spark: SparkSession, source: DataFrame, where: StreamLocations, compact_every: int = COMPACT_EVERY
) -> StreamJob:
    """Daily request counts per URL from arriving rows: each batch logs partial counts per day and URL."""
    log = BatchLog(spark, where.table("partials"), merge=merge_request_daily)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.compact_and_write(_request_partials(request_detail(batch)), batch_id, compact_every)

    writer = source.writeStream.foreachBatch(batch_writer(handle))

    def result() -> DataFrame:
        partials = log.read()
        if partials is None:
            return request_detail(spark.createDataFrame([], source.schema)).transform(_request_partials)
        return merge_request_daily(partials)

    return StreamJob(writer, where.checkpoint, result)


def api_daily_stream(
    spark: SparkSession, source: DataFrame, where: StreamLocations, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Run ``api_daily_job`` over everything available, stop, and return its result."""
    return api_daily_job(spark, source, where, compact_every=compact_every).run_until_caught_up()


def stream_api_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily request, byte and error counts per URL kept up to date from arriving access-log rows."""
    where = StreamLocations(spark, source_dir, "api_daily")
    return api_daily_stream(spark, _stream(spark, source_dir, "access_log"), where)


# ---- daily alert counts (stream joined to the inventory) -----------------------------------


def _alert_partials(detail: DataFrame) -> DataFrame:
    return detail.groupBy("alert_date", "datacenter", "biz_line", "severity", "host_id").agg(
        F.count(F.lit(1)).alias("alert_cnt"),
        F.sum("duration_min").cast("bigint").alias("duration_sum"),
        F.count("duration_min").cast("bigint").alias("duration_cnt"),
    )


def merge_alert_partials(partials: DataFrame) -> DataFrame:
    """Partials of many batches folded into one partial per day, datacenter, business line, severity and host."""
    return partials.groupBy("alert_date", "datacenter", "biz_line", "severity", "host_id").agg(
        F.sum("alert_cnt").cast("bigint").alias("alert_cnt"),
        F.sum("duration_sum").cast("bigint").alias("duration_sum"),
        F.sum("duration_cnt").cast("bigint").alias("duration_cnt"),
    )


def merge_alert_daily(partials: DataFrame) -> DataFrame:
    """Alert partials combined into the daily alert summary (counts, durations, distinct hosts)."""
    merged = partials.groupBy("alert_date", "datacenter", "biz_line", "severity").agg(
        F.sum("alert_cnt").cast("bigint").alias("alert_cnt"),
        F.sum("duration_sum").cast("bigint").alias("total_duration_min"),
        F.sum("duration_cnt").alias("_dur_cnt"),
        F.count_distinct("host_id").cast("bigint").alias("affected_host_cnt"),
    )
    return merged.select(
        "alert_date",
        "datacenter",
        "biz_line",
        "severity",
        "alert_cnt",
        "total_duration_min",
        F.try_divide(F.col("total_duration_min").cast("double"), F.col("_dur_cnt").cast("double")).alias(
            "avg_duration_min"
        ),
        "affected_host_cnt",
    )


def alert_daily_job(
    spark: SparkSession,
    source: DataFrame,
    hosts: DataFrame,
    where: StreamLocations,
    compact_every: int = COMPACT_EVERY,
) -> StreamJob:
    """Daily alert counts from arriving tickets joined to the inventory: each batch logs partials."""
    log = BatchLog(spark, where.table("partials"), merge=merge_alert_partials)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.compact_and_write(_alert_partials(alert_detail(batch, hosts)), batch_id, compact_every)

    writer = source.writeStream.foreachBatch(batch_writer(handle))

    def result() -> DataFrame:
        partials = log.read()
        if partials is None:
            partials = _alert_partials(alert_detail(spark.createDataFrame([], source.schema), hosts))
        return merge_alert_daily(partials)

    return StreamJob(writer, where.checkpoint, result)


def alert_daily_stream(
    spark: SparkSession,
    source: DataFrame,
    hosts: DataFrame,
    where: StreamLocations,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run ``alert_daily_job`` over everything available, stop, and return its result."""
    return alert_daily_job(spark, source, hosts, where, compact_every=compact_every).run_until_caught_up()


def stream_alert_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily alert counts per datacenter, business line and severity from arriving tickets."""
    where = StreamLocations(spark, source_dir, "alert_daily_counts")
    hosts = read_feed(spark, source_dir, "host_meta")
    return alert_daily_stream(spark, _stream(spark, source_dir, "alert_ticket"), hosts, where)


# ---- hot CPU hours: alerts as hours qualify, final view from partials ------------------------


def _cpu_partials(samples: DataFrame, metric: str) -> DataFrame:
    detail = metric_detail(samples.where(F.col("itemid") == metric))
    return detail.groupBy("host_id", "ts_hour").agg(
        F.count(F.lit(1)).alias("sample_cnt"), F.sum("metric_value").cast("decimal(16,2)").alias("value_sum")
    )


def merge_cpu_partials(partials: DataFrame) -> DataFrame:
    """CPU partials of many batches folded into one partial per host and hour (same schema)."""
    return partials.groupBy("host_id", "ts_hour").agg(
        F.sum("sample_cnt").cast("bigint").alias("sample_cnt"),
        F.sum("value_sum").cast("decimal(16,2)").alias("value_sum"),
    )


def merge_cpu_hours(partials: DataFrame, threshold: float) -> DataFrame:
    """Hours whose exact mean CPU over all partials reaches ``threshold``."""
    merged = partials.groupBy("host_id", "ts_hour").agg(
        F.sum("sample_cnt").cast("bigint").alias("sample_cnt"), F.sum("value_sum").alias("_sum")
    )
    avg = F.try_divide(F.col("_sum"), F.col("sample_cnt").cast("decimal(20,0)"))
    return merged.where(avg >= F.lit(threshold)).select(
        "host_id", "ts_hour", "sample_cnt", avg.cast("double").alias("avg_cpu")
    )


def cpu_hot_hours_job(
    spark: SparkSession,
    source: DataFrame,
    where: StreamLocations,
    metric: str = "cpu_pct",
    threshold: float = 90.0,
    compact_every: int = COMPACT_EVERY,
) -> StreamJob:
    """Hours whose mean CPU reaches ``threshold``; each batch also logs an alert for every hour it made qualify.

    The alert log (``hot_hour_alerts``) holds one row per hour and batch in
    which that hour newly reached the threshold; the job's result is the
    current set of qualifying hours.
    """
    log = BatchLog(spark, where.table("partials"), merge=merge_cpu_partials)
    alerts = BatchLog(spark, where.table("alerts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = _cpu_partials(batch, metric)
        log.compact_and_write(partial, batch_id, compact_every)
        keys = ["host_id", "ts_hour"]
        rows = partial.withColumn("is_new", F.lit(True))
        before = log.read(before=batch_id)
        if before is not None:
            touched = before.join(partial.select(*keys), keys, "left_semi")
            rows = rows.unionByName(touched.withColumn("is_new", F.lit(False)))
        # Alert only on hours that qualify now and did not before this batch.
        old = ~F.col("is_new")
        now = (
            rows.groupBy(*keys)
            .agg(
                F.sum("sample_cnt").cast("bigint").alias("sample_cnt"),
                F.sum("value_sum").alias("_sum"),
                F.sum(F.when(old, F.col("sample_cnt"))).alias("_old_cnt"),
                F.sum(F.when(old, F.col("value_sum"))).alias("_old_sum"),
            )
            .where(F.col("_sum") >= F.lit(threshold) * F.col("sample_cnt"))
            .where(F.col("_old_cnt").isNull() | (F.col("_old_sum") < F.lit(threshold) * F.col("_old_cnt")))
            .select(*keys, "sample_cnt", F.try_divide(F.col("_sum"), F.col("sample_cnt").cast("decimal(20,0)")).cast("double").alias("avg_cpu"))
        )
        alerts.write(now, batch_id)

    writer = source.writeStream.foreachBatch(batch_writer(handle))

    def result() -> DataFrame:
        partials = log.read()
        if partials is None:
            partials = _cpu_partials(spark.createDataFrame([], source.schema), metric)
        return merge_cpu_hours(partials, threshold)

    return StreamJob(writer, where.checkpoint, result)


def cpu_hot_hours_stream(
    spark: SparkSession,
    source: DataFrame,
    where: StreamLocations,
    metric: str = "cpu_pct",
    threshold: float = 90.0,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Run ``cpu_hot_hours_job`` over everything available, stop, and return its result."""
    job = cpu_hot_hours_job(spark, source, where, metric=metric, threshold=threshold, compact_every=compact_every)
    return job.run_until_caught_up()


def hot_hour_alerts(spark: SparkSession, where: StreamLocations) -> DataFrame | None:
    """Alerts logged by the hot-hours job: hour, host, samples and mean, with the batch that raised them."""
    try:
        return spark.read.parquet(where.table("alerts"))
    except AnalysisException:
        return None


def stream_cpu_hot_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local hours in which a host's mean CPU reached 90 or more, from arriving samples."""
    where = StreamLocations(spark, source_dir, "cpu_hot_hours")
    return cpu_hot_hours_stream(spark, _stream(spark, source_dir, "metric_export"), where)


# ---- shipped lines landed exactly once ------------------------------------------------------


def land_lines_job(spark: SparkSession, source: DataFrame, where: StreamLocations) -> StreamJob:
    """Land each named line once, whenever it is redelivered; lines that do not parse are kept aside with their text.

    Redeliveries are dropped by Structured Streaming's state store keyed by
    the line's name, which is checkpointed with the query, so a redelivery
    after a restart is recognised too. The file sink only ever adds files, in
    folders for parsed and other lines, and names those of finished batches.
    """
    lines = shipped.to_store(shipped.parse_lines(shipped.with_identity(source).dropDuplicates(shipped.IDENTITY)))
    path = where.table("lines")
    writer = lines.writeStream.outputMode("append").format("parquet").partitionBy("parsed").option("path", path)

    def result() -> DataFrame:
        return shipped.requests_of(landed_lines(spark, lines.schema, path))

    return StreamJob(writer, where.checkpoint, result)


def landed_lines(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """The lines that a landing stream has stored so far."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing has arrived yet
        return spark.createDataFrame([], schema)


def land_lines_stream(spark: SparkSession, source: DataFrame, where: StreamLocations) -> DataFrame:
    """Run ``land_lines_job`` over everything available, stop, and return its result."""
    return land_lines_job(spark, source, where).run_until_caught_up()


def stream_land_shipped_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collector-shipped log lines landed as request rows exactly once, unparsed ones quarantined."""
    where = StreamLocations(spark, source_dir, "land_shipped_lines")
    return land_lines_stream(spark, _stream(spark, source_dir, "shipped_logs"), where)


# ---- ticket current state: one version of the state table per batch ----------------------


def ticket_state_job(spark: SparkSession, source: DataFrame, where: StreamLocations) -> StreamJob:
    """Upsert each batch of ticket versions into a versioned current-state table (version = batch id)."""
    table = VersionedTable(spark, where.table("current_state"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*TICKET_COLUMNS), current_state, version=batch_id)

    writer = source.writeStream.foreachBatch(batch_writer(handle))

    def result() -> DataFrame:
        state = table.read()
        if state is None:
            return current_state(spark.createDataFrame([], source.schema))
        return state.select(*TICKET_COLUMNS)

    return StreamJob(writer, where.checkpoint, result)


def ticket_state_stream(spark: SparkSession, source: DataFrame, where: StreamLocations) -> DataFrame:
    """Run ``ticket_state_job`` over everything available, stop, and return its result."""
    return ticket_state_job(spark, source, where).run_until_caught_up()


def stream_ticket_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """A current-state ticket table kept up to date from arriving ticket versions."""
    where = StreamLocations(spark, source_dir, "ticket_current_state")
    return ticket_state_stream(spark, _stream(spark, source_dir, "alert_ticket"), where)


# ---- silent hosts: periods of life per host ------------------------------------------------


def stream_silent_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts that sent no sample for more than a day, from arriving samples, while the silence lasts and after it."""
    where = StreamLocations(spark, source_dir, "silent_hosts")
    return silent_hosts_job(spark, _stream(spark, source_dir, "metric_export"), where).run_until_caught_up()
