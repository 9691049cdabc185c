"""Alarms for hosts that stop reporting, kept right when late samples arrive.

Samples no more than the allowed gap apart form a period of life. The state is
the list of these periods for each host, so it grows with the silences, not with
the samples. New samples join, extend or add periods wherever they fall, and the
silences are what lies between two periods, or between a host's last period and
the newest sample of any host. That last case raises an alarm while the host is
still silent.

Each batch also logs what it changed: alarms raised, changed (a silence has new
bounds or has ended) and withdrawn.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstats.functions import hour_bucket
from fleetstats.sinks.versioned import VersionedTable
from fleetstats.streaming.common import BatchLog, StreamJob, StreamLocations, batch_writer

ALLOWED_HOURS = 24
_SILENCE = ["host_id", "last_seen"]


def hourly_marks(samples: DataFrame) -> DataFrame:
    """First and last sign of life per host and hour: host_id, first_seen, last_seen. Any sample counts, with or without a value."""
    return samples.groupBy(F.col("hostid").alias("host_id"), hour_bucket("clock_utc").alias("hour")).agg(
        F.min("clock_utc").alias("first_seen"), F.max("clock_utc").alias("last_seen")
    ).drop("hour")


def joined_periods(periods: DataFrame, allowed_hours: int = ALLOWED_HOURS) -> DataFrame:
    """Periods of the same host joined where they overlap or lie no more than ``allowed_hours`` apart."""
    in_order = Window.partitionBy("host_id").orderBy("first_seen", "last_seen")
    before = F.max("last_seen").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_seen") > F.timestamp_add("HOUR", F.lit(allowed_hours), before), F.lit(True))
    numbered = periods.withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(in_order))
    return (
        numbered.groupBy("host_id", "number")
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
        .drop("number")
    )


def silences(periods: DataFrame, allowed_hours: int = ALLOWED_HOURS) -> DataFrame:
    """One row per silence: host_id, last_seen, back_at (NULL while it lasts) and silent_hours, rounded down."""
    newest = periods.agg(F.max("last_seen").alias("newest"))
    back_at = F.lead("first_seen").over(Window.partitionBy("host_id").orderBy("first_seen"))
    gaps = periods.select("host_id", "last_seen", back_at.alias("back_at")).join(F.broadcast(newest))
    end = F.coalesce("back_at", "newest")
    return gaps.where(
        F.col("host_id").isNotNull() & (end > F.timestamp_add("HOUR", F.lit(allowed_hours), F.col("last_seen")))
    ).select("host_id", "last_seen", "back_at", F.timestamp_diff("HOUR", F.col("last_seen"), end).alias("silent_hours"))


def changed_alarms(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of the alarms between two states: host_id, last_seen, back_at and ``change``."""
    old = before.select(*_SILENCE, F.col("back_at").alias("old_back_at"), F.lit(True).alias("was"))
    new = after.select(*_SILENCE, "back_at", F.lit(True).alias("is"))
    change = (
        F.when(F.col("was").isNull(), "raised")
        .when(F.col("is").isNull(), "withdrawn")
        .when(~F.col("back_at").eqNullSafe(F.col("old_back_at")), "changed")
    )
    joined = old.join(new, _SILENCE, "full").withColumn("change", change)
    return joined.where(F.col("change").isNotNull()).select(*_SILENCE, "back_at", "change")


def silent_hosts_job(
    spark: SparkSession, source: DataFrame, where: StreamLocations, allowed_hours: int = ALLOWED_HOURS
) -> StreamJob:
    """Silences of more than ``allowed_hours`` from arriving samples; ``silence_alarms`` reads what each batch changed."""
    table = VersionedTable(spark, where.table("periods"))
    alarms = BatchLog(spark, where.table("alarms"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        marks = hourly_marks(batch)
        before = table.read(before=batch_id)
        before = marks.limit(0) if before is None else before
        after = table.upsert(marks, lambda rows: joined_periods(rows, allowed_hours), version=batch_id)
        alarms.write(changed_alarms(silences(before, allowed_hours), silences(after, allowed_hours)), batch_id)

    def result() -> DataFrame:
        periods = table.read()
        return silences(hourly_marks(spark.createDataFrame([], source.schema)) if periods is None else periods, allowed_hours)

    return StreamJob(source.writeStream.foreachBatch(batch_writer(handle)), where.checkpoint, result)


def silence_alarms(spark: SparkSession, where: StreamLocations) -> DataFrame | None:
    """The alarms that each batch (``batch_id``) raised, changed or withdrew; None before the first."""
    try:
        return spark.read.parquet(where.table("alarms"))
    except AnalysisException:
        return None
