"""The host inventory as it was on a given day, from the archive of its daily exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.functions import LOCAL_OFFSET_HOURS, local_time


def listings_as_of(exports: DataFrame, asked: DataFrame) -> DataFrame:
    """For each (host_id, day) of ``asked``, the host's latest listing up to that day: host_id, day, datacenter, biz_line, listed_on.

    Exports that miss the host are skipped over, and later ones never count. Days are lined up
    with the host's exports and each takes the last listing before it, so the work per host follows the
    number of days, not that of the rows that ask.
    """
    listing = F.struct("datacenter", "biz_line", F.col("export_date").alias("listed_on"))
    # Rows equal in day and host are copies.
    listed = exports.groupBy("host_id", F.col("export_date").alias("day")).agg(F.first(listing).alias("listing"))
    days = asked.select("host_id", "day").distinct()
    lined_up = listed.withColumn("asks", F.lit(False)).unionByName(
        days.select("host_id", "day", F.lit(None).cast(listed.schema["listing"].dataType).alias("listing"), F.lit(True).alias("asks"))
    )
    before = Window.partitionBy("host_id").orderBy("day", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = lined_up.withColumn("listing", F.last("listing", ignorenulls=True).over(before))
    return latest.where("asks").select("host_id", "day", "listing.*")


def alert_detail_as_of(tickets: DataFrame, exports: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Ticket versions with local time and day, and where the host belonged when the alert was raised.

    Rows without a ticket id are dropped, all others kept once each. Tickets without a host, and of hosts that no
    export up to the day of the alert lists, have no datacenter, business line or ``listed_on``.
    """
    created = local_time(F.col("created_at_utc"), offset_hours)
    rows = tickets.where(F.col("ticket_id").isNotNull()).select(
        "ticket_id",
        created.alias("created_at"),
        created.cast("date").alias("alert_date"),
        "host_id",
        "alert_type",
        "severity",
        "status",
        "duration_min",
    )
    asked = rows.where(F.col("host_id").isNotNull() & F.col("alert_date").isNotNull())
    known = listings_as_of(exports, asked.select("host_id", F.col("alert_date").alias("day")))
    joined = rows.join(known.withColumnRenamed("day", "alert_date"), ["host_id", "alert_date"], "left")
    return joined.select(
        "ticket_id", "created_at", "alert_date", "host_id", "datacenter", "biz_line", "listed_on",
        "alert_type", "severity", "status", "duration_min",
    )
