"""Time expressions that do not depend on the session time zone.

All feeds carry UTC wall-clock times as ``timestamp_ntz``. Arithmetic on
``timestamp_ntz`` is plain calendar arithmetic, so every helper here gives the
same answer whatever ``spark.sql.session.timeZone`` is. Spark's ``date_trunc``
is avoided on purpose: it goes through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local business time is UTC+8 with no daylight saving.
LOCAL_OFFSET_HOURS = 8
# Zone used to render request times as local wall clock.
LOCAL_ZONE = "Asia/Shanghai"

# English month abbreviations used by the combined access-log format.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_hours(ts: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Add a fixed number of hours to a wall-clock timestamp."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))


def hour_bucket(ts: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its hour."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(ts).cast("date")


def month_of(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_col(d).cast("date"), "month")


def local_time(ts_utc: Column | str, hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """UTC wall clock shifted to local business time (fixed offset)."""
    return shift_hours(ts_utc, hours)


def zone_wall_clock(ts_utc: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """UTC wall clock rendered as the wall clock of a named zone (with its history of offsets)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts_utc))


def iso_to_utc(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or ``+hh:mm``/``-hh:mm`` into UTC wall clock.

    The written time minus its offset is the UTC time. Text without an offset
    suffix is taken as UTC. Text that does not parse gives NULL. The offset is
    validated with one short match and then read by position.
    """
    s = _col(text)
    wall = F.substring(s, 1, 19).try_cast("timestamp_ntz")
    suffix = F.substring(s, 20, 7)
    has_offset = suffix.rlike(r"^[+-]\d{2}:?\d{2}$")
    sign = F.when(F.substring(suffix, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(suffix, 2, 2).try_cast("int")
    mins = F.when(F.length(suffix) == 6, F.substring(suffix, 5, 2)).otherwise(F.substring(suffix, 4, 2)).try_cast("int")
    shifted = F.when(has_offset, F.timestamp_add("MINUTE", -sign * (hours * 60 + mins), wall)).otherwise(wall)
    return F.when((suffix == "") | (suffix == "Z") | has_offset, shifted)


# Combined-log-format time: dd/Mon/yyyy:HH:mm:ss +hhmm (fixed width once it matches).
CLF_TIME_PATTERN = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$"


def clf_time_to_utc(text: Column | str) -> Column:
    """Parse a combined-log-format time ``dd/Mon/yyyy:HH:mm:ss +hhmm`` into UTC wall clock.

    One pattern match validates the text; the fields are then read by
    position. Returns NULL when the text is not in that form or names an
    impossible date.
    """
    s = _col(text)

    def field(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.substring(s, 4, 3)).cast("int")
    written = F.try_make_timestamp_ntz(field(8, 4), month, field(1, 2), field(13, 2), field(16, 2), field(19, 2))
    sign = F.when(F.substring(s, 22, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = field(23, 2) * 60 + field(25, 2)
    ok = s.rlike(CLF_TIME_PATTERN) & (month > 0)
    return F.when(ok, F.timestamp_add("MINUTE", -sign * minutes, written))


def utc_iso_text(ts_utc: Column | str) -> Column:
    """Render UTC wall clock as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return F.date_format(_col(ts_utc), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def epoch_to_utc(seconds: Column | str, nanos: Column | str | None = None) -> Column:
    """UTC wall clock of epoch seconds plus nanoseconds, truncated to whole microseconds."""
    micros = _col(seconds) * F.lit(1_000_000)
    if nanos is not None:
        micros = micros + F.floor(_col(nanos) / F.lit(1000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` (both wall clock), with microsecond precision, as a double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1_000_000.0)
