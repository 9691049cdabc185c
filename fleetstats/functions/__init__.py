"""Column expressions shared by the operators: time, numbers and text."""

from fleetstats.functions.numeric import (
    count_if,
    exact_mean,
    exact_mean_of_double,
    lenient_bigint,
    ratio_pct,
    round_half_up,
    safe_ratio,
)
from fleetstats.functions.text import mask_host_id, null_outside
from fleetstats.functions.time import (
    LOCAL_OFFSET_HOURS,
    LOCAL_ZONE,
    clf_time_to_utc,
    day_of,
    epoch_to_utc,
    hour_bucket,
    iso_to_utc,
    local_time,
    month_of,
    seconds_between,
    shift_hours,
    utc_iso_text,
    zone_wall_clock,
)

__all__ = [
    "LOCAL_OFFSET_HOURS",
    "LOCAL_ZONE",
    "clf_time_to_utc",
    "count_if",
    "day_of",
    "epoch_to_utc",
    "exact_mean",
    "exact_mean_of_double",
    "hour_bucket",
    "iso_to_utc",
    "lenient_bigint",
    "local_time",
    "mask_host_id",
    "month_of",
    "null_outside",
    "ratio_pct",
    "round_half_up",
    "safe_ratio",
    "seconds_between",
    "shift_hours",
    "utc_iso_text",
    "zone_wall_clock",
]
