"""Days on which a daily metric moved to a new lasting level.

A series is cut into runs so that the squared deviations from each run's mean,
plus a price per cut, are smallest. The price follows the series' own day-to-day
noise, so a quiet series shows small shifts and a noisy one only large ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 7
# Totals this close, relative to the series' squared deviations, are ties: they differ by rounding only.
TIE = 1e-9


def best_cuts(values: np.ndarray, shortest: int = SHORTEST_RUN, price: float = 3.0) -> list[int]:
    """Positions at which the best runs of ``values`` start, without the first.

    A cut costs ``price`` times the noise (half the mean squared difference of neighbours) times
    ln(n). Ties go to fewer cuts, then to the earlier first differing one. Each end of a run is tried
    for each start, so time grows with the square of the number of days.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if n < 2 * shortest or noise == 0:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    slack, cost_of_cut = TIE * squares[-1], price * noise * math.log(n)
    # For each start: the least total of the rest of the series, its number of cuts, and where the next run starts.
    total, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, "i8"), np.full(n + 1, n)
    total[n] = -cost_of_cut
    cuts[n] = -1
    for start in range(n - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        own = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        costs = own + cost_of_cut + total[ends]
        tied = np.nonzero(costs <= costs.min() + slack)[0]
        best = tied[np.lexsort((ends[tied], cuts[ends[tied]]))[0]]
        total[start], cuts[start], following[start] = costs[best], cuts[ends[best]] + 1, ends[best]
    found, at = [], int(following[0])
    while at < n:
        found.append(at)
        at = int(following[at])
    return found


def level_shifts(daily: DataFrame, shortest: int = SHORTEST_RUN, price: float = 3.0) -> DataFrame:
    """One row per cut of each host's and metric's daily means, with the plain means of the runs before and after it.

    Days without a row are skipped over. A series holds one value per day, so it fits one task.
    """

    names = ["host_id", "metric_name", "shift_date", "level_before", "level_after"]
    types = [pa.string(), pa.string(), pa.date32(), pa.float64(), pa.float64()]

    def shifts(series: pa.Table) -> pa.Table:
        series = series.sort_by("stat_date")
        values, days = series.column("avg_value").to_numpy(), series.column("stat_date").to_pylist()
        cuts = best_cuts(values, shortest, price)
        levels = [float(run.mean()) for run in np.split(values, cuts)]
        host, metric = (series.column(c)[0].as_py() for c in names[:2])
        found = [[host] * len(cuts), [metric] * len(cuts), [days[k] for k in cuts], levels[:-1], levels[1:]]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(found, types, strict=True)], names)

    known = daily.where(F.col("stat_date").isNotNull() & F.col("avg_value").isNotNull())
    series = known.select("host_id", "metric_name", "stat_date", "avg_value").groupBy("host_id", "metric_name")
    return series.applyInArrow(
        shifts, "host_id string, metric_name string, shift_date date, level_before double, level_after double"
    )
