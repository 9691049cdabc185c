"""What the layer tables, their reports and the analyses on top must hold, worked out row by row in plain Python.

``RESULTS`` maps each job to its columns and to a function of ``Feeds``. Means are exact fractions, so
thresholds and ties are decided without rounding.
"""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

LOCAL = dt.timedelta(hours=8)
DAY = dt.timedelta(days=1)
STANDARD = {"cpu_pct", "mem_pct", "disk_pct", "net_in_kbps"}


def rounded(x, places: int) -> float | None:
    return None if x is None else float(Decimal(f"{float(x):.10f}").quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def mean(values: list) -> Fraction | None:
    return Fraction(sum(map(Fraction, values)), len(values)) if values else None


def month(day: dt.date | None) -> dt.date | None:
    return day and day.replace(day=1)


def grouped(rows, key, value=lambda r: r) -> dict[tuple, list]:
    found = defaultdict(list)
    for r in rows:
        found[key(r)].append(value(r))
    return found


def whole_bytes(text: str | None) -> int:
    try:
        return int(Decimal((text or "").strip()).quantize(Decimal(1), ROUND_HALF_UP))
    except InvalidOperation:
        return 0


class Feeds:
    """The raw feeds of a folder and the layers computed from them."""

    def __init__(self, folder: str):
        self.folder = folder

    def raw(self, feed: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{feed}.parquet").to_pylist()

    @cached_property
    def samples(self) -> list[tuple]:
        """(host, metric, local time, local hour, value)"""
        found = []
        for r in self.raw("metric_export"):
            if r["value"] is not None:
                at = r["clock_utc"] + LOCAL
                value = Decimal(repr(r["value"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
                found.append((r["hostid"], r["itemid"], at, at.replace(minute=0, second=0, microsecond=0), value))
        return found

    @cached_property
    def days(self) -> dict[tuple, list[Decimal]]:
        """Values by (local day, host, metric)"""
        return grouped(self.samples, lambda s: (s[3].date(), s[0], s[1]), lambda s: s[4])

    def means(self, metric: str) -> dict[tuple, Fraction]:
        return {(day, host): mean(v) for (day, host, m), v in self.days.items() if m == metric}

    @cached_property
    def alerts(self) -> list[dict]:
        """Ticket versions, once for each inventory row of their host."""
        places = grouped(self.raw("host_meta"), lambda h: h["host_id"], lambda h: (h["datacenter"], h["biz_line"]))
        found = []
        for t in self.raw("alert_ticket"):
            if t["ticket_id"] is not None:
                at = t["created_at_utc"] + LOCAL
                for datacenter, line in places.get(t["host_id"], [(None, None)]) if t["host_id"] is not None else [(None, None)]:
                    found.append(t | {"at": at, "day": at.date(), "datacenter": datacenter, "biz_line": line})
        return found

    @cached_property
    def alert_groups(self) -> dict[tuple, list[dict]]:
        return grouped(self.alerts, lambda t: (t["day"], t["datacenter"], t["biz_line"], t["severity"]))

    @cached_property
    def requests(self) -> list[dict]:
        found = []
        for r in self.raw("access_log"):
            if r["timestamp_utc"] is not None:
                at = dt.datetime.fromisoformat(r["timestamp_utc"].replace("Z", "+00:00")).astimezone(dt.UTC).replace(tzinfo=None)
                found.append(r | {"utc": at, "local": at + LOCAL, "day": (at + LOCAL).date(), "size": whole_bytes(r["bytes"])})
        return found

    @cached_property
    def urls(self) -> dict[tuple, tuple[int, int, int, int]]:
        """Requests, bytes, server errors and missing pages by (local day, url)"""
        groups = grouped(self.requests, lambda r: (r["day"], r["url"]))
        return {
            k: (len(v), sum(r["size"] for r in v), sum((r["status"] or 0) >= 500 for r in v), sum(r["status"] == 404 for r in v))
            for k, v in groups.items()
        }


def detail(f: Feeds) -> list[tuple]:
    return [(*s, "pct") for s in f.samples]


def metric_daily(f: Feeds) -> list[tuple]:
    return [
        (*k, float(mean(v)), max(v), min(v), rounded(np.percentile(list(map(float, v)), 95), 4), len(v)) for k, v in f.days.items()
    ]


def availability(f: Feeds) -> list[tuple]:
    return [(*k, 100.0 if m < 80 else 0.0) for k, m in f.means("cpu_pct").items()]


def monthly_cpu(f: Feeds) -> dict[tuple, tuple[Fraction, float]]:
    peaks = {(day, host): max(v) for (day, host, m), v in f.days.items() if m == "cpu_pct"}
    groups = grouped(f.means("cpu_pct").items(), lambda x: (month(x[0][0]), x[0][1]))
    return {k: (mean([m for _, m in v]), float(max(peaks[day] for day, _ in v))) for k, v in groups.items()}


def top_hosts(f: Feeds) -> list[tuple]:
    found = []
    for start, hosts in grouped(monthly_cpu(f).items(), lambda x: x[0][0]).items():
        best = sorted(hosts, key=lambda x: (-round(x[1][0], 9), x[0][1]))[:10]
        found += [(start, host, rounded(m, 2), peak) for (_, host), (m, peak) in best]
    return found


def january(f: Feeds) -> list[tuple]:
    return sorted((r[1:] for r in top_hosts(f) if r[0] == dt.date(2026, 1, 1)), key=lambda r: (-r[1], r[0]))


def trend(f: Feeds) -> list[tuple]:
    return sorted((day, a) for day, host, a in availability(f) if host == "H0000007")


def head(f: Feeds) -> list[tuple]:
    return [(*r, len(trend(f))) for r in trend(f)[:15]]


def sample_availability(f: Feeds) -> list[tuple]:
    found = []
    for (day, host, metric), v in f.days.items():
        if metric == "cpu_pct":
            fine = sum(x < 80 for x in v)
            found.append((day, host, len(v), fine, rounded(Fraction(100 * fine, len(v)), 2)))
    return found


def hourly(f: Feeds) -> list[tuple]:
    groups = grouped(f.samples, lambda s: (s[3], s[0], s[1]), lambda s: s[4])
    return [(*k, len(v), float(mean(v)), max(v), min(v)) for k, v in groups.items()]


def missing_hours(f: Feeds) -> list[tuple]:
    hours = grouped((s for s in f.samples if s[1] in STANDARD), lambda s: s[:2], lambda s: s[3])
    found = []
    for (host, metric), seen in hours.items():
        present = Counter(h.date() for h in set(seen))
        day = min(present)
        while day <= max(present):
            if present[day] < 24:
                found.append((day, host, metric, present[day], 24 - present[day]))
            day += DAY
    return found


def monthly_p95(f: Feeds) -> list[tuple]:
    groups = grouped(f.samples, lambda s: (month(s[3].date()), s[0], s[1]), lambda s: float(s[4]))
    return [(*k, len(v), float(np.percentile(v, 95))) for k, v in groups.items()]


def outliers(f: Feeds) -> list[tuple]:
    spread = {k: (mean(v), statistics.pstdev(v)) for k, v in f.days.items()}
    found = []
    for host, metric, at, hour, value in f.samples:
        middle, deviation = spread[hour.date(), host, metric]
        if deviation > 0 and abs(Fraction(value) - middle) > 3 * Fraction(deviation):
            found.append((host, metric, at, value, float(middle), float(deviation), float((Fraction(value) - middle) / Fraction(deviation))))
    return found


def day_over_day(f: Feeds) -> list[tuple]:
    means = {k: mean(v) for k, v in f.days.items()}
    found = []
    for (day, host, metric), now in means.items():
        before = means.get((day - DAY, host, metric))
        change = rounded(100 * (now - before) / before, 2) if before else None
        found.append((day, host, metric, float(now), None if before is None else float(before), change))
    return found


def rolling(f: Feeds) -> list[tuple]:
    means = f.means("cpu_pct")
    found = []
    for day, host in means:
        held = [means[d, host] for k in range(7) if (d := day - k * DAY, host) in means]
        found.append((host, day, len(held), float(mean(held))))
    return found


def streaks(f: Feeds) -> list[tuple]:
    busy = {k for k, m in f.means("cpu_pct").items() if m >= 80}
    found = []
    for day, host in busy:
        if (day - DAY, host) not in busy and (day + DAY, host) in busy:
            end = day
            while (end + DAY, host) in busy:
                end += DAY
            found.append((host, day, end, (end - day).days + 1))
    return found


def disk_forecast(f: Feeds) -> list[tuple]:
    found = []
    for host, points in grouped(f.means("disk_pct").items(), lambda x: x[0][1], lambda x: (x[0][0], x[1])).items():
        if len(points) < 7:
            continue
        x, y = [(d - dt.date(2026, 1, 1)).days for d, _ in points], [v for _, v in points]
        x_mean, y_mean = mean(x), mean(y)
        slope = sum((a - x_mean) * (b - y_mean) for a, b in zip(x, y, strict=True)) / sum((a - x_mean) ** 2 for a in x)
        start = y_mean - slope * x_mean
        left = max(Fraction(0), (95 - start - slope * max(x)) / slope) if slope > 0 else None
        until = None if left is None else max(d for d, _ in points) + DAY * -int(-left // 1)
        found.append((host, len(points), float(slope), float(start), None if left is None else float(left), until))
    return found


def alert_detail(f: Feeds) -> list[tuple]:
    names = "ticket_id at day host_id datacenter biz_line alert_type severity status duration_min".split()
    return [tuple(t[n] for n in names) for t in f.alerts]


def alert_daily(f: Feeds) -> list[tuple]:
    found = []
    for k, v in f.alert_groups.items():
        minutes = [t["duration_min"] for t in v if t["duration_min"] is not None]
        hosts = {t["host_id"] for t in v} - {None}
        found.append((*k, len(v), sum(minutes) if minutes else None, float(mean(minutes)) if minutes else None, len(hosts)))
    return found


def alert_monthly(f: Feeds) -> list[tuple]:
    found = []
    for k, days in grouped(f.alert_groups.items(), lambda x: (month(x[0][0]), x[0][1])).items():
        count = Counter()
        for (_, _, _, severity), v in days:
            count[severity] += len(v)
        recoveries = [mean([t["duration_min"] for t in v if t["duration_min"] is not None]) for _, v in days]
        found.append((*k, count.total(), count["P0"], count["P1"], rounded(mean([r for r in recoveries if r is not None]), 1)))
    return found


def request_detail(f: Feeds) -> list[tuple]:
    return [tuple(r[n] for n in "remote_addr utc local method url status size day".split()) for r in f.requests]


def request_daily(f: Feeds) -> list[tuple]:
    return [(*k, *v) for k, v in f.urls.items()]


def api_days(f: Feeds) -> list[tuple]:
    return [
        (day, url, n, bad, rounded(Fraction(100 * (n - bad), n), 2)) for (day, url), (n, _, bad, _) in f.urls.items() if (url or "").startswith("/api/")
    ]


def busiest_apis(f: Feeds) -> list[tuple]:
    return [r[1:] for r in sorted(api_days(f), key=lambda r: (-r[2], r[0], r[1]))[:10]]


def error_spikes(f: Feeds) -> list[tuple]:
    days = {(day, url): (n, bad) for day, url, n, bad, _ in api_days(f)}
    found = []
    for (day, url), (n, bad) in days.items():
        before = [days[d, url] for k in range(1, 8) if (d := day - k * DAY, url) in days]
        if before and n >= 20:
            usual = Fraction(sum(b for _, b in before), sum(m for m, _ in before))
            if Fraction(bad, n) >= max(Fraction(1, 20), 3 * usual):
                found.append((day, url, n, bad, bad / n, float(usual)))
    return found


def api_monthly(f: Feeds) -> list[tuple]:
    found = []
    for k, v in grouped(api_days(f), lambda r: (month(r[0]), r[1])).items():
        n, bad = sum(r[2] for r in v), sum(r[3] for r in v)
        found.append((*k, n, bad, rounded(Fraction(100 * (n - bad), n), 2)))
    return found


def traffic_profile(f: Feeds) -> list[tuple]:
    days = len({r["day"] for r in f.requests})
    hours = grouped(f.requests, lambda r: r["local"].hour, lambda r: (r["status"] or 0) >= 500)
    return [(hour, len(v), len(v) / days, sum(v) / len(v)) for hour, v in hours.items()]


def top_clients(f: Feeds) -> list[tuple]:
    found = []
    for day, requests in grouped(f.requests, lambda r: r["day"]).items():
        clients = grouped(requests, lambda r: r["remote_addr"], lambda r: r["size"])
        best = sorted(clients.items(), key=lambda c: (-len(c[1]), c[0]))[:10]
        found += [(day, client, k + 1, len(sizes), sum(sizes)) for k, (client, sizes) in enumerate(best)]
    return found


def scorecard(f: Feeds) -> list[tuple]:
    cpu = monthly_cpu(f)
    days = grouped(f.means("cpu_pct").items(), lambda x: (month(x[0][0]), x[0][1]), lambda x: x[1])
    alerts = grouped((t for t in f.alerts if t["host_id"] is not None), lambda t: (month(t["day"]), t["host_id"]), lambda t: t["severity"])
    found = []
    for k in {*cpu, *alerts}:
        level, peak = cpu.get(k, (None, None))
        own = days.get(k, [])
        found.append((*k, rounded(level, 2), peak, len(own), sum(m < 80 for m in own), len(alerts.get(k, [])), alerts.get(k, []).count("P0")))
    return found


DETAIL = "host_id metric_name ts_beijing ts_hour metric_value metric_unit"
TOP = "stat_month host_id avg_cpu_pct peak_cpu_pct"
RESULTS = {
    "dwd_host_metric_dtl": (DETAIL, detail),
    "export_parquet_files": (DETAIL, detail),
    "metric_detail_by_date": (f"{DETAIL} stat_date", lambda f: [(*r, r[3].date()) for r in detail(f)]),
    "stream_metric_detail": (DETAIL, detail),
    "dws_host_metric_daily": ("stat_date host_id metric_name avg_value max_value min_value p95_value sample_cnt", metric_daily),
    "ads_host_availability": ("stat_date host_id availability_pct", availability),
    "ads_top_cpu_host_monthly": (TOP, top_hosts),
    "top_cpu_hosts_from_raw": (TOP, top_hosts),
    "report_top_cpu": ("host_id avg_cpu_pct peak_cpu_pct", january),
    "report_host_trend": ("stat_date availability_pct", trend),
    "report_head_with_total": ("stat_date availability_pct total_rows", head),
    "host_sample_availability": ("stat_date host_id sample_cnt ok_cnt availability_pct", sample_availability),
    "metric_hourly_rollup": ("ts_hour host_id metric_name sample_cnt avg_value max_value min_value", hourly),
    "stream_metric_hourly": ("ts_hour host_id metric_name sample_cnt avg_value max_value min_value", hourly),
    "metric_missing_hours": ("stat_date host_id metric_name present_hours missing_hours", missing_hours),
    "metric_monthly_p95": ("stat_month host_id metric_name sample_cnt p95_value", monthly_p95),
    "metric_outlier_samples": ("host_id metric_name ts_beijing metric_value day_mean day_std z_score", outliers),
    "metric_day_over_day": ("stat_date host_id metric_name avg_value prev_avg_value change_pct", day_over_day),
    "rolling_7d_cpu": ("host_id stat_date days_in_window rolling_avg", rolling),
    "cpu_busy_streaks": ("host_id start_date end_date days", streaks),
    "disk_fill_forecast": ("host_id day_cnt slope intercept days_to_95 forecast_date", disk_forecast),
    "dwd_alert_dtl": ("ticket_id created_at alert_date host_id datacenter biz_line alert_type severity status duration_min", alert_detail),
    "dws_alert_daily": ("alert_date datacenter biz_line severity alert_cnt total_duration_min avg_duration_min affected_host_cnt", alert_daily),
    "stream_alert_daily_counts": ("alert_date datacenter biz_line severity alert_cnt total_duration_min avg_duration_min affected_host_cnt", alert_daily),
    "ads_alert_monthly_summary": ("stat_month datacenter total_alerts p0_alerts p1_alerts avg_recovery_min", alert_monthly),
    "dwd_nginx_log_dtl": ("remote_addr ts_utc ts_beijing method url status bytes_clean log_date", request_detail),
    "dws_nginx_daily": ("log_date url req_cnt total_bytes err5xx_cnt err404_cnt", request_daily),
    "stream_api_daily": ("log_date url req_cnt total_bytes err5xx_cnt err404_cnt", request_daily),
    "ads_api_availability": ("log_date url req_cnt err5xx_cnt availability_pct", api_days),
    "report_api_availability": ("url req_cnt err5xx_cnt availability_pct", busiest_apis),
    "api_error_spikes": ("log_date url req_cnt err5xx_cnt error_rate baseline_rate", error_spikes),
    "api_monthly_availability": ("stat_month url req_cnt err5xx_cnt availability_pct", api_monthly),
    "hourly_traffic_profile": ("hour_of_day req_cnt avg_req_per_day err5xx_share", traffic_profile),
    "top_clients_daily": ("log_date remote_addr client_rank req_cnt total_bytes", top_clients),
    "host_monthly_scorecard": ("stat_month host_id avg_cpu_pct peak_cpu_pct cpu_days available_days alert_cnt p0_alert_cnt", scorecard),
}
