"""Stored percentiles, the inventory of a past day, level shifts and URL templates, each against a plain computation."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetstats import schemas
from fleetstats.operators import inventory, level_shifts, url_templates
from fleetstats.plans import analysis
from fleetstats.sources.feeds import read_feed

D = dt.date


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_percentiles_of_ranges_keep_their_rank_error(spark, request, which):
    source = request.getfixturevalue(which)
    values = defaultdict(list)
    for r in analysis._metric_detail(spark, source).collect():
        for start, end in analysis.PERCENTILE_RANGES:
            if start <= r.ts_hour.date() <= end:
                values[start, end, r.host_id, r.metric_name].append(float(r.metric_value))
    rows = analysis.metric_percentiles_any_range(spark, source).collect()
    assert {tuple(r)[:4] for r in rows} == set(values)
    for r in rows:
        readings = np.sort(values[tuple(r)[:4]])
        n = len(readings)
        assert r.sample_cnt == n and r.p50 <= r.p95 <= r.p99
        for q, found in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low, high = np.searchsorted(readings, found, "left") + 1, np.searchsorted(readings, found, "right")
            assert high >= low and low - 0.01 * n - 1 <= q * n <= high + 0.01 * n + 1


def test_tickets_get_the_listing_of_their_day(spark):
    exports = spark.createDataFrame(
        [
            (D(2026, 1, 5), "H1", "old", "pay"), (D(2026, 1, 5), "H1", "old", "pay"), (D(2026, 1, 9), "H1", "new", None),
            (D(2026, 1, 9), "H2", "late", "pay"), (D(2026, 1, 4), "h1", "other", "pay"),
        ],
        "export_date date, host_id string, datacenter string, biz_line string",
    )

    def ticket(name: str | None, day: int, host: str | None, hour: int = 3) -> tuple:
        at = dt.datetime(2026, 1, day, hour)
        return (name, at, at, host, "cpu_high", "P1", "pending", 5)

    rows = [
        ticket("before", 4, "H1"), ticket("same", 5, "H1"), ticket("same", 5, "H1"), ticket("between", 8, "H1"),
        ticket("local", 8, "H1", 16), ticket("unlisted", 8, "H2"), ticket("none", 8, None), ticket(None, 8, "H1"),
    ]
    tickets = spark.createDataFrame(rows, schemas.FEED_SCHEMAS["alert_ticket"])
    found = Counter((r.ticket_id, r.datacenter, r.biz_line, r.listed_on) for r in inventory.alert_detail_as_of(tickets, exports).collect())
    old = ("old", "pay", D(2026, 1, 5))
    assert found == Counter(
        {
            ("before", None, None, None): 1, ("same", *old): 2, ("between", *old): 1,
            ("local", "new", None, D(2026, 1, 9)): 1, ("unlisted", None, None, None): 1, ("none", None, None, None): 1,
        }
    )


def test_every_ticket_of_the_feed_matches_a_search_of_the_exports(spark, sf_odd):
    listings = defaultdict(dict)
    exports = spark.read.parquet(f"{sf_odd}/inventory_exports.parquet")
    for r in exports.collect():
        listings[r.host_id][r.export_date] = (r.datacenter, r.biz_line)
    wanted = Counter()
    for r in read_feed(spark, sf_odd, "alert_ticket").where("ticket_id IS NOT NULL").collect():
        day = (r.created_at_utc + dt.timedelta(hours=8)).date()
        listed = max((d for d in listings.get(r.host_id, {}) if d <= day), default=None)
        wanted[r.ticket_id, r.status, *(listings[r.host_id][listed] if listed else (None, None)), listed] += 1
    found = analysis.alert_detail_as_of(spark, sf_odd).collect()
    assert Counter((r.ticket_id, r.status, r.datacenter, r.biz_line, r.listed_on) for r in found) == wanted


def best_of_all(values: np.ndarray, shortest: int) -> list[int]:
    """The best cuts by trying every set of them."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
    if n < 2 * shortest or noise == 0:
        return []
    found = []
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), count):
            runs = np.split(values, cuts)
            if min(map(len, runs)) >= shortest:
                total = sum(((run - run.mean()) ** 2).sum() for run in runs) + 3 * noise * math.log(n) * count
                found.append((round(total, 7), count, cuts))
    return list(min(found)[2])


def test_cuts_equal_an_exhaustive_search():
    draw = np.random.default_rng(1)
    cut = 0
    for _ in range(150):
        n, shortest = int(draw.integers(1, 19)), int(draw.integers(2, 5))
        values = draw.integers(0, 4, n) + (np.arange(n) > n // 2) * draw.integers(0, 5) * 1.0
        wanted = best_of_all(values, shortest)
        cut += bool(wanted)
        assert level_shifts.best_cuts(values, shortest) == wanted == level_shifts.best_cuts(values * 3 + 100, shortest)
    assert cut > 20


def test_planted_shifts_are_found(spark):
    days = [D(2026, 1, 1) + dt.timedelta(days=k) for k in range(40) if k != 11]
    rows = [("H1", "cpu_pct", d, 50.0 + k % 2 + (20 if k >= 20 else 0)) for k, d in enumerate(days)]
    rows += [("H2", "cpu_pct", d, 5.0) for d in days] + [("H3", "cpu_pct", d, float(k)) for k, d in enumerate(days[:13])]
    daily = spark.createDataFrame(rows, "host_id string, metric_name string, stat_date date, avg_value double")
    assert list(map(tuple, level_shifts.level_shifts(daily).collect())) == [("H1", "cpu_pct", days[20], 50.5, pytest.approx(70.4737, abs=1e-4))]
    assert level_shifts.level_shifts(daily.limit(0)).count() == 0


def plain_templates(urls: list[str | None], most: int, percent: int) -> dict[str, int]:
    """Requests per template, decided request by request."""
    paths = [url.split("?")[0].split("/") for url in urls if url is not None]
    found: list[tuple] = [()] * len(paths)
    for k in range(max(map(len, paths), default=0)):
        texts = defaultdict(Counter)
        for template, path in zip(found, paths, strict=True):
            if len(path) > k:
                texts[template][path[k]] += 1
        for n, path in enumerate(paths):
            if len(path) > k:
                seen = texts[found[n]]
                stays = len(seen) <= most or 100 * seen[path[k]] >= percent * sum(seen.values())
                found[n] = (*found[n], path[k] if stays else "*")
    return Counter(map("/".join, found))


def test_templates_replace_parts_that_vary(spark):
    draw = random.Random(3)
    urls: list[str | None] = [None, "", "/", "//", "plain", "/a?x=/b", "/a/"]
    for _ in range(600):
        n = draw.randrange(1000)
        urls.append(draw.choice([f"/user/{n}/profile", f"/user/{n}/orders/{n % 7}", f"/user/{n}", f"/file/{n % 3}", f"/{'x/' * (n % 9)}{n % 50}"]))
    urls += ["/user/me/profile"] * 60
    frame = spark.createDataFrame([(u, 500 if k % 2 else None) for k, u in enumerate(urls)], "url string, status bigint")
    rows = url_templates.url_templates(frame, most_texts=5).collect()
    wanted = plain_templates(urls, 5, 5)
    assert {r.template: r.req_cnt for r in rows} == wanted and len(rows) == len(wanted)
    assert {"/user/*/profile", "/user/me/profile", "/user/*/orders/3"} <= set(wanted)
    assert sum(r.path_cnt for r in rows) == len({u.split("?")[0] for u in urls if u is not None})
    assert sum(r.err5xx_cnt for r in rows) == sum(k % 2 for k, u in enumerate(urls) if u is not None)
    assert url_templates.url_templates(frame.limit(0)).count() == 0
