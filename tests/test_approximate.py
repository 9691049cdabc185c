"""Approximate queries checked against exact answers computed the slow way."""

from __future__ import annotations

import pandas as pd

from fleetstats.operators.detail import metric_detail, request_detail
from fleetstats.operators.metric_analysis import approx_monthly_quantiles
from fleetstats.operators.traffic import approx_distinct_clients, heavy_urls
from fleetstats.sources.feeds import read_feed


def test_distinct_clients_within_bounds(spark, sf_mid):
    detail = request_detail(read_feed(spark, sf_mid, "access_log"))
    approx = approx_distinct_clients(detail).toPandas()
    exact = (
        detail.toPandas()
        .groupby(["log_date", "url"], dropna=False)
        .agg(req=("remote_addr", "size"), clients=("remote_addr", "nunique"))
        .reset_index()
    )
    both = approx.merge(exact, on=["log_date", "url"], how="outer")
    assert len(both) == len(approx) == len(exact)
    assert (both["req_cnt"] == both["req"]).all()
    rel = (both["approx_clients"] - both["clients"]).abs() / both["clients"]
    small = both["clients"] <= 100
    assert (both.loc[small, "approx_clients"] == both.loc[small, "clients"]).all()
    assert (rel <= 0.10).all()
    assert (rel <= 0.05).mean() >= 0.95


def test_heavy_urls_within_bounds(spark, sf_mid):
    detail = request_detail(read_feed(spark, sf_mid, "access_log"))
    got = heavy_urls(detail).toPandas()
    rows = detail.select("log_date", "url").toPandas()
    day_total = rows.groupby("log_date").size().rename("n")
    counts = rows.dropna(subset=["url"]).groupby(["log_date", "url"]).size().rename("c").reset_index()
    counts = counts.merge(day_total.reset_index(), on="log_date")
    must = counts[counts["c"] >= 0.01 * counts["n"]]
    keyed = got.set_index(["log_date", "url"])
    for r in must.itertuples():
        assert (r.log_date, r.url) in keyed.index
    merged = got.merge(counts, on=["log_date", "url"], how="left")
    assert (merged["c"] >= 0.005 * merged["n"]).all()
    assert ((merged["approx_req_cnt"] - merged["c"]).abs() <= 0.005 * merged["n"]).all()
    assert (merged["day_req_cnt"] == merged["n"]).all()


def test_heavy_urls_on_a_skewed_day(spark):
    # Made-up requests: one URL with half of the traffic, a long tail of single hits.
    rows = [("2026-01-01T00:00:00Z", "/hot")] * 5000 + [("2026-01-01T00:00:00Z", f"/u{i}") for i in range(5000)]
    raw = spark.createDataFrame(
        [("a", t, "GET", u, "1", 200) for t, u in rows],
        "remote_addr string, timestamp_utc string, method string, url string, bytes string, status bigint",
    ).repartition(7)
    got = heavy_urls(request_detail(raw)).collect()
    assert [(r.url, r.day_req_cnt) for r in got] == [("/hot", 10000)]
    assert abs(got[0].approx_req_cnt - 5000) <= 50


def test_monthly_quantiles_within_rank_error(spark, sf_mid):
    detail = metric_detail(read_feed(spark, sf_mid, "metric_export"))
    approx = approx_monthly_quantiles(detail).toPandas()
    values = detail.select(
        detail.ts_hour.cast("date").alias("d"), "host_id", "metric_name", detail.metric_value.cast("double").alias("v")
    ).toPandas()
    values["stat_month"] = pd.to_datetime(values["d"]).dt.to_period("M").dt.start_time.dt.date
    groups = {k: sorted(g["v"]) for k, g in values.groupby(["stat_month", "host_id", "metric_name"])}
    assert len(groups) == len(approx)
    for r in approx.itertuples():
        vs = groups[(r.stat_month, r.host_id, r.metric_name)]
        n = len(vs)
        assert r.sample_cnt == n
        assert r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            distance = 0 if lo <= q * n <= hi else min(abs(lo - q * n), abs(hi - q * n))
            assert distance <= 0.01 * n + 1


def test_heavy_urls_with_empty_tasks(spark):
    # Made-up requests spread over more tasks than rows, several with no URL at all.
    rows = [("a", "2026-01-01T00:00:00Z", "GET", u, "1", 200) for u in ["/x", "/x", None, "/y"]]
    raw = spark.createDataFrame(
        rows, "remote_addr string, timestamp_utc string, method string, url string, bytes string, status bigint"
    ).repartition(8)
    got = sorted((r.url, r.approx_req_cnt, r.day_req_cnt) for r in heavy_urls(request_detail(raw)).collect())
    assert got == [("/x", 2, 4), ("/y", 1, 4)]
