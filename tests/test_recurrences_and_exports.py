"""The EWMA baseline against a plain loop, and the bounded-file export as a round trip."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetstats.operators.detail import metric_detail
from fleetstats.operators.metric_analysis import ewma_baseline, hourly_rollup
from fleetstats.sinks.warehouse import Warehouse
from fleetstats.sources.feeds import read_feed


def test_ewma_matches_a_plain_loop(spark, sf_mid):
    hourly = hourly_rollup(metric_detail(read_feed(spark, sf_mid, "metric_export")))
    got = {(r.host_id, r.ts_hour): r for r in ewma_baseline(hourly).collect()}
    series = {}
    for r in hourly.where(F.col("metric_name") == "cpu_pct").collect():
        series.setdefault(r.host_id, []).append((r.ts_hour, r.avg_value))
    assert sum(len(v) for v in series.values()) == len(got)
    for host, points in series.items():
        ewma = None
        for ts, x in sorted(points):
            baseline = ewma
            ewma = x if baseline is None else 0.3 * x + 0.7 * baseline
            row = got[(host, ts)]
            assert math.isclose(row.ewma, ewma, rel_tol=1e-9, abs_tol=1e-9)
            if baseline is None:
                assert row.baseline is None and row.deviation is None and row.flagged is False
            else:
                assert math.isclose(row.baseline, baseline, rel_tol=1e-9, abs_tol=1e-9)
                assert row.flagged == (abs(x - baseline) > 20)


def test_export_round_trip_with_bounded_files(spark, scratch, sf_mid):
    detail = metric_detail(read_feed(spark, sf_mid, "metric_export"))
    wh = Warehouse(spark, os.path.join(scratch, "export"))
    back = wh.export_files(detail, "detail_export", max_rows=5000)
    assert back.dtypes == detail.dtypes
    assert back.exceptAll(detail).count() == 0 and detail.exceptAll(back).count() == 0
    folder = wh.path("detail_export").removeprefix("file:")
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(files) >= detail.count() // 5000
    assert all(pq.ParquetFile(os.path.join(folder, f)).metadata.num_rows <= 5000 for f in files)
