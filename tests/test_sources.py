"""Feed readers: collector exports mapped onto a feed, strict schemas, CSV with declared types."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetstats.schemas import ACCESS_LOG, METRIC_EXPORT
from fleetstats.sources.feeds import load_export, read_csv_feed, read_feed


def test_collector_json_export_maps_onto_the_metric_feed(spark, scratch):
    folder = os.path.join(scratch, "json-export")
    # Made-up collector output with its own field names.
    rows = [("H0000001", "cpu_pct", "2026-01-01 00:00:00", 12.5), ("H0000002", "mem_pct", "2026-01-01 01:00:00", None)]
    spark.createDataFrame(rows, "host string, metric string, ts string, reading double").write.mode("overwrite").json(folder)
    landed = load_export(
        spark,
        folder,
        "json",
        "metric_export",
        {"hostid": "host", "itemid": "metric", "clock_utc": F.to_timestamp_ntz("ts"), "value": "reading"},
    )
    assert landed.schema == METRIC_EXPORT
    got = sorted(tuple(r) for r in landed.collect())
    assert got == [
        ("H0000001", "cpu_pct", dt.datetime(2026, 1, 1, 0, 0), 12.5),
        ("H0000002", "mem_pct", dt.datetime(2026, 1, 1, 1, 0), None),
    ]


def test_a_delivery_with_wrong_types_stops_the_read(spark, scratch):
    bad = os.path.join(scratch, "bad-feed")
    os.makedirs(bad, exist_ok=True)
    spark.createDataFrame([("a", "x", "GET", "/", "1", "two hundred")], "remote_addr string, timestamp_utc string, method string, url string, bytes string, status string").write.mode("overwrite").parquet(os.path.join(bad, "access_log.parquet"))
    with pytest.raises(Exception):
        read_feed(spark, bad, "access_log").collect()


def test_csv_delivery_with_declared_schema(spark, scratch):
    path = os.path.join(scratch, "access.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("remote_addr,timestamp_utc,method,url,bytes,status\n")
        f.write("10.0.0.1,2026-01-01T00:00:00Z,GET,/api/ä,-,200\n")
        f.write("10.0.0.2,,POST,/x,,404\n")
    df = read_csv_feed(spark, path, "access_log")
    assert df.schema == ACCESS_LOG
    rows = df.orderBy("remote_addr").collect()
    assert rows[0].timestamp_utc == "2026-01-01T00:00:00Z" and rows[0].url == "/api/ä" and rows[0].bytes == "-"
    assert rows[1].timestamp_utc is None and rows[1].status == 404
    with open(path, "a", encoding="utf-8") as f:
        f.write("10.0.0.3,2026-01-01T00:00:00Z,GET,/y,1,not-a-number\n")
    with pytest.raises(Exception):
        read_csv_feed(spark, path, "access_log").collect()
