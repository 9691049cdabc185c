"""Streaming jobs: whole-feed results against reference SQL, and restarts over a feed that arrives in pieces."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, rows_of_spark

from fleetstats.operators.detail import alert_detail, metric_detail, request_detail
from fleetstats.operators.metric_analysis import hourly_rollup
from fleetstats.operators.summary import alert_daily, request_daily
from fleetstats.operators.tickets import current_state
from fleetstats.sources import shipped
from fleetstats.sources.feeds import read_feed
from fleetstats.streaming import jobs
from fleetstats.streaming.common import BatchLog, StreamLocations, read_feed_stream

STREAM_JOBS = {
    "stream_metric_detail": jobs.stream_metric_detail,
    "stream_metric_hourly": jobs.stream_metric_hourly,
    "stream_api_daily": jobs.stream_api_daily,
    "stream_alert_daily_counts": jobs.stream_alert_daily_counts,
    "stream_cpu_hot_hours": jobs.stream_cpu_hot_hours,
    "stream_land_shipped_lines": jobs.stream_land_shipped_lines,
    "stream_ticket_current_state": jobs.stream_ticket_current_state,
}


def _pieces(source_file: str, folder: str, parts: int, extra_rows=None) -> list[str]:
    """Split a feed file into ``parts`` files in row order (plus optional extra files), written one after another."""
    table = pq.read_table(source_file)
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if extra_rows is not None:
        chunks.append(extra_rows(table))
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(chunk, _hidden(path))
    return paths


def _hidden(path: str) -> str:
    """Name under which a piece waits: a leading dot hides it from Spark's file listing."""
    head, tail = os.path.split(path)
    return os.path.join(head, "." + tail)


def _release(paths: list[str], upto: int) -> None:
    """Make the first ``upto`` pieces visible to the stream (atomic rename, in order)."""
    for path in paths[:upto]:
        if os.path.exists(_hidden(path)):
            time.sleep(0.05)
            os.rename(_hidden(path), path)


def _restart_case(spark, scratch, sf_odd, feed, run, expected, extra_rows=None, parts=3):
    case = os.environ.get("PYTEST_CURRENT_TEST", "case").split("::")[-1].split(" ")[0]
    folder = os.path.join(scratch, f"pieces-{case}")
    paths = _pieces(f"{sf_odd}/{feed}.parquet", folder, parts, extra_rows)
    where = StreamLocations(spark, folder, case)
    _release(paths, 1)
    run(spark, read_feed_stream(spark, folder, feed, max_files_per_trigger=1), where)
    _release(paths, len(paths))
    first = run(spark, read_feed_stream(spark, folder, feed, max_files_per_trigger=1), where)
    again = run(spark, read_feed_stream(spark, folder, feed, max_files_per_trigger=1), where)
    whole = spark.read.parquet(*paths)
    want = rows_of_spark(expected(whole))
    assert_same_rows(rows_of_spark(first), want)
    assert_same_rows(rows_of_spark(again), want)


def test_metric_detail_survives_restart(spark, scratch, sf_odd):
    def run(spark, source, where):
        return jobs.metric_detail_stream(spark, source, where)

    _restart_case(spark, scratch, sf_odd, "metric_export", run, metric_detail)


def test_metric_hourly_updates_late_hours_across_restart(spark, scratch, sf_odd):
    def run(spark, source, where):
        return jobs.metric_hourly_stream(spark, source, where, compact_every=2)

    _restart_case(spark, scratch, sf_odd, "metric_export", run, lambda df: hourly_rollup(metric_detail(df)))


def test_api_daily_survives_restart(spark, scratch, sf_odd):
    def run(spark, source, where):
        return jobs.api_daily_stream(spark, source, where, compact_every=2)

    _restart_case(spark, scratch, sf_odd, "access_log", run, lambda df: request_daily(request_detail(df)))


def test_alert_daily_survives_restart(spark, scratch, sf_odd):
    hosts = read_feed(spark, sf_odd, "host_meta")

    def run(spark, source, where):
        return jobs.alert_daily_stream(spark, source, hosts, where, compact_every=2)

    _restart_case(spark, scratch, sf_odd, "alert_ticket", run, lambda df: alert_daily(alert_detail(df, hosts)))


def test_ticket_state_keeps_newest_when_old_versions_arrive_late(spark, scratch, sf_odd):
    def late_old_versions(table):
        # Re-deliver the first rows again at the end: older versions arriving after newer ones.
        return table.slice(0, max(1, table.num_rows // 4))

    def run(spark, source, where):
        return jobs.ticket_state_stream(spark, source, where)

    _restart_case(spark, scratch, sf_odd, "alert_ticket", run, current_state, late_old_versions)


def test_shipped_lines_redelivered_after_restart_land_once(spark, scratch, sf_odd):
    def redeliver(table):
        # The same lines delivered again later (a collector resending after a restart).
        return table.slice(0, max(1, table.num_rows // 3))

    def run(spark, source, where):
        return jobs.land_lines_stream(spark, source, where)

    def expected(df):
        good, _ = shipped.land_lines(df)
        return good

    _restart_case(spark, scratch, sf_odd, "shipped_logs", run, expected, redeliver)
    name = "test_shipped_lines_redelivered_after_restart_land_once"
    where = StreamLocations(spark, os.path.join(scratch, f"pieces-{name}"), name)
    # Every file in the folder, whether the sink's log names it or not: no stored row is ever copied.
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    stored = sum(files.parquet(f"{where.table('lines')}/parsed={p}").count() for p in ("true", "false"))
    assert stored == read_feed(spark, sf_odd, "shipped_logs").select("agent.hostname", "log.path", "log.offset").distinct().count()


def test_cpu_hot_hours_survive_restart_with_compaction(spark, scratch, sf_odd):
    def run(spark, source, where):
        return jobs.cpu_hot_hours_stream(spark, source, where, compact_every=2)

    def expected(df):
        return jobs.merge_cpu_hours(jobs._cpu_partials(df, "cpu_pct"), 90.0)

    _restart_case(spark, scratch, sf_odd, "metric_export", run, expected, parts=4)
    folder = os.path.join(scratch, "pieces-test_cpu_hot_hours_survive_restart_with_compaction")
    alerts = jobs.hot_hour_alerts(spark, StreamLocations(spark, folder, "test_cpu_hot_hours_survive_restart_with_compaction"))
    final = {(r.host_id, r.ts_hour) for r in expected(spark.read.parquet(folder)).collect()}
    raised = [(r.host_id, r.ts_hour) for r in alerts.collect()]
    # Every hour that qualifies in the end was alerted when it (last) began to qualify.
    assert final <= set(raised)


def test_batch_log_reads_the_same_after_compaction(spark, scratch):
    log = BatchLog(spark, os.path.join(scratch, "log-compaction", "partials"), merge=jobs.merge_request_daily)
    rows = [
        [("2026-01-01", "/a", 1, 10, 0, 0), ("2026-01-01", "/b", 2, 20, 1, 0)],
        [("2026-01-01", "/a", 3, 30, 1, 1)],
        [("2026-01-02", "/a", 1, 5, 0, 0)],
    ]
    schema = "log_date string, url string, req_cnt bigint, total_bytes bigint, err5xx_cnt bigint, err404_cnt bigint"
    for batch_id, batch in enumerate(rows):
        log.write(spark.createDataFrame(batch, schema), batch_id)
    before = sorted(tuple(r) for r in jobs.merge_request_daily(log.read()).collect())
    log.compact(1)
    log.compact(1)  # a replayed compaction rewrites the same snapshot
    assert sorted(tuple(r) for r in jobs.merge_request_daily(log.read()).collect()) == before
    assert sorted(tuple(r) for r in log.read().collect()) == sorted(
        [("2026-01-01", "/a", 4, 40, 1, 1), ("2026-01-01", "/b", 2, 20, 1, 0), ("2026-01-02", "/a", 1, 5, 0, 0)]
    )
    assert sorted(tuple(r) for r in jobs.merge_request_daily(log.read(before=1)).collect()) == sorted(
        [("2026-01-01", "/a", 1, 10, 0, 0), ("2026-01-01", "/b", 2, 20, 1, 0)]
    )


def test_a_running_job_picks_up_new_files(spark, scratch, sf_odd):
    folder = os.path.join(scratch, "pieces-continuous")
    paths = _pieces(f"{sf_odd}/metric_export.parquet", folder, 2)
    where = StreamLocations(spark, folder, "continuous")
    _release(paths, 1)
    job = jobs.metric_hourly_job(spark, read_feed_stream(spark, folder, "metric_export", max_files_per_trigger=1), where)
    query = job.start(processing_time="1 second")
    try:
        query.processAllAvailable()
        _release(paths, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    want = rows_of_spark(hourly_rollup(metric_detail(spark.read.parquet(*paths))))
    assert_same_rows(rows_of_spark(job.result()), want)


def test_removed_outputs_start_a_fresh_checkpoint(spark, scratch, sf_odd):
    import shutil

    folder = os.path.join(scratch, "pieces-generation")
    paths = _pieces(f"{sf_odd}/access_log.parquet", folder, 2)
    _release(paths, 2)
    first = StreamLocations(spark, folder, "generation")
    jobs.api_daily_stream(spark, read_feed_stream(spark, folder, "access_log"), first)
    # The outputs are removed (as an operator might) while the checkpoint folder stays.
    shutil.rmtree(first.store.root.removeprefix("file:"))
    second = StreamLocations(spark, folder, "generation")
    assert second.checkpoint != first.checkpoint
    got = jobs.api_daily_stream(spark, read_feed_stream(spark, folder, "access_log"), second)
    want = request_daily(request_detail(spark.read.parquet(*paths)))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_a_long_log_keeps_two_bases_and_few_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(BatchLog, "PLACES", 4)
    log = BatchLog(spark, os.path.join(scratch, "long-log", "partials"), merge=jobs.merge_request_daily)
    schema = "log_date string, url string, req_cnt bigint, total_bytes bigint, err5xx_cnt bigint, err404_cnt bigint"
    total = 0
    # Numbers leap where batches were empty, and the last batch of each pair is replayed.
    for batch_id in (0, 1, 2, 3, 4, 9, 9, 13, 14, 14, 21):
        if total < (1 << batch_id):
            total += 1 << batch_id
        log.compact_and_write(spark.createDataFrame([("2026-01-01", "/a", 1 << batch_id, 0, 0, 0)], schema), batch_id, every=2)
        assert log.read().agg({"req_cnt": "sum"}).first()[0] == total
        assert (log.read(before=batch_id).agg({"req_cnt": "sum"}).first()[0] or 0) == total - (1 << batch_id)
    assert len([f for f in os.listdir(log.path) if f.startswith("place=")]) <= 4
    assert len([f for f in os.listdir(log.path + "__base") if f.startswith("slot=")]) == 2
