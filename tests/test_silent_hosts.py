"""Alarms for silent hosts over samples made up for the test, arriving late and in pieces."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from fleetstats import schemas
from fleetstats.sources.feeds import read_feed
from fleetstats.streaming import jobs, silence
from fleetstats.streaming.common import StreamLocations, read_feed_stream

START = dt.datetime(2026, 1, 1)


def expected(samples: list[tuple[str, dt.datetime]]) -> list[tuple]:
    """All silences by going through each host's sorted samples."""
    seen = defaultdict(set)
    for host, at in samples:
        seen[host].add(at)
    newest = max(at for _, at in samples)
    found = []
    for host, times in seen.items():
        times = sorted(times)
        for last, back in zip(times, [*times[1:], None], strict=True):
            quiet = (back or newest) - last
            if quiet > dt.timedelta(hours=24):
                found.append((host, last, back, int(quiet.total_seconds() // 3600)))
    return sorted(found)


class Feed:
    """A folder in which samples arrive, one file at a time."""

    def __init__(self, spark, scratch: str, name: str):
        self.spark, self.folder, self.where = spark, f"{scratch}/{name}", StreamLocations(spark, f"{scratch}/{name}", name)

    def arrive(self, *samples: tuple[str, dt.datetime]) -> list[tuple]:
        """Delivers samples and gives the silences after them; every call restarts the stream."""
        rows = [(host, "cpu_pct", at, None) for host, at in samples]
        self.spark.createDataFrame(rows, schemas.FEED_SCHEMAS["metric_export"]).coalesce(1).write.mode("append").parquet(self.folder)
        source = read_feed_stream(self.spark, self.folder, "metric_export", max_files_per_trigger=1)
        return sorted(map(tuple, silence.silent_hosts_job(self.spark, source, self.where).run_until_caught_up().collect()))

    def alarms(self) -> list[tuple]:
        rows = silence.silence_alarms(self.spark, self.where).orderBy("batch_id", "host_id", "last_seen").collect()
        return [(r.batch_id, r.host_id, r.change) for r in rows]


def test_alarms_are_raised_at_once_and_withdrawn_by_late_samples(spark, scratch):
    def day(n: float) -> dt.datetime:
        return START + dt.timedelta(days=n)

    feed = Feed(spark, scratch, "silence-case")
    assert feed.arrive(("a", day(0)), ("b", day(0)), ("b", day(1))) == []  # exactly 24 hours are no silence
    # Only b reports, which is enough to miss a.
    assert feed.arrive(("b", day(2)), ("b", day(3))) == [("a", day(0), None, 72)]
    assert feed.arrive(("a", day(3))) == [("a", day(0), day(3), 72)]
    assert feed.arrive(("a", day(1.5))) == [("a", day(0), day(1.5), 36), ("a", day(1.5), day(3), 36)]
    assert feed.arrive(("a", day(1)), ("a", day(2))) == []
    assert feed.alarms() == [
        (1, "a", "raised"), (2, "a", "changed"), (3, "a", "changed"), (3, "a", "raised"), (4, "a", "withdrawn"), (4, "a", "withdrawn"),
    ]


def test_silences_do_not_depend_on_arrival_order(spark, scratch):
    draw = random.Random(5)
    samples = [(f"h{draw.randrange(4)}", START + dt.timedelta(minutes=draw.randrange(60 * 24 * 40))) for _ in range(120)]
    samples += samples[:10]
    draw.shuffle(samples)
    feed = Feed(spark, scratch, "silence-order")
    for k in range(0, len(samples), 45):
        assert feed.arrive(*samples[k : k + 45]) == expected(samples[: k + 45])


@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_whole_feed_matches_sorted_samples(spark, request, which):
    source = request.getfixturevalue(which)
    samples = [(r.hostid, r.clock_utc) for r in read_feed(spark, source, "metric_export").select("hostid", "clock_utc").collect()]
    assert sorted(map(tuple, jobs.stream_silent_hosts(spark, source).collect())) == expected(samples)
