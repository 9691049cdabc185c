"""Time parsers against Python's datetime on many random inputs, evaluated in one Spark job each."""

from __future__ import annotations

import datetime as dt
import random

from fleetstats.functions import clf_time_to_utc, epoch_to_utc, iso_to_utc, utc_iso_text

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _random_wall(rng):
    return dt.datetime(2000, 1, 1) + dt.timedelta(seconds=rng.randint(0, 40 * 365 * 86400))


def test_iso_offsets_match_python(spark):
    rng = random.Random(11)
    cases = []
    for _ in range(2000):
        wall = _random_wall(rng)
        minutes = rng.choice([0, rng.randint(-14 * 60, 14 * 60), 8 * 60, -5 * 60, 330])
        if rng.random() < 0.2:
            text = wall.strftime("%Y-%m-%dT%H:%M:%S") + "Z"
            minutes = 0
        else:
            sign = "-" if minutes < 0 else "+"
            text = wall.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
        cases.append((text, wall - dt.timedelta(minutes=minutes)))
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(iso_to_utc("t")).collect()]
    assert got == [want for _, want in cases]


def test_combined_log_times_match_python(spark):
    rng = random.Random(12)
    cases = []
    for _ in range(2000):
        wall = _random_wall(rng)
        minutes = rng.choice([0, 480, -300, rng.randint(-12 * 60, 14 * 60)])
        sign = "-" if minutes < 0 else "+"
        text = f"{wall.day:02d}/{MONTHS[wall.month - 1]}/{wall.year}:{wall:%H:%M:%S} {sign}{abs(minutes) // 60:02d}{abs(minutes) % 60:02d}"
        utc = wall - dt.timedelta(minutes=minutes)
        cases.append((text, utc, utc.strftime("%Y-%m-%dT%H:%M:%SZ")))
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    rows = df.select(clf_time_to_utc("t").alias("ts"), utc_iso_text(clf_time_to_utc("t")).alias("text")).collect()
    assert [r.ts for r in rows] == [c[1] for c in cases]
    assert [r.text for r in rows] == [c[2] for c in cases]


def test_epoch_seconds_and_nanos_match_python(spark):
    rng = random.Random(13)
    cases = [(rng.randint(0, 2_000_000_000), rng.randint(0, 999_999_999)) for _ in range(2000)]
    df = spark.createDataFrame(cases, "s long, ns long")
    got = [r[0] for r in df.select(epoch_to_utc("s", "ns")).collect()]
    want = [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s, microseconds=ns // 1000) for s, ns in cases]
    assert got == want
