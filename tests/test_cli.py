"""The command line runs any job and writes its result."""

from __future__ import annotations

import os

from fleetstats.cli import available_jobs, main


def test_jobs_are_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "build_warehouse" in listed and "stream_metric_hourly" in listed and "report_top_cpu" in listed
    assert listed == sorted(available_jobs())


def test_a_job_writes_its_result(spark, scratch, sf_small):
    out = os.path.join(scratch, "cli-output")
    assert main(["report_top_cpu", sf_small, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["host_id", "avg_cpu_pct", "peak_cpu_pct"]
    assert 0 < written.count() <= 10
