"""Command line: run any job of the library over a source folder.

    spark-submit --py-files fleetstats.zip fleetstats/cli.py JOB SOURCE_DIR [--show N] [--output PATH]
    python -m fleetstats JOB SOURCE_DIR

``--list`` prints the job names. Without ``--output`` the first rows are
shown; with it the full result is written as Parquet to that path.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the job modules called as (spark, source_dir) that returns a DataFrame."""
    from fleetstats.plans import analysis, reports, warehouse
    from fleetstats.streaming import jobs as streams

    found = {}
    for module in (warehouse, reports, analysis, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = str(inspect.signature(fn).return_annotation) in ("DataFrame", str(DataFrame))
            if names[:2] == ["spark", "source_dir"] and rest_have_defaults and returns_frame:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetstats", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the feeds")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing (default 20)")
    parser.add_argument("--output", help="write the whole result as Parquet to this path")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        print("\n".join(jobs))
        return 0
    if not args.job or not args.source_dir:
        parser.error("give a job name and a source folder")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = SparkSession.builder.appName(f"fleetstats {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
