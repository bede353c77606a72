"""Run one named job from the command line.

    python -m postaudit --list
    python -m postaudit salary_presence /data/jobs --show 20
    python -m postaudit build_staging_table /data/jobs --out /shared/staging_copy

Jobs are the public functions of ``postaudit.plans`` and ``postaudit.streaming.jobs``
that take ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from postaudit.plans import analyses, ingest, profiling, quality, runs, staging, statistics, structure
from postaudit.streaming import jobs as streaming

MODULES = [analyses, ingest, structure, profiling, quality, runs, staging, statistics, streaming]


def available_jobs() -> dict[str, Callable]:
    """Public functions whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postaudit", description="Run a postaudit job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding postings.parquet, page_files.parquet, ...")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of printing")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run (default local[*])")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in jobs.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    from postaudit.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
