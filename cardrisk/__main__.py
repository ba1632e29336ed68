"""Run one cardrisk job from the command line.

    python -m cardrisk list
    python -m cardrisk <job> <tables_dir> [--out PATH] [--format parquet|csv|json] [--show N]

Without ``--out`` the first rows are printed; with it the whole result is
written to the new folder ``PATH`` (``--replace`` allows an existing one).
The session follows the ``spark-submit`` or ``spark-defaults.conf`` settings, the
master among them; without any it runs on this machine.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardrisk.plans import erasure, model_service, requests, storage_jobs, topic_reports, training_data, training_jobs
from cardrisk.streaming import flow
from cardrisk.streaming import jobs as stream_jobs

_MODULES = (topic_reports, training_data, requests, storage_jobs, training_jobs, model_service, erasure, stream_jobs,
            flow)


def available_jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of the plan and streaming modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardrisk", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the whole result to this new folder")
    parser.add_argument("--replace", action="store_true", help="replace --out if it already exists")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(f"{name:40s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    from cardrisk.session import configured_session
    spark = configured_session()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
