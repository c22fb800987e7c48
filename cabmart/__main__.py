"""Run one job from the command line and store its result as Parquet.

    python -m cabmart <job> <data_dir> <output_path> [--master local[8]]
    python -m cabmart --list

``data_dir`` holds the input tables (``landed_trips.parquet``,
``calendar_days.parquet``, ...).  The session must have ``spark.checkpoint.dir``
pointing at storage the cluster shares (``--conf`` style settings can be
passed as ``--set key=value``).
"""

from __future__ import annotations

import argparse
import inspect

from cabmart.plans import jobs, report_refresh
from cabmart.session import build_session


def available_jobs() -> dict:
    """Every ``(spark, data_dir)`` job of :mod:`cabmart.plans.jobs`, plus the report refresh."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    found["full_report_refresh"] = report_refresh.full_report_refresh
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and store its result; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m cabmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--set", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip()
            print(f"{name:32s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    conf = dict(kv.split("=", 1) for kv in args.set)
    spark = build_session(args.master, **{k.replace(".", "__"): v for k, v in conf.items()})
    registry[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
