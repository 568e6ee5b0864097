"""Run one job from the command line.

    python -m campuslake list
    python -m campuslake event_ranking /data/campus --show 20
    python -m campuslake student_profile /data/campus --out /data/reports/profile
    python -m campuslake load_ticket_file /data/campus --batch new.csv --target /data/campus/registration.parquet

The job reads its tables from the given folder (one ``<table>.parquet`` per
table).  ``--out`` writes the result as Parquet; otherwise the first rows are
printed.  Spark settings come from the usual ``spark-submit`` options or
``spark-defaults.conf``; ``--master`` is a shortcut for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from campuslake import jobs
from campuslake.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m campuslake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result to this Parquet folder")
    parser.add_argument("--mode", default="errorifexists",
                        help="write mode for --out (default: errorifexists)")
    parser.add_argument("--batch", help="file to load, for jobs that load one")
    parser.add_argument("--target", help="table folder that a loading job appends to")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    if args.job == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.tables:
        parser.error("the tables folder is required")

    job = getattr(jobs, args.job)
    wanted = {name: getattr(args, name) for name in ("batch", "target") if name in inspect.signature(job).parameters}
    if None in wanted.values():
        parser.error(f"{args.job} needs --{' and --'.join(wanted)}")

    spark = build_session(f"campuslake-{args.job}", master=args.master)
    result = job(spark, args.tables, **wanted)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
