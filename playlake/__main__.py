"""Run one job over a folder of tables from the command line.

    python -m playlake top_countries /data/folder --show 10
    python -m playlake merge_sessions /data/folder --out /lake/exports/merged
    python -m playlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from playlake.plans import queries


def available_jobs() -> dict:
    """Public job functions of :mod:`playlake.plans.queries`, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv=None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m playlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="also write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error("give a job name from --list and a folder")
    from playlake.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
