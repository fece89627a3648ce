"""Run one basketry job from the command line.

    python -m basketry COMMAND DATA_DIR [--load-date D] [--out PATH] [--show N]

COMMAND is any function of :mod:`basketry.commands` (``python -m basketry --list``
prints them).  The result is written as Parquet to PATH when given, else its
first N rows are shown.  A job whose quality gate or step failed exits with 1, so that a
scheduler stops there.
"""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys

from basketry import commands
from basketry.session import build_session


# Jobs that return what failed instead of raising.
REPORTING_JOBS = ("run_data_quality", "gated_refresh", "replay_snapshot", "audit_marts")


def available() -> dict:
    """Public functions of basketry.commands that take (spark, data_dir), and some a load_date."""
    out = {}
    for name, fn in inspect.getmembers(commands, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != commands.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m basketry", description=__doc__.splitlines()[0])
    parser.add_argument("command", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--load-date", type=datetime.date.fromisoformat, help="date to run for; default: the latest")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the commands")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.command:
        print("\n".join(sorted(jobs)))
        return 0
    if args.command not in jobs or not args.data_dir:
        parser.error(f"unknown command {args.command!r} or missing DATA_DIR; see --list")
    if args.load_date and "load_date" not in inspect.signature(jobs[args.command]).parameters:
        parser.error(f"{args.command} has no load date")
    spark = build_session(f"basketry-{args.command}")
    chosen = {"load_date": args.load_date} if args.load_date else {}
    result = jobs[args.command](spark, args.data_dir, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return int(args.command in REPORTING_JOBS and not result.where("status in ('FAIL', 'FAILED')").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
