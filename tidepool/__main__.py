"""Command line: list the jobs, or run one over a table folder and write its result.

    python -m tidepool list
    python -m tidepool run county_indicator_panel --tables /data/tables --out /data/out/panel [--replace]
"""

from __future__ import annotations

import argparse
import sys

from tidepool.jobs import catalog
from tidepool.session import get_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tidepool")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder with one <name>.parquet per table")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None)
    run.add_argument("--replace", action="store_true", help="replace an existing result at --out")
    args = p.parse_args(argv)
    jobs = catalog()
    if args.cmd == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    spark = get_session(args.master)
    df = jobs[args.job](spark, args.tables)
    writer = df.write.mode("overwrite" if args.replace else "errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
