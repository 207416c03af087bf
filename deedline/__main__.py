"""Command line: run one job over a store folder and show, count or write its result.

    python -m deedline list
    python -m deedline run JOB --tables DIR [--show N | --count | --out PATH]

On a cluster, submit it with ``spark-submit -m deedline`` (or a small script calling
the job functions); the session then comes from the submitter.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deedline")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the store tables (<name>.parquet)")
    what = run.add_mutually_exclusive_group()
    what.add_argument("--show", type=int, default=20, help="print the first N rows (default)")
    what.add_argument("--count", action="store_true", help="print the number of rows")
    what.add_argument("--out", help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)

    from deedline.catalog import JOBS

    if args.cmd == "list":
        for name in JOBS:
            print(name)
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}; see 'python -m deedline list'", file=sys.stderr)
        return 2
    active = SparkSession.getActiveSession()
    if active is None:
        from deedline.session import local_session

        active = local_session()
    df = JOBS[args.job](active, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    elif args.count:
        print(df.count())
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
