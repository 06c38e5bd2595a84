"""Command line: ``python -m cratedig JOB FOLDER [--out PATH] [--master URL]``.

Runs one job over the stored tables in FOLDER and either prints its rows or
writes them as parquet to PATH. ``python -m cratedig --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from cratedig.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cratedig", description="Run one record-catalog job with Spark.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as parquet here instead of printing it")
    parser.add_argument("--master", default=None, help="Spark master for a new session (default: the environment's)")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from cratedig.session import build_session

    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
