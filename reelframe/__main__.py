"""Run one query from the command line.

    python -m reelframe QUERY DATA_DIR [--out PATH] [--master URL] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  ``python -m reelframe --list`` prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from reelframe.registry import all_queries
from reelframe.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelframe")
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = all_queries()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing DATA_DIR")
    spark = build_session(master=args.master)
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
