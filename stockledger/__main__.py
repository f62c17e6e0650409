"""Run one query from the command line.

    python -m stockledger QUERY DATA_DIR [--out PATH] [--format parquet|csv] [--show N]

``DATA_DIR`` holds the input tables.  With ``--out`` the result is written
there (replacing earlier output); otherwise its first ``--show`` rows are
printed.  ``python -m stockledger --list`` lists the queries.
"""

from __future__ import annotations

import argparse
import sys

from stockledger.plans.catalog import QUERIES
from stockledger.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stockledger", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(QUERIES)))
        return 0
    if args.query not in QUERIES or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing DATA_DIR; see --list")
    spark = build_session()
    df = QUERIES[args.query](spark, args.data_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
