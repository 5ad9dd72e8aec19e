"""Command line: run one query over a folder of landed tables.

    python -m lifelog daily_avgs /data/landed --out /data/reports/daily_avgs
    python -m lifelog --list
"""

from __future__ import annotations

import argparse

from lifelog.catalog import QUERIES
from lifelog.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lifelog", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(QUERIES)))
        return
    if args.query not in QUERIES or not args.root:
        parser.error("need a known query and a root folder; see --list")
    spark = build_session(args.master)
    result = QUERIES[args.query](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
