"""Command line: list the reports, or run one over a folder of tables and save its result.

    python -m tablekit list
    python -m tablekit run sales_by_category /data/retail /out/sales_by_category [--format parquet]

Under ``spark-submit`` the session comes from the submit settings; otherwise a local
session is started (``--master`` to choose).
"""

from __future__ import annotations

import argparse
import sys

from tablekit.plans.catalog import reports


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablekit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report names")
    run = sub.add_parser("run", help="run one report and write its result to a new folder")
    run.add_argument("report")
    run.add_argument("tables", help="folder holding the tables as <name>.parquet")
    run.add_argument("output", help="new folder for the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    catalog = reports()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.report not in catalog:
        print(f"unknown report {args.report!r}; see: python -m tablekit list", file=sys.stderr)
        return 2
    from tablekit.session import build_session

    spark = build_session(args.master)
    catalog[args.report](spark, args.tables).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
