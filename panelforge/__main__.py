"""Command line: list the jobs, or run one over a folder of tables.

    python -m panelforge list
    python -m panelforge run panel_features /data/monthly --out /data/out/features
    python -m panelforge run table_shape /data/monthly --show 20
"""

from __future__ import annotations

import argparse
import inspect

from panelforge.plans.catalog import jobs
from panelforge.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelforge")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (inspect.getdoc(catalog[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'python -m panelforge list'")
    spark = build_session(args.master)
    result = catalog[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count(), "rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
